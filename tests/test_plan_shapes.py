"""Test physical plan properties that cannot be verified from query results alone."""

import re
from unittest.mock import patch

import pytest

from citytally.plans.bikes import queries as bikes
from citytally.plans.complaints import queries as complaints
from citytally.plans.mail import queries as mail
from citytally.plans.parking import queries as parking
from citytally.plans.sales import queries as sales
from citytally.plans.schools import queries as schools
from citytally.plans.text import queries as text
from citytally.plans.transit import queries as transit
from citytally.sources.parquet_files import write_table
from tests.support import get_final_plan

EXPECTED_SHUFFLE_COUNTS = {
    parking.classify_numeric: 0,
    sales.first_purchases: 0,
    schools.csv_lenient_scan: 0,
    text.extract_keywords: 0,
    text.sentence_tokens: 0,
    text.word_difference: 0,
    transit.expand_status: 0,
    bikes.rides_from_events: 1,
    bikes.station_counts: 1,
    mail.email_names: 1,
    mail.reciprocal_pairs: 1,
    sales.approx_product_customers: 1,
    text.word_count: 1,
}


@pytest.mark.parametrize("query", EXPECTED_SHUFFLE_COUNTS)
def test_number_of_shuffles(spark, data_dir, query):
    plan = get_final_plan(query(spark, data_dir))
    assert len(re.findall(r"\bExchange ", plan)) == EXPECTED_SHUFFLE_COUNTS[query]


def test_ticket_scan_uses_predicate_pushdown_and_column_pruning(
    spark, data_dir, capsys
):
    parking.distinct_ticket_addresses(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PushedFilters: .*In\(violation_county", plan)
    scanned_columns = re.findall(
        r"(\w+):string", re.search("ReadSchema: .*", plan).group()
    )
    assert scanned_columns == [
        "issue_date",
        "violation_county",
        "house_number",
        "street_name",
    ]


def test_filter_does_not_duplicate_parse_expression(spark, data_dir):
    assert get_final_plan(bikes.weekday_histogram(spark, data_dir)).count("RLIKE") == 1


def test_house_numbers_are_split_per_address_and_not_per_ticket(spark, data_dir):
    assert (
        get_final_plan(parking.top_rising_segments(spark, data_dir)).count(
            "split(house_number"
        )
        == 1
    )


def test_rankings_apply_limit_before_shuffle_and_share_one_scan(spark, data_dir):
    plan = get_final_plan(complaints.top_companies_per_product(spark, data_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)
    assert plan.count("FileScan") == 1


def test_address_join_uses_sort_merge_when_broadcast_is_disabled(
    spark, data_dir, no_broadcast
):
    plan = get_final_plan(parking.address_range_join(spark, data_dir))
    assert re.search(r"SortMergeJoin \[_cell#", plan)
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "query", [parking.address_range_join, parking.legacy_report_changes]
)
def test_raw_tickets_are_scanned_only_once(spark, data_dir, query):
    with patch(
        "citytally.sources.scratch.write_table", side_effect=write_table
    ) as mock_write:
        result = query(spark, data_dir)
    dfs = [result, *(call.args[0] for call in mock_write.call_args_list)]
    plans = "".join(df._jdf.queryExecution().sparkPlan().toString() for df in dfs)
    assert len(re.findall(r"FileScan parquet \[[^\]]*street_name", plans)) == 1
