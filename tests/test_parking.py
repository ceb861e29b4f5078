from dataclasses import replace

import pytest

from citytally.plans.parking import coverage, jobs
from citytally.plans.parking.matching import SegmentMatcher
from citytally.plans.parking.report import get_top_rising_segments, build_trend_report
from citytally.plans.parking.rules import (
    CURRENT_RULES,
    LEGACY_COUNTY_CODES,
    LEGACY_RULES,
)
from citytally.plans.parking.segments import (
    BOUND_FIELDS,
    paginate_street_index,
    find_overlapping_segments,
)
from citytally.plans.parking.stored_counts import StoredTicketCounts
from citytally.plans.parking.tickets import count_county_spellings
from citytally.sources.feeds import PARKING_TICKETS, STREET_SEGMENTS
from tests.support import (
    SimulatedCrash,
    to_multiset,
    interrupted_commit,
    table,
    write_csv_file,
)

SEGMENT_FIELDS = " ".join(STREET_SEGMENTS.types)
SEGMENTS = [
    (1, "ELM ST", "elm st", 1, "1", "99", "2", "98"),
    (2, "ELM STREET", "ELM ST", 1, "51", "149", "52", "148"),
    (3, "OAK AVE", None, 4, "10-1", "10-99", "10-2", "10-98"),
    (4, "PINE RD", None, 3, "1", "9", "2", "8"),
    (5, "ASH LN", None, 2, "1", "9", None, None),
    (6, " ", None, 1, "1", "9", "2", "8"),
    (None, "FIR CT", None, 1, "1", "9", "2", "8"),
]

TICKET_FIELDS = "issue_date street_name house_number violation_county"
TICKETS = [
    *[("01/05/2015", "elm st", "11", "NY")] * 3,
    ("3/7/2017,08:30", "Elm\nSt", "60", "MN"),
    ("04/08/2019", "OAK AVE", "10-05", "Q"),
    ("05/09/2016", "PINE RD", "3", "K"),
    ("06/10/2018", "ASH LN", "3", "BX"),
    ("07/11/2014", "ELM ST", "11", "NY"),
    ("08/12/2018", "ELM ST", "11A", "NY"),
    ("08/12/2018", "ELM ST", "11", "ny"),
    ("08/12/2018", "\xa0", "11", "NY"),
    ("08/12/2018", "FIR CT", "3", "NY"),
    ("08/12/2018", "ELN ST", "3", "NY"),
]

NO_TICKETS = (0, 0, 0, 0, 0, 0.0)
EXPECTED_REPORT = {
    1: (3, 0, 1, 0, 0, -0.6),
    2: NO_TICKETS,
    3: (0, 0, 0, 0, 1, 0.2),
    4: (0, 1, 0, 0, 0, -0.1),
    5: NO_TICKETS,
}


@pytest.fixture
def tickets(spark):
    return table(spark, PARKING_TICKETS, TICKET_FIELDS, TICKETS)


@pytest.fixture
def segments(spark):
    return table(spark, STREET_SEGMENTS, SEGMENT_FIELDS, SEGMENTS)


@pytest.fixture
def segments_file(tmp_path):
    return write_csv_file(
        tmp_path / "segments.csv", SEGMENT_FIELDS.upper().split(), SEGMENTS
    )


def deliver(path, rows):
    write_csv_file(
        path, ["Issue Date", "Street Name", "House Number", "Violation County"], rows
    )


def collect_by_id(report):
    return {row[0]: row[1:] for row in report.collect()}


@pytest.mark.parametrize(
    ("rules", "changes"),
    [
        (CURRENT_RULES, {}),
        (replace(CURRENT_RULES, distinct_addresses=True), {1: (1, 0, 1, 0, 0, -0.2)}),
        (replace(CURRENT_RULES, every_match=True), {2: (0, 0, 1, 0, 0, 0.0)}),
        (replace(CURRENT_RULES, county_codes=LEGACY_COUNTY_CODES), {4: NO_TICKETS}),
        (
            LEGACY_RULES,
            {1: (2, 0, 2, 0, 0, -0.4), 2: (0, 0, 1, 0, 0, 0.0), 4: NO_TICKETS},
        ),
    ],
)
def test_each_rule_changes_only_expected_segments(tickets, segments, rules, changes):
    assert (
        collect_by_id(build_trend_report(tickets, segments, rules))
        == EXPECTED_REPORT | changes
    )


def test_report_years_are_configurable(tickets, segments):
    two_year_report = build_trend_report(
        tickets, segments, replace(CURRENT_RULES, years=(2014, 2015))
    )
    assert collect_by_id(two_year_report)[1] == (1, 3, 2.0)
    one_year_report = build_trend_report(
        tickets, segments, replace(CURRENT_RULES, years=(2015,))
    )
    assert collect_by_id(one_year_report)[1] == (3, None)


def test_bounds_are_inclusive_and_last_house_number_part_determines_side(
    spark, segments
):
    expected = {
        "1": (1, "L"),
        "99": (1, "L"),
        "98": (1, "R"),
        "99-1": (2, "L"),
        "3-2": (1, "R"),
    }
    rows = [
        ("1/1/2015", "ELM ST", house, "NY")
        for house in [*expected, "0", "149-1", "150"]
    ]
    tickets = table(spark, PARKING_TICKETS, TICKET_FIELDS, rows)
    matched_df = SegmentMatcher(segments).place_tickets(tickets)
    assert {
        row.house_number: (row.physicalid, row.side) for row in matched_df.collect()
    } == expected


@pytest.mark.parametrize(
    ("every_match", "expected"), [(False, "1"), (True, "physicalid + 1")]
)
def test_nested_ranges_do_not_make_matching_quadratic(spark, every_match, expected):
    """Every range starts at 0, so addresses and ranges form 8 * 10**8 matching pairs."""
    houses = spark.range(40_000).selectExpr(
        "id AS physicalid", "string(id) AS house_number"
    )
    segments = houses.selectExpr(
        "physicalid", "'A'", "'A'", "1", "'0'", "house_number", "'0'", "house_number"
    ).toDF(*STREET_SEGMENTS.types)
    tickets = houses.selectExpr("'1/1/2015'", "'A'", "house_number", "'NY'")
    rules = replace(CURRENT_RULES, every_match=every_match)
    report = build_trend_report(tickets.toDF(*TICKET_FIELDS.split()), segments, rules)
    assert report.filter(f"count_2015 = {expected}").count() == 40_000


def test_every_ticket_has_one_match_outcome(tickets, segments):
    unmatched_reasons = ["bad_year", "bad_county", "no_street", "bad_house", "no_range"]
    expected = dict.fromkeys(unmatched_reasons, 1) | {"unknown_street": 2, "matched": 6}
    assert dict(coverage.count_match_outcomes(tickets, segments).collect()) == expected


def test_unknown_streets_include_suggestion_when_available(tickets, segments):
    expected = [("ELN ST", 1, 1, "ELM ST"), ("FIR CT", 1, 1, None)]
    assert to_multiset(coverage.find_unknown_streets(tickets, segments)) == to_multiset(
        expected
    )


def test_only_rising_segments_are_ranked(tickets, segments):
    assert get_top_rising_segments(tickets, segments).collect() == [(4, 1, 3, 0.2)]


def test_county_aliases_are_configurable(tickets):
    codes = dict(
        count_county_spellings(tickets, {"ny": 9}).drop("tickets").dropna().collect()
    )
    assert codes == {"ny": 9}


def test_overlap_includes_shared_endpoints_and_excludes_reversed_ranges(spark):
    rows = [
        (1, "A", None, 1, "1", "9", "2", "8"),
        (2, "B", "a", 1, "9", "19", "10", "18"),
        (3, "A", None, 1, "7", "3", "6", "4"),
        (4, "A", None, 2, "1", "9", "2", "8"),
    ]
    segments = table(spark, STREET_SEGMENTS, SEGMENT_FIELDS, rows * 2)
    assert find_overlapping_segments(segments).collect() == [(1, 2, "L")]


def test_job_writes_sorted_report_with_correct_match_totals(
    spark, tmp_path, segments_file
):
    deliver(tmp_path / "in" / "a.csv", TICKETS[:4])
    deliver(tmp_path / "in" / "b.csv", TICKETS[4:])
    deliver(tmp_path / "in" / "a.csv.old", TICKETS)
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    report_file = tmp_path / "report.csv"
    jobs.write_trend_report(
        spark, input_dir, segments_file, output_dir, report_file=str(report_file)
    )
    assert report_file.read_text().split() == [
        ",".join(map(str, (k, *v))) for k, v in EXPECTED_REPORT.items()
    ]
    for output_path in (output_dir, str(report_file)):
        assert jobs.total_written_report(spark, output_path).collect() == [(5, 6)]


def test_refresh_recovers_from_failure_and_skips_processed_files(
    spark, tmp_path, segments_file
):
    def refresh():
        input_dir = str(tmp_path / "in")
        store_dir = str(tmp_path / "store")
        return collect_by_id(
            jobs.refresh_trend_report(spark, input_dir, segments_file, store_dir)
        )

    deliver(tmp_path / "in" / "fy2019.csv", TICKETS[1:])
    assert refresh()[1] == (2, 0, 1, 0, 0, -0.4)
    (tmp_path / "in" / "fy2019.csv").write_text("no longer readable")
    deliver(tmp_path / "in" / "fy2020.csv", TICKETS[:1])
    with interrupted_commit(), pytest.raises(SimulatedCrash):
        refresh()
    assert refresh() == EXPECTED_REPORT
    assert refresh() == EXPECTED_REPORT


def test_distinct_addresses_cannot_be_counted_incrementally(segments, tmp_path):
    with pytest.raises(ValueError, match="distinct addresses"):
        StoredTicketCounts(str(tmp_path), segments, LEGACY_RULES)


def test_store_rejects_changed_rules(segments, tmp_path):
    StoredTicketCounts(str(tmp_path), segments)
    with pytest.raises(ValueError, match="other rules"):
        StoredTicketCounts(
            str(tmp_path), segments, replace(CURRENT_RULES, years=(2019, 2020))
        )


def test_store_rejects_changed_segments_but_allows_reordering(segments, tmp_path):
    StoredTicketCounts(str(tmp_path), segments)
    StoredTicketCounts(str(tmp_path), segments.repartition(3))
    with pytest.raises(ValueError, match="other segments"):
        StoredTicketCounts(str(tmp_path), segments.replace(1, 77, "physicalid"))


def test_skewed_street_is_indexed_in_full_pages(spark):
    bounds = (f"'1' AS {name}" for name in BOUND_FIELDS)
    street_exprs = ["'MAIN ST' AS full_stree", "'Main St' AS st_label", "1 AS borocode"]
    segments = spark.range(250_050).selectExpr(
        "id AS physicalid", *street_exprs, *bounds
    )
    has_expected_ids = (
        "segments.physicalid = sequence(page * 100, least(page * 100 + 99, 250049))"
    )
    assert to_multiset(
        paginate_street_index(segments).selectExpr(has_expected_ids)
    ) == {(True,): 2501}


def test_report_totals_fail_on_malformed_record(spark, tmp_path):
    # The second line is intentionally malformed.
    (tmp_path / "report.csv").write_text("1,3,0,1,0,0,-0.6\n2,0,x,0,0,0,0.0\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        jobs.total_written_report(spark, str(tmp_path)).collect()
