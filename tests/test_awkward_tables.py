"""Run every query against empty tables and tables containing only edge-case values."""

import random
from datetime import datetime

import pytest

from citytally.catalog import discover_queries
from citytally.session import session_settings
from citytally.sources import feeds
from tests.invariants import INVARIANTS
from tests.sql_cases import SQL_CASES
from tests.support import assert_equals_sql, to_multiset, run_sql

FEEDS = [feed for feed in vars(feeds).values() if isinstance(feed, feeds.Feed)]
SEQUENTIAL_COLUMNS = {"line_no", "person_id", "business_id", "doc_id"}
NON_NULL_COLUMNS = {
    "summons_number",
    "source_file",
    "file_name",
    "file_line",
    "csv_line",
    "dbn",
}

# All values below, including the malformed ones, are synthetic test data.
NAMES = [
    "",
    " ",
    "a",
    "A",
    "a ",
    'b, "c"',
    "d\ne",
    "f\r\ng\\",
    "é",
    "É",
    "ｚ",
    "𝄞",
    "#",
    "N/A",
]
STREETS = [
    "ELM ST",
    "ELM ST",
    "elm\tst ",
    "Elm\nSt",
    "ÉLM ST",
    "ELM S𝄞",
    "OAK",
    "OAKS",
    "",
    "\xa0",
]
HOUSE_NUMBERS = [
    "0",
    "1",
    "01",
    "2",
    "7",
    "64",
    "7-1",
    "7-02",
    "7-2-3",
    "5000",
    "9" * 18,
    "9" * 19,
    "1A",
]
TIMESTAMP_STRINGS = [
    "2018-03-11 02:30:00",
    "2018-03-11 02:30:00-04",
    "2018-03-11 23:59:59x",
    "N/A",
    "",
]
TIMESTAMP_STRINGS += [
    "2018-03-12 00:00:00",
    "2018-11-04 01:30:00",
    "1500-03-01 10:00:00",
]
TIMESTAMP_STRINGS += ["2018-02-30 10:00:00"]
TIMESTAMPS = [
    datetime(2018, 3, day, 2, 30, 0, micro) for day in (10, 11, 13) for micro in (0, 1)
]
EMAIL_ADDRESSES = [
    f"{name}@corp.example"
    for name in ["a", "A", " a", "b.c", "b..c", "", *"defghijklé𝄞"]
]
EMAIL_ADDRESSES += ["a@corp.example@corp.example", "a@else.example", ""]
NUMERIC_STRINGS = ["0", "007", "400", "501", "999999", "1000000", "s", "", " 5"]
CSV_FIELDS = ["", "a", '"a"', "501", "501", "N/A", '"B1, B2, B1"', '"x ""y"" ; "', " a"]
TEXT_FRAGMENTS = [
    "Nova",
    "Éva",
    "the",
    "OF",
    "it's",
    "nova",
    "𝄞",
    "7_",
    *" " * 6,
    *".,\n\r\t\xa0\x1c",
]

VALUES_BY_COLUMN = {
    "issue_date": [
        "1/1/2015",
        "1/1/2016,08:30",
        "//2019/",
        "//2019",
        "1/1,/2017",
        "1/1/02018",
        "",
    ],
    "violation_county": ["NY", "NY", "MN", "K", "BKLYN", "ny", ""],
    "source_file": ["fy2015.csv", "FY2015.csv", "a/b [1]*.csv", ""],
    "file_name": ["a.csv", "_b é.csv"],
    "borocode": [1, 1, 1, 3, 4, 33],
    "physicalid": range(-5, 60),
    "bikeid": range(30),
    "house_number": HOUSE_NUMBERS,
    "street_name": [*STREETS, "EL ST", "OAK\x1c", "PINE"],
    "sale_date": [
        "2015/01/01",
        "2019/12/31",
        "1500/03/01",
        "2019/02/29",
        "2019/1/1",
        "",
    ],
    "item_cost": ["1", "-0.5", "10.99", "9" * 16, "1.234", "1\n", ""],
    "date_received": [
        "2012-1-1",
        "2019-01-05",
        "2020-02-29",
        "2019-02-29",
        "2019-01-05 ",
        "",
    ],
    "usertype": ["Subscriber", "subscriber", ""],
    "event_kind": ["dock", "undock", "undock", "Dock", ""],
    "sender": EMAIL_ADDRESSES,
    "dbn": ["", "a", "501", " a"],
    "survey_weight": [8.0, 0.25, 1e10],
    **dict.fromkeys(["full_stree", "st_label"], STREETS),
    **dict.fromkeys(["l_low_hn", "l_high_hn", "r_low_hn", "r_high_hn"], HOUSE_NUMBERS),
    **dict.fromkeys(["starttime", "stoptime"], TIMESTAMP_STRINGS),
    **dict.fromkeys(["event_time", "sent_at", "scraped_at", "arrived_at"], TIMESTAMPS),
    **dict.fromkeys(["test_takers", "math_avg"], NUMERIC_STRINGS),
}

# Columns built by joining random fragments: (fragments, separator, possible fragment counts).
COMPOSITE_COLUMN_SPECS = {
    "recipients": (EMAIL_ADDRESSES, ";", range(4)),
    "csv_line": (CSV_FIELDS * 40 + ['"cut', "x\ry"], ",", [0, 57, 58, 58, 58, 58, 59]),
    "status_text": (
        ["A", "A", ",", ",B", " : ", " : ", " : Delays", "delays"],
        "",
        range(5),
    ),
    **dict.fromkeys(
        ["text", "about", "earlier_about"], (TEXT_FRAGMENTS, "", range(40))
    ),
}

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/New_York",
}


def generate_edge_case_value(rng, column, dtype, row_index):
    if column in SEQUENTIAL_COLUMNS:
        return 7 * row_index - 100
    if column not in NON_NULL_COLUMNS and rng.random() < 0.05:
        return None
    if column in COMPOSITE_COLUMN_SPECS:
        fragments, separator, counts = COMPOSITE_COLUMN_SPECS[column]
        return separator.join(rng.choices(fragments, k=rng.choice(counts)))
    return rng.choice(
        VALUES_BY_COLUMN.get(column, NAMES if dtype == "string" else range(-1, 4))
    )


def write_tables(spark, output_dir, row_count, seed=11):
    rng = random.Random(seed)
    for feed in FEEDS:
        rows = [
            tuple(
                generate_edge_case_value(rng, column, dtype, row_index)
                for column, dtype in feed.types.items()
            )
            for row_index in rng.sample(range(row_count), row_count)
        ]
        path = str(output_dir / f"{feed.name}.parquet")
        spark.createDataFrame(rows, feed.schema).coalesce(2).write.parquet(path)
    return str(output_dir)


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("awkward"), 300)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), 0)


@pytest.mark.parametrize("query", discover_queries().values())
def test_edge_cases_without_auto_broadcast_in_non_utc_time_zone(
    side_by_side, awkward_dir, query
):
    def check(spark, query):
        with session_settings(spark, CLUSTER_LIKE_CONF):
            result = query(spark, awkward_dir)
            if query in SQL_CASES:
                assert_equals_sql(result, SQL_CASES[query], awkward_dir)
            else:
                actual_sql, expected_sql = INVARIANTS[query]
                actual = spark.sql(actual_sql, result=result)
                assert to_multiset(actual) == to_multiset(
                    run_sql(expected_sql, awkward_dir)[1]
                )

    side_by_side(check)


@pytest.mark.parametrize("query", discover_queries().values())
def test_empty_tables(side_by_side, empty_dir, query):
    def check(spark, query):
        result = query(spark, empty_dir)
        if query in SQL_CASES:
            assert_equals_sql(result, SQL_CASES[query], empty_dir)
        else:
            assert result.collect() == []

    side_by_side(check)
