"""Test queries against hand-computed results on sample data with ties, nulls and duplicates."""

from datetime import date, datetime

import pytest

from citytally.plans.bikes import queries as bikes
from citytally.plans.mail import queries as mail
from citytally.plans.parking import queries as parking
from citytally.plans.sales import queries as sales
from citytally.plans.schools import queries as schools
from citytally.plans.text import queries as text
from citytally.sources import feeds
from tests.support import to_multiset, table

ANN, BOB = "ann@corp.example", "bob@corp.example"
MAY_1, MAY_2 = date(2018, 5, 1), date(2018, 5, 2)


def make_timestamp(hour: int, day: int = 1) -> datetime:
    return datetime(2018, 5, day, hour)


def make_school_csv_line(dbn: str, name: str, bus: str, students: str) -> str:
    return ",".join(
        [dbn, name, "Bronx", *[""] * 7, bus, "N/A", *[""] * 5, students, *[""] * 40]
    )


TABLES = [
    (
        feeds.STREET_SEGMENTS,
        " ".join(feeds.STREET_SEGMENTS.types),
        [
            (2, "ELM STREET", "elm  st", 1, "11", "19", "12", "18"),
            (1, "ELM ST", None, 1, "1", "9", "2", "8"),
            *2 * [(3, "OAK", "Oak", 3, None, "9", "2", "8")],
            (None, "ASH", None, 1, "1", "9", "2", "8"),
        ],
    ),
    (
        feeds.PARKING_TICKETS,
        "summons_number issue_date violation_county house_number street_name",
        [
            *2 * [(1, "1/1/2019", "NY", "3", "Elm St")],
            (2, "1/1/2015", "MN", "012", "ELM ST"),
            (2, "1/1/2015", "MN", "12", "ELM ST"),
            (3, "1/1/2016", "NY", "205", "ELM ST"),
            (4, "1/1/2014", "NY", "3", "ELM ST"),
            *2 * [(5, None, None, None, None)],
        ],
    ),
    (
        feeds.BIKE_TRIPS,
        "bikeid starttime stoptime",
        [
            *2 * [(1, "2018-05-01 06:00:00+00", "2018-05-01 07:00:00")],
            (9, "2018-05-01 23:59:59-04", "2018-05-02 00:10:00"),
            (None, "2018-05-06 06:00:00", "2018-05-06 07:00:00"),
            (1, None, "N/A"),
        ],
    ),
    (
        feeds.DOCK_EVENTS,
        "event_time bikeid station_id event_kind",
        [
            (make_timestamp(6), 1, 5, "undock"),
            (make_timestamp(7), 2, 5, "undock"),
            *2 * [(make_timestamp(7), 1, 5, "dock")],
            (make_timestamp(1, day=2), 2, 5, "dock"),
            (None, 3, 5, "undock"),
            (make_timestamp(8), 3, None, "undock"),
        ],
    ),
    (
        feeds.TRIP_ARRIVALS,
        "arrived_at starttime",
        [
            *2 * [(make_timestamp(5, day=2), "5/1/2018 6:27")],
            (make_timestamp(6, day=2), "2018-05-01 06:27:00+00"),
            (make_timestamp(7), "2081-05-01 06:27:00"),
            (make_timestamp(7), "05/01/2008 06:27"),
            (make_timestamp(7), "5/1/18 6:27"),
            (make_timestamp(7), None),
        ],
    ),
    (
        feeds.MAIL_HEADERS,
        "sent_at sender recipients",
        [
            (make_timestamp(6), ANN, f"{BOB};{BOB};"),
            (make_timestamp(7), BOB, ANN),
            (make_timestamp(7), ANN, BOB),
            (make_timestamp(10), BOB, ANN),
            (None, None, None),
        ],
    ),
    (
        feeds.SCHOOL_DIRECTORY,
        "file_name file_line csv_line",
        [
            ("a.csv", 1, make_school_csv_line("dbn", "name", "bus", "7")),
            (
                "a.csv",
                2,
                make_school_csv_line("X1", '"Arts, ""New"""', '"B1, B2"', "501"),
            ),
            ("a.csv", 3, make_school_csv_line("X1", "", "N/A", "N/A")),
            ("a.csv", 4, ""),
            ("a.csv", 5, 'X2,"cut off'),
            ("a.csv", 6, "X3,short"),
            ("b.csv", 2, make_school_csv_line("X4", "Long", "", "9") + ","),
        ],
    ),
    (
        feeds.SAT_RESULTS,
        "dbn test_takers math_avg",
        [
            *2 * [("X1", "10", "400")],
            ("X1", "s", "s"),
            ("X1", None, "500"),
            ("X9", "1", "200"),
        ],
    ),
    (
        feeds.PURCHASES,
        "customer_id sale_date transaction_id product_id",
        [
            (None, "2015/01/01", "T1", "B"),
            *2 * [(7, "2016/01/01", "T1", "a")],
            (7, None, "T2", "a"),
            (7, "2015/01/01", "T2", "B"),
            (3, "junk", "T3", "B"),
            *5 * [(8, None, "T4", "")],
        ],
    ),
    (
        feeds.BUSINESS_BLURBS,
        "business_id about",
        [
            (1, "visit Blue Cafe. try Blue Cafe and Zoo Park."),
            (2, "near Zoo Park and Art Hall"),
            (3, None),
        ],
    ),
]

ELM_1 = (1, "1", "9", "2", "8")
ELM_2 = (2, "11", "19", "12", "18")
OAK = (3, None, "9", "2", "8")

EXPECTED = {
    parking.street_ticket_counts: [
        ("ELM ST", 1, 5),
        ("ELM STREET", 1, 0),
        ("OAK", 3, 0),
    ],
    parking.street_segment_index: [
        ("ELM ST", 1, 2, [ELM_1, ELM_2]),
        ("ELM STREET", 1, 1, [ELM_2]),
        ("OAK", 3, 1, [OAK]),
    ],
    parking.distinct_ticket_addresses: [
        ("ELM ST", 1, 2019, "3"),
        ("ELM ST", 1, 2015, "012"),
        ("ELM ST", 1, 2015, "12"),
        ("ELM ST", 1, 2016, "205"),
    ],
    parking.legacy_report_changes: [(1, 1, 0.2, 2, 0.4)],
    parking.uncovered_blocks: [("ELM ST", 1, "L", 2, 1, 1)],
    parking.repeated_summonses: [(1, 2, 1), (2, 2, 2), (5, 2, 1)],
    bikes.weekday_histogram: [(1, 6, 2, 3), (1, 23, 1, 3), (6, 6, 1, 1)],
    bikes.station_daily_needs: [(5, MAY_1, 2, 0, 0), (5, MAY_2, 0, 1, -1)],
    bikes.ride_feed_agreement: [(MAY_1, 1, 1, 1)],
    bikes.ride_arrival_audit: [(MAY_1, 4, 0, 0, 2, 2), (MAY_2, 3, 2, 1, 0, 0)],
    mail.element_counts: [
        (1, 3, 2, 16, 12),
        (2, 1, 1, 16, 12),
        (3, 1, 1, 16, 12),
        (4, 1, 1, 16, 12),
        (5, None, None, None, None),
    ],
    mail.mail_reply_times: [("Ann", 1, 1, 0.0, 0), ("Bob", 2, 1, 7200.0, 10800)],
    schools.csv_lenient_scan: [(2, "X1", 'Arts, "New"', "Bronx", "B1, B2", None, 501)],
    schools.school_score_join: [
        *2 * [(2, "X1", "Bronx", 501, 10, 400)],
        *2 * [(3, "X1", "Bronx", None, 10, 400)],
    ],
    schools.school_directory_audit: [
        *(
            ("a.csv", outcome, 1)
            for outcome in ("header", "empty", "bad_quoting", "too_short")
        ),
        ("a.csv", "parsed", 2),
        ("b.csv", "too_long", 1),
    ],
    sales.sorted_purchases: [
        (6, 3, "junk", 1),
        (5, 7, "2015/01/01", 2),
        (2, 7, "2016/01/01", 3),
        (3, 7, "2016/01/01", 4),
        (4, 7, None, 5),
        *((line_no, 8, None, line_no - 1) for line_no in range(7, 12)),
        (1, None, "2015/01/01", 11),
    ],
    sales.first_purchases: [
        (6, 3, "T3", "junk", "B", None),
        (2, 7, "T1", "2016/01/01", "a", None),
        (3, 7, "T1", "2016/01/01", "a", None),
        (4, 7, "T2", None, "a", None),
        (5, 7, "T2", "2015/01/01", "B", None),
        *((line_no, 8, "T4", None, "", None) for line_no in range(7, 12)),
    ],
    sales.products_bought_together: [("B", "a", 2, 3, 2, 1.0)],
    text.top_keywords: [
        (1, "Zoo Park", 2, 2),
        (2, "Art Hall", 1, 1),
        (3, "Blue Cafe", 1, 2),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("worked")
    for feed, columns, rows in TABLES:
        table(spark, feed, columns, rows).coalesce(1).write.parquet(
            f"{folder}/{feed.name}.parquet"
        )
    return str(folder)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(side_by_side, worked_dir, query):
    def check(spark, query):
        assert to_multiset(query(spark, worked_dir)) == to_multiset(EXPECTED[query])

    side_by_side(check)
