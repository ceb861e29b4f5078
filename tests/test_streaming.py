"""Test late data, restarts and failure recovery. Each harness run uses a new job instance."""

import os
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from citytally.session import session_settings
from citytally.sources.csv_files import write_csv
from citytally.sources.feeds import STREET_SEGMENTS
from citytally.streaming.bikes import (
    LatestBikeLocations,
    FinalizedFirstRides,
    FirstRides,
    HourHistogram,
    TripIngest,
)
from citytally.streaming.mail import ReciprocalPairs
from citytally.streaming.parking import SegmentYearCounts
from citytally.streaming.peaks import EventPeak, TripPeak
from citytally.streaming.sales import SalesSummary
from citytally.streaming.transit import LineStatus
from tests.support import to_multiset, interrupted_commit, table

BEFORE_AND_AFTER_COMMIT = pytest.mark.parametrize("after", [False, True])


class StreamingJobHarness:
    """Writes rows to a streaming job's input directory and runs the job."""

    def __init__(
        self, spark, folder, job_type, fields, file_format="parquet", **options
    ):
        self.spark = spark
        self.inbox = str(folder / "inbox")
        self.feed = job_type.feed
        self.fields = fields
        self.file_format = file_format
        self.job = lambda: job_type(spark, str(folder / "job"), **options)
        self.deliveries = count()

    def drop(self, *rows):
        df = table(self.spark, self.feed, self.fields, rows).coalesce(1)
        batch_dir = f"{self.inbox}/{next(self.deliveries)}"
        if self.file_format == "csv":
            write_csv(df, batch_dir)
        else:
            df.write.parquet(batch_dir)

    def run(self, **options):
        self.job().catch_up(
            self.inbox, file_format=self.file_format, partitions=2, **options
        )
        return self.job().result()

    def deliver(self, *rows):
        self.drop(*rows)
        return self.run()

    def deliver_with_failure(self, *rows, **failure_options):
        with interrupted_commit(**failure_options), pytest.raises(
            StreamingQueryException
        ):
            self.deliver(*rows)
        return self.run()


@BEFORE_AND_AFTER_COMMIT
def test_sales_summary_deduplicates_customers_and_counts_revenue_exactly_once(
    spark, tmp_path, after
):
    harness = StreamingJobHarness(
        spark, tmp_path, SalesSummary, "customer_id product_id item_cost"
    )
    assert harness.deliver((1, "P", "1"), (1, "P", "1")).collect() == [("P", 1, 2)]
    result = harness.deliver_with_failure(
        (1, "P", "1"), (2, "P", "4"), (3, "P", "N/A"), after=after
    )
    assert result.collect() == [("P", 2, 7)]
    assert harness.deliver((2, "P", "-2")).collect() == [("P", 2, 5)]


@BEFORE_AND_AFTER_COMMIT
def test_pair_is_emitted_once_when_it_becomes_reciprocal(spark, tmp_path, after):
    # These email addresses are synthetic test data.
    ann, bob = "ann@corp.example", "bob@corp.example"
    harness = StreamingJobHarness(spark, tmp_path, ReciprocalPairs, "sender recipients")
    assert harness.deliver((ann, bob), (ann, bob), (bob, bob)).collect() == []
    assert harness.deliver_with_failure((bob, ann), after=after).collect() == [
        ("Ann", "Bob")
    ]
    assert harness.deliver((bob, ann), (ann, bob)).collect() == [("Ann", "Bob")]


@BEFORE_AND_AFTER_COMMIT
def test_hour_histogram_does_not_double_count_on_retry(spark, tmp_path, after):
    harness = StreamingJobHarness(spark, tmp_path, HourHistogram, "starttime")
    assert harness.deliver_with_failure(
        ["2018-05-09 06:00:00"], after=after
    ).collect() == [(6, 1)]
    assert harness.deliver(["2018-05-01 06:59:59"], ["N/A"]).collect() == [(6, 2)]


def test_ingest_is_exactly_once_after_failure_between_table_commits(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, TripIngest, "starttime stoptime usertype", "csv"
    )
    rows = [
        ("2018-05-02 06:00:00", "2018-05-01 06:00:00", "a,\nb"),
        ("N/A", None, "c,\nd"),
    ]
    assert harness.deliver_with_failure(*rows, nth=2).select("line_no").collect() == [
        (1,)
    ]
    rejected_df = harness.job().quarantine.read()
    assert rejected_df.select("starttime", "stoptime", "usertype").collect() == rows[1:]


def test_earlier_ride_replaces_stored_first_ride(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, FirstRides, "line_no starttime")
    assert harness.deliver((5, "2018-05-01 07:00:00")).first().line_no == 5
    harness.drop((9, "2018-05-01 06:00:00"))
    harness.drop((8, "2018-05-01 06:00:00+00"), (1, "2018-05-01 08:00:00"))
    assert harness.run(files_per_batch=1).select("line_no").collect() == [(8,)]


def test_finalized_day_is_emitted_once_and_ignores_late_data(spark, tmp_path):
    def deliver_and_collect(*rows):
        return sorted(harness.deliver(*rows).select("ride_date", "line_no").collect())

    harness = StreamingJobHarness(
        spark, tmp_path, FinalizedFirstRides, "line_no starttime", patience="6 hours"
    )
    first = (date(2018, 5, 1), 4)
    second = (date(2018, 5, 2), 2)
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        pending_rides = [(1, "2018-05-01 23:00:00"), (2, "2018-05-02 05:00:00")]
        assert deliver_and_collect(*pending_rides, (3, "9000-01-01 00:00:00")) == []
        assert deliver_and_collect(
            (4, "2018-05-01 01:00:00"), (5, "2018-05-02 07:00:00")
        ) == [first]
        assert deliver_and_collect(
            (6, "2018-05-01 00:30:00"), (7, "2018-05-09 07:00:00")
        ) == [first, second]
    assert harness.job().table.read().count() == 1


def test_outlier_year_is_quarantined_without_advancing_watermark(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, FinalizedFirstRides, "line_no starttime"
    )
    may_rides = [(day, f"2018-05-{day:02d} 08:00:00") for day in range(1, 31)]
    harness.deliver((99, "2019-05-01 08:00:00"), *may_rides[:10])
    emitted_df = harness.deliver_with_failure(*may_rides[10:], nth=3)
    assert sorted(row.line_no for row in emitted_df.collect()) == list(range(1, 30))
    assert harness.job().quarantine.read().select("line_no").collect() == [(99,)]


def test_running_count_applies_late_events_in_event_order(spark, tmp_path):
    early = datetime(2018, 5, 1)
    late = datetime(2018, 5, 9)
    harness = StreamingJobHarness(
        spark, tmp_path, EventPeak, "line_no event_time event_kind"
    )
    rows = [(1, late, "undock"), (3, late, "undock"), (4, late, "undock")]
    assert harness.deliver(*rows).collect() == [(3,)]
    assert harness.deliver_with_failure((2, late, "dock"), nth=2).collect() == [(2,)]
    assert harness.deliver((9, early, "dock")).collect() == [(1,)]
    assert harness.deliver((10, None, "dock")).collect() == [(1,)]


def test_late_multi_day_trip_increases_peak_on_intermediate_days(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, TripPeak, "starttime stoptime")
    assert harness.deliver(
        ("2018-05-05 10:00:00", "2018-05-05 11:00:00")
    ).collect() == [(1,)]
    assert harness.deliver(
        ("2018-05-05 09:00:00", "2018-05-05 10:00:00")
    ).collect() == [(1,)]
    long_trip = ("2018-05-01 00:00:00", "2018-05-09 00:00:00")
    assert harness.deliver_with_failure(long_trip, after=True).collect() == [(2,)]


def test_stale_status_does_not_overwrite_latest_status(spark, tmp_path):
    early = datetime(2018, 5, 1)
    late = datetime(2018, 5, 2)
    harness = StreamingJobHarness(
        spark, tmp_path, LineStatus, "line_no scraped_at status_text"
    )
    harness.deliver((2, late, "A : Delays"))
    result = harness.deliver(
        (1, late, "A : Suspended"), (3, early, "A,B : Good Service")
    )
    expected = [("A", "Delays", late, 2, True), ("B", "Good Service", early, 3, False)]
    assert to_multiset(result) == to_multiset(expected)


def test_running_job_ingests_new_files_and_zero_fills_missing_years(spark, tmp_path):
    segment = (1, "ELM ST", None, 1, "1", "9", "2", "8")
    segments = spark.createDataFrame([segment], STREET_SEGMENTS.schema)
    fields = "issue_date street_name house_number violation_county"
    harness = StreamingJobHarness(
        spark, tmp_path, SegmentYearCounts, fields, segments=segments
    )
    harness.drop(("1/1/2019", "ELM ST", "3", "NY"))
    query = harness.job().start(harness.inbox, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        harness.drop(
            ("1/1/2015", "ELM ST", "3", "NY"), ("1/1/2019", "ELM ST", "3", "NY")
        )
        query.processAllAvailable()
        assert [row.tickets for row in sorted(harness.job().result().collect())] == [
            1,
            0,
            0,
            0,
            2,
        ]
    finally:
        query.stop()


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_file_with_old_mtime_is_processed_exactly_once_after_restart(
    spark, tmp_path, file_format
):
    harness = StreamingJobHarness(
        spark, tmp_path, HourHistogram, "starttime", file_format
    )
    harness.deliver(["2018-05-09 06:00:00"])
    harness.drop(["2018-04-01 06:00:00"])
    for path in Path(harness.inbox, "1").iterdir():
        os.utime(path, (0, path.stat().st_mtime - 31 * 86_400))
    assert harness.run().collect() == harness.run().collect() == [(6, 2)]


def write_inbox_file(inbox: Path, name: str, content: str) -> None:
    (inbox / "_incoming").write_bytes(content.encode())
    os.utime(inbox / "_incoming", (0, 10**9 - len(list(inbox.iterdir())) * 10**7))
    (inbox / "_incoming").rename(inbox / name)


def make_dock_events_csv(*events: str) -> str:
    lines = (f"2015-02-01 {event}\r\n" for event in events)
    return "time,bikeid,station_id,event\r\n" + "".join(lines)


@pytest.mark.parametrize(
    ("job_type", "options", "content", "expected"),
    [
        (
            EventPeak,
            {},
            make_dock_events_csv(
                "07:00:00,1,5,undock", "08:00:00,2,5,undock", "08:00:00,1,6,dock"
            ),
            [(2,)],
        ),
        (
            SalesSummary,
            {
                "headings": ["Customer ID", "Product ID", "Item Cost"],
                "multi_line": True,
            },
            'Customer ID,Product ID,Item Cost\r\n1,"P\n",2\r\n2,"P\n",3\n',
            [("P\n", 2, 5)],
        ),
    ],
    ids=["dock log", "purchases"],
)
def test_job_started_on_empty_inbox_ingests_raw_csv(
    spark, tmp_path, job_type, options, content, expected
):
    (inbox := tmp_path / "inbox").mkdir()
    job = job_type(spark, str(tmp_path / "job"))
    query = job.start(
        str(inbox), file_format="csv", interval="1 second", partitions=2, **options
    )
    try:
        query.processAllAvailable()
        write_inbox_file(inbox, "first.csv", content)
        query.processAllAvailable()
        assert job.result().collect() == expected
    finally:
        query.stop()


def test_latest_location_is_selected_by_time_then_file_name_then_line_number(
    spark, tmp_path
):
    (inbox := tmp_path / "inbox").mkdir()
    job = LatestBikeLocations(spark, str(tmp_path / "job"))
    job.catch_up(str(inbox))
    assert job.result().collect() == []
    tied_events = ["08:00:00,1,9,undock", "08:00:00,2,9,undock", "08:00:00,2,,dock"]
    write_inbox_file(
        inbox,
        "b.csv",
        make_dock_events_csv(*tied_events, "08:00:00,3,9,undock", "09:00:00,1,7,fault"),
    )
    with interrupted_commit(), pytest.raises(StreamingQueryException):
        job.catch_up(str(inbox))
    write_inbox_file(
        inbox,
        "a.csv",
        make_dock_events_csv(
            "08:00:00,1,4,dock", "09:00:00,3,4,dock", "09:00:00,,4,dock"
        ),
    )
    job.catch_up(str(inbox))
    eight_am = datetime(2015, 2, 1, 8)
    nine_am = datetime(2015, 2, 1, 9)
    expected = [
        (1, True, 9, eight_am),
        (2, False, None, eight_am),
        (3, False, 4, nine_am),
    ]
    assert to_multiset(job.result()) == to_multiset(expected)
