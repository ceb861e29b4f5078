"""Input feed definitions and their schemas.

A feed is delivered as CSV or text files and archived as the Parquet table `NAME.parquet`.
Fields that may be dirty are declared as strings and parsed by the job that needs them.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from citytally.session import BYTES_PER_PARTITION, configure_shuffle_partitions
from citytally.sources.filesystem import FileSystemClient


@dataclass(frozen=True)
class Feed:
    """A feed's table name, column types and CSV header aliases.

    `times` lists the columns that contain timestamps.
    """

    name: str
    types: Mapping[str, str]
    other_headings: Mapping[str, str] = field(default_factory=dict)
    times: frozenset[str] = frozenset()

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def column_for(self, heading: str) -> str:
        """Map a CSV heading to its column name, e.g. `Issue Date` to `issue_date`."""
        name = re.sub(r"\W+", "_", heading.lower()).strip("_")
        return self.other_headings.get(name, name)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the feed's archived table from `data_dir` and size shuffle partitions for it."""
        configure_shuffle_partitions(spark, self.size(spark, data_dir))
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def read_spread(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the archived table, repartitioning small inputs for expensive per-row work.

        A small file may be a single row group, which only one task can read, so a small table with
        fewer files than cores is repartitioned across all cores. Other tables are left unchanged.
        """
        df = self.read(spark, data_dir)
        num_cores = spark.sparkContext.defaultParallelism
        if (
            self.size(spark, data_dir) < BYTES_PER_PARTITION
            and len(df.inputFiles()) < num_cores
        ):
            return df.repartition(num_cores)
        return df

    def size(self, spark: SparkSession, data_dir: str) -> int:
        """Return the total size of the archived table's files in bytes."""
        return FileSystemClient(spark).size(f"{data_dir}/{self.name}.parquet")


PARKING_TICKETS = Feed(
    "parking_tickets",
    {
        "summons_number": "bigint",
        "issue_date": "string",
        "violation_code": "int",
        "violation_county": "string",
        "house_number": "string",
        "street_name": "string",
        "source_file": "string",
    },
)

STREET_SEGMENTS = Feed(
    "street_segments",
    {
        "physicalid": "bigint",
        "full_stree": "string",
        "st_label": "string",
        "borocode": "int",
        "l_low_hn": "string",
        "l_high_hn": "string",
        "r_low_hn": "string",
        "r_high_hn": "string",
    },
)

PURCHASES = Feed(
    "purchases",
    {
        "line_no": "bigint",
        "customer_id": "bigint",
        "transaction_id": "string",
        "sale_date": "string",
        "product_id": "string",
        "item_cost": "string",
    },
    other_headings={"date": "sale_date"},
)

COMPLAINTS = Feed(
    "complaints",
    {
        "line_no": "bigint",
        "date_received": "string",
        "product": "string",
        "sub_product": "string",
        "issue": "string",
        "sub_issue": "string",
        "narrative": "string",
        "public_response": "string",
        "company": "string",
        "complaint_id": "bigint",
    },
    other_headings={
        "consumer_complaint_narrative": "narrative",
        "company_public_response": "public_response",
    },
)

BIKE_TRIPS = Feed(
    "bike_trips",
    {
        "line_no": "bigint",
        "starttime": "string",
        "stoptime": "string",
        "start_station_id": "bigint",
        "start_station_name": "string",
        "end_station_id": "bigint",
        "end_station_name": "string",
        "bikeid": "bigint",
        "usertype": "string",
        "gender": "int",
    },
    times=frozenset({"starttime", "stoptime"}),
)

TRIP_ARRIVALS = Feed(
    "trip_arrivals",
    {
        "line_no": "bigint",
        "arrived_at": "timestamp_ntz",
        "bikeid": "bigint",
        "tripduration": "int",
        "starttime": "string",
        "stoptime": "string",
        "start_station_name": "string",
        "end_station_name": "string",
        "birth_year": "int",
    },
    times=frozenset({"arrived_at", "starttime", "stoptime"}),
)

DOCK_EVENTS = Feed(
    "dock_events",
    {
        "line_no": "bigint",
        "event_time": "timestamp_ntz",
        "bikeid": "bigint",
        "station_id": "bigint",
        "event_kind": "string",
    },
    other_headings={"time": "event_time", "event": "event_kind"},
    times=frozenset({"event_time"}),
)

MAIL_HEADERS = Feed(
    "mail_headers",
    {
        "line_no": "bigint",
        "sent_at": "timestamp_ntz",
        "sender": "string",
        "recipients": "string",
    },
    other_headings={"date": "sent_at", "from": "sender", "to": "recipients"},
)

SCHOOL_DIRECTORY = Feed(
    "school_directory",
    {
        "line_no": "bigint",
        "file_name": "string",
        "file_line": "int",
        "csv_line": "string",
    },
)

SAT_RESULTS = Feed(
    "sat_results",
    {
        "dbn": "string",
        "school_name": "string",
        "test_takers": "string",
        "reading_avg": "string",
        "math_avg": "string",
        "writing_avg": "string",
    },
    other_headings={
        "num_of_sat_test_takers": "test_takers",
        "sat_critical_reading_avg_score": "reading_avg",
        "sat_math_avg_score": "math_avg",
        "sat_writing_avg_score": "writing_avg",
    },
)

CENSUS_PEOPLE = Feed(
    "census_people",
    {
        "person_id": "bigint",
        "age": "int",
        "work_sector": "string",
        "education_num": "int",
        "hours_per_week": "int",
        "survey_weight": "double",
        "category": "string",
    },
)

SERVICE_UPDATES = Feed(
    "service_updates",
    {"line_no": "bigint", "scraped_at": "timestamp_ntz", "status_text": "string"},
)

BUSINESS_BLURBS = Feed(
    "business_blurbs",
    {"business_id": "bigint", "about": "string", "earlier_about": "string"},
)

DOCUMENTS = Feed("documents", {"doc_id": "bigint", "text": "string"})
