"""Command-line interface: `python -m citytally COMMAND ...`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytally.catalog import discover_queries
from citytally.functions.text import TOKENIZERS
from citytally.plans.bikes import jobs as bikes
from citytally.plans.census import jobs as census
from citytally.plans.complaints import jobs as complaints
from citytally.plans.mail import jobs as mail
from citytally.plans.parking import jobs as parking
from citytally.plans.parking.rules import (
    CURRENT_RULES,
    LEGACY_COUNTY_CODES,
    LEGACY_RULES,
)
from citytally.plans.sales import jobs as sales
from citytally.plans.schools import jobs as schools
from citytally.plans.text import jobs as text
from citytally.plans.transit import jobs as transit
from citytally.session import build_session
from citytally.sources.csv_files import write_csv
from citytally.streaming import jobs as streaming

_TIME_FORMAT_HELP = "a second layout in which times are written: 'M/d/yyyy H:mm'"
_RULE_OPTIONS = (
    "years",
    "county_codes",
    "distinct_addresses",
    "every_match",
    "equal_names_twice",
)


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a report over a folder of archived Parquet tables."""
    return discover_queries()[name](spark, data_dir)


def _add_command(
    subparsers, name: str, job: Callable[..., DataFrame]
) -> argparse.ArgumentParser:
    """Register a subcommand whose arguments map to the job's parameters after `spark`."""
    summary = inspect.getdoc(job).splitlines()[0]
    command = subparsers.add_parser(
        name,
        help=summary.replace("%", "%%"),
        description=inspect.getdoc(job),
        argument_default=argparse.SUPPRESS,
    )
    command.set_defaults(job=job)
    command.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new folder"
    )
    command.add_argument("--save-as", choices=["csv", "parquet"], default="csv")
    parameters = inspect.signature(job).parameters
    if "multi_line" in parameters:
        command.add_argument(
            "--single-line",
            dest="multi_line",
            action="store_false",
            help="fail if any cell holds a line break",
        )
    if "time_format" in parameters:
        command.add_argument("--time-format", help=_TIME_FORMAT_HELP)
    if "overwrite" in parameters:
        command.add_argument(
            "--overwrite",
            action="store_true",
            help="set an earlier report aside once the new one is complete",
        )
    return command


def _add_parking_rule_options(command: argparse.ArgumentParser) -> None:
    command.set_defaults(rules=CURRENT_RULES)
    add = command.add_argument_group("rules").add_argument
    add("--years", type=int, nargs="+", metavar="YEAR", help="the years to report")
    add(
        "--distinct-addresses", action="store_true", help="count an address once a year"
    )
    add(
        "--every-match",
        action="store_true",
        help="count a ticket on all segments that hold it",
    )
    add(
        "--equal-names-twice",
        action="store_true",
        help="count double where label equals name",
    )
    add(
        "--old-county-codes",
        dest="county_codes",
        action="store_const",
        const=LEGACY_COUNTY_CODES,
    )
    add(
        "--legacy",
        dest="rules",
        action="store_const",
        const=LEGACY_RULES,
        help="the four above",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="citytally", description="Reports over city data feeds."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str, job: Callable[..., DataFrame], *path_args: str
    ) -> argparse.ArgumentParser:
        command = _add_command(subparsers, name, job)
        for arg_name in path_args:
            command.add_argument(arg_name, nargs="+" if arg_name == "paths" else None)
        return command

    path_args = ("tickets_folder", "segments_file", "output_folder")
    trends = add("parking-trends", parking.write_trend_report, *path_args)
    trends.add_argument(
        "--report-file", help="also deliver the report as this one file"
    )
    _add_parking_rule_options(trends)
    _add_parking_rule_options(
        add("parking-total", parking.total_written_report, "report_path")
    )
    path_args = ("inbox", "segments_file", "store")
    _add_parking_rule_options(
        add("parking-refresh", parking.refresh_trend_report, *path_args)
    )

    add("sales-summary", sales.write_sales_summary, "input_path", "output_file")
    add("sales-baskets", sales.write_basket_report, "input_path", "output_folder")
    add("sales-load", sales.load_purchases, "input_path", "store")

    add(
        "complaints-report",
        complaints.write_complaints_report,
        "input_path",
        "output_file",
    )
    add(
        "complaints-positional",
        complaints.write_positional_report,
        "input_path",
        "output_folder",
    )
    add("complaints-merge", complaints.merge_exports, "inbox", "store")

    add("trips-per-hour", bikes.count_trips_per_hour, "path")
    add("first-rides", bikes.write_first_rides, "path", "output_folder")
    add("event-peak", bikes.find_event_peak, "path")
    add("trip-peak", bikes.find_trip_peak, "path")
    add("stations", bikes.count_station_trips, "path").add_argument(
        "--more-than", type=int
    )
    add("station-pairs", bikes.count_station_pairs, "path")
    add("top-stations", bikes.find_top_stations, "path")

    add("reciprocal-pairs", mail.list_reciprocal_pairs, "path").add_argument("--domain")

    scores = add(
        "school-scores", schools.mean_math_scores, "directory_path", "results_path"
    )
    scores.add_argument("--by", choices=schools.GROUPINGS)

    add("delayed-lines", transit.list_delayed_lines, "path")
    add("expand-status", transit.expand_status_lines, "path")

    add("word-count", text.count_words, "paths").add_argument(
        "--tokenizer", choices=TOKENIZERS
    )
    add("top-words", text.find_top_words, "paths")
    add("most-used-word", text.find_most_used_word, "paths")
    add("text-stats", text.measure_files, "paths")
    keywords = add("keywords", text.extract_file_keywords, "paths")
    keywords.add_argument("--keep-trailing-stopwords", action="store_true")

    tree = add("census-tree", census.classify_people, "path")
    tree.add_argument("--max-depth", type=int)
    tree.add_argument("--model-path", help="save the fitted model here")
    add("csv-profile", census.profile_csv_folder, "folder")

    query = add("query", run_query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("data_dir")

    stream = add("stream", streaming.run_stream)
    stream.add_argument("name", choices=streaming.STREAM_JOBS)
    stream.add_argument("inbox")
    stream.add_argument("folder")
    stream.add_argument("--file-format", choices=["csv", "parquet"])
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--interval", help="keep running and look for files this often: '1 minute'"
    )
    stream.add_argument(
        "--partitions", type=int, help="of the state; fixed at the first run"
    )
    stream.add_argument(
        "--segments-file", help="the street segments, for segment-counts"
    )
    stream.add_argument("--model-path", help="the saved tree, for census-scoring")
    stream.add_argument(
        "--domain", help="the staff's mail domain, for reciprocal-pairs"
    )
    stream.add_argument(
        "--patience", help="how long closed-days waits for late rides: '6 hours'"
    )
    stream.add_argument(
        "--max-gap-days", type=int, help="the longest pause for closed-days"
    )
    stream.add_argument(
        "--headings", nargs="+", help="the CSV header, if the inbox may be empty"
    )
    stream.add_argument(
        "--multi-line", action="store_true", help="CSV cells may span lines"
    )
    stream.add_argument("--time-format", help=_TIME_FORMAT_HELP)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then save its result or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("citytally").setLevel(logging.INFO)

    job = options.pop("job")
    output_dir = options.pop("save", None)
    file_format = options.pop("save_as")
    if "rules" in options:
        overrides = {
            name: options.pop(name) for name in _RULE_OPTIONS if name in options
        }
        options["rules"] = replace(options["rules"], **overrides)
    master = options.pop("master")
    spark = SparkSession.getActiveSession() or build_session(master=master)
    result_df = job(spark, **options)

    if not output_dir:
        result_df.show(truncate=False)
    elif file_format == "csv":
        nested_cols = [
            name
            for name, dtype in result_df.dtypes
            if dtype.startswith(("array", "struct"))
        ]
        write_csv(
            result_df.withColumns({name: F.to_json(name) for name in nested_cols}),
            output_dir,
        )
    else:
        result_df.write.parquet(output_dir)
