"""Invariants for reports whose full output cannot be reproduced in SQL.

Each entry pairs a Spark SQL query over the report's `result` with a DuckDB query it must match.
"""

from citytally.plans.bikes import queries as bikes
from citytally.plans.bikes import sql as bikes_sql
from citytally.plans.census import queries as census
from citytally.plans.sales import queries as sales
from citytally.plans.sales import sql as sales_sql
from citytally.plans.text import queries as text
from citytally.streaming import queries as streaming

_HAS_FEATURES = "age IS NOT NULL AND education_num IS NOT NULL"
_LABELED_ROWS = f"census_people WHERE {_HAS_FEATURES} AND category IS NOT NULL"

INVARIANTS = {
    census.census_tree_classifier: (
        "SELECT person_id, category, predicted IS NOT NULL FROM {result}",
        f"SELECT person_id, category, true FROM {_LABELED_ROWS}",
    ),
    census.train_test_split: (
        "SELECT person_id, split IN ('train', 'test') FROM {result}",
        "SELECT person_id, true FROM census_people",
    ),
    census.classification_error: (
        "SELECT sum(people), max(usable_rows), every(accuracy = correct / people) FROM {result}",
        f"SELECT count(*), count(*), true FROM {_LABELED_ROWS}",
    ),
    census.tree_rules: (
        "SELECT sum(people), every(correct <= people) FROM {result}",
        f"SELECT count(*), true FROM {_LABELED_ROWS}",
    ),
    census.tree_depth_selection: (
        "SELECT min(people), max(people), count_if(chosen) FROM {result}",
        f"SELECT count(*), count(*), 1 FROM {_LABELED_ROWS}",
    ),
    streaming.stream_census_scoring: (
        "SELECT person_id, scored, predicted IS NOT NULL FROM {result}",
        f"SELECT person_id, {_HAS_FEATURES}, {_HAS_FEATURES} FROM census_people",
    ),
    streaming.stream_closed_days: (
        "SELECT count(DISTINCT ride_date) = count(*),"
        " every(string(ride_date) = left(starttime, 10)) FROM {result}",
        "SELECT true, true",
    ),
    sales.approx_product_customers: (
        "SELECT product_id, total_revenue FROM {result}",
        f"SELECT product_id, total_revenue FROM ({sales_sql.SALES_SUMMARY})",
    ),
    text.approx_frequent_words: (
        "SELECT count(DISTINCT word) = count(*),"
        " every(approx_occurrences BETWEEN 1 AND total_words) FROM {result}",
        "SELECT true, true",
    ),
    bikes.approx_trip_durations: (
        "SELECT station, trips, p90_seconds BETWEEN p50_seconds AND p99_seconds FROM {result}",
        f"SELECT start_station_name, count(*), true FROM ({bikes_sql.TIMED_TRIPS})"
        " JOIN bike_trips USING (line_no)"
        " WHERE stopped_at > started_at AND start_station_name != '' GROUP BY 1",
    ),
    bikes.station_rank: (
        "SELECT round(sum(score), 6), every(score > 0) FROM {result}",
        "SELECT 1, true",
    ),
}
