"""Test the approximate reports against exact counts."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime

from citytally.operators.sketches import find_frequent_items
from citytally.plans.bikes.queries import approx_trip_durations
from citytally.plans.bikes.times import compute_duration_quantiles
from citytally.plans.sales.products import summarize_products_approx
from citytally.plans.sales.queries import approx_product_customers
from citytally.plans.sales.sql import SALES_SUMMARY
from citytally.plans.text.queries import approx_frequent_words
from tests.support import to_multiset, run_sql


def assert_frequent_items(reported, counts):
    total = counts.total()
    assert {item for item, n in counts.items() if n >= total / 1000} <= {
        row[0] for row in reported
    }
    for item, estimate, reported_total in reported:
        assert counts[item] >= total / 2000
        assert abs(estimate - counts[item]) <= total / 2000
        assert reported_total == total


def test_frequent_words(spark, data_dir):
    _, texts = run_sql("SELECT text FROM documents WHERE text IS NOT NULL", data_dir)
    counts = Counter(
        word.lower() for (text,) in texts for word in re.findall(r"[\w']+", text)
    )
    assert_frequent_items(approx_frequent_words(spark, data_dir).collect(), counts)


def test_finds_items_at_exact_threshold_among_many_rare_items(spark):
    item_expr = "if(id < 150000, 'a' || id div 300, if(id < 164900, 'b' || id div 149, 'c' || id))"
    df = spark.range(300_000, numPartitions=5).selectExpr(f"{item_expr} AS item")
    counts = Counter(dict(df.groupBy("item").count().collect()))
    with_nulls_df = df.union(spark.range(1000).selectExpr("NULL"))
    assert_frequent_items(
        find_frequent_items(with_nulls_df, "item", 1000).collect(), counts
    )


def test_approx_customer_counts(spark, data_dir):
    exact = {
        product: metrics for product, *metrics in run_sql(SALES_SUMMARY, data_dir)[1]
    }
    estimates = approx_product_customers(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for product, estimate, revenue in estimates:
        customer_count, exact_revenue = exact[product]
        assert abs(estimate - customer_count) <= max(3, 0.05 * customer_count)
        assert revenue == exact_revenue


def test_customer_estimates_hold_at_high_cardinality_and_ignore_duplicates(spark):
    purchases_df = spark.range(1, 2**19).selectExpr(
        "id AS customer_id",
        "string(length(bin(id)) - 1) AS product_id",
        "'1' AS item_cost",
    )
    estimates = summarize_products_approx(purchases_df).drop("total_revenue").collect()
    for product, estimate in estimates:
        assert abs(estimate - 2 ** int(product)) <= max(3, 0.05 * 2 ** int(product))
    with_duplicates_df = summarize_products_approx(
        purchases_df.union(purchases_df).repartition(3)
    )
    assert to_multiset(with_duplicates_df.drop("total_revenue")) == to_multiset(
        estimates
    )


def assert_quantiles(row, durations):
    assert row.trips == len(durations)
    assert list(row[2:]) == sorted(row[2:])
    for quantile, value in zip((0.5, 0.9, 0.99), row[2:]):
        min_rank = bisect_left(durations, value) + 1
        max_rank = bisect_right(durations, value)
        tolerance = 0.01 * len(durations) + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= quantile * len(durations) <= max_rank + tolerance


def test_trip_duration_quantiles(spark, data_dir):
    durations = defaultdict(list)
    sql = "SELECT start_station_name, starttime, stoptime FROM bike_trips"
    for station, *times in run_sql(sql, data_dir)[1]:
        try:
            start, stop = (
                datetime.strptime(time[:19], "%Y-%m-%d %H:%M:%S") for time in times
            )
        except (TypeError, ValueError):
            continue
        if station and stop > start:
            durations[station].append((stop - start).total_seconds())
    rows = approx_trip_durations(spark, data_dir).collect()
    assert len(rows) == len(durations)
    for row in rows:
        assert_quantiles(row, sorted(durations[row.station]))


def test_duration_quantiles_for_high_volume_station(spark):
    trips_df = spark.range(1, 100_001).selectExpr(
        "'hub' AS start_station_name",
        "'2018-05-01 00:00:00' AS starttime",
        "string(TIMESTAMP_NTZ'2018-05-01' + make_dt_interval(0, 0, 0, id)) AS stoptime",
    )
    assert_quantiles(compute_duration_quantiles(trips_df).first(), range(1, 100_001))
