import random
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from citytally.operators.joins import (
    lookup_join,
    suggest_one_edit_matches,
    sized_lookup_join,
)
from citytally.operators.ranges import RangeIndex, split_into_segments
from citytally.session import session_settings
from tests.support import to_multiset, get_final_plan

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_range_join_matches_nested_loop_join(spark, threshold):
    rng = random.Random(7)
    numbers = [0, 1, 1, 1, 2, 63, 64, 65, 4095, 4096, 300_000, 10**9, 10**18 - 1]

    def random_value():
        return rng.choices(numbers, k=rng.randint(1, 5))

    ranges = [(rng.choice("ab"), n, random_value(), random_value()) for n in range(300)]
    ranges += [("a", 300 + n, [1] * n + [2], [1] * n + [4096]) for n in range(5)]
    points = [
        (rng.choice(["a", "b", "c", None]), n, random_value()) for n in range(400)
    ]
    points += [("a", 400 + n, [1] * n + [64]) for n in range(5)] + [("a", -1, None)]
    expected = [
        (point_id, range_id)
        for key, point_id, point in points
        for range_key, range_id, low, high in ranges
        if key == range_key and point and low <= point <= high
    ]

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        ranges_df = spark.createDataFrame(ranges, ["key", "range_id", "low", "high"])
        points_df = spark.createDataFrame(points, ["key", "point_id", "point"])
        index = RangeIndex(split_into_segments(ranges_df, ["key"]), ["key"])
        assert to_multiset(
            index.join(points_df, "point").select("point_id", "range_id")
        ) == to_multiset(expected)
        outer_df = index.join(points_df, "point", "left").select("point_id", "range_id")
        assert outer_df.select("point_id").distinct().count() == len(points)
        assert to_multiset(outer_df.dropna()) == to_multiset(expected)


def test_segments_cover_range_without_gaps_or_overlaps(spark):
    rng = random.Random(12)

    def random_bound():
        return max(
            0, rng.randint(0, 130) * 64 ** rng.randint(0, 8) + rng.randint(-1, 1)
        )

    bounds = [sorted([random_bound(), random_bound()]) for _ in range(300)] + [
        [0, 10**18 - 1]
    ]
    rows = [(key, [low], [high]) for key, (low, high) in enumerate(bounds)]
    segments_df = split_into_segments(
        spark.createDataFrame(rows, ["key", "low", "high"]), ["key"]
    )
    spans = sorted(segments_df.selectExpr("key", "low[0]", "high[0]").collect())
    by_key = {
        key: [span[1:] for span in group]
        for key, group in groupby(spans, itemgetter(0))
    }
    for key, (low, high) in enumerate(bounds):
        starts, ends = zip(*by_key[key])
        assert [*starts, high + 1] == [low, *(end + 1 for end in ends)]
        assert len(starts) <= 32 * 14


@pytest.mark.parametrize(
    "shape", ["array({})", "array(7L, {})", "array(({}) * 1000000000)"]
)
def test_range_join_is_not_quadratic_for_hot_key(spark, no_broadcast, shape):
    """Comparing every point with every range would take 2 * 10**10 steps."""
    low = shape.format("id * 2")
    high = shape.format("id * 2 + 1")
    ranges_df = spark.range(100_000).selectExpr(
        "'main' AS key", f"{low} AS low", f"{high} AS high"
    )
    points_df = spark.range(200_000).selectExpr(
        "'main' AS key", f"{shape.format('id')} AS point"
    )
    index = RangeIndex(split_into_segments(ranges_df, ["key"]), ["key"])
    assert index.join(points_df, "point").count() == 200_000


@pytest.mark.parametrize(
    ("low", "high", "point"),
    [
        ("array(1L, id)", "array(2L, id)", "array(1L, id)"),
        ("array(7L)", "array(7L, id)", "array(7L, id)"),
        ("array(1L, 5L, id)", "array(3L, 5L, id)", "array(3L, 5L, id)"),
    ],
)
def test_join_row_count_scales_near_linearly_with_cross_block_ranges(
    spark, low, high, point
):
    def count_join_rows(num_ranges):
        df = spark.range(num_ranges).withColumn("key", F.lit("main"))
        segments_df = split_into_segments(
            df.selectExpr("key", f"{low} low", f"{high} high"), ["key"]
        )
        points_df = df.selectExpr("key", f"{point} AS point")
        return (
            RangeIndex(segments_df.distinct(), ["key"]).join(points_df, "point").count()
        )

    assert count_join_rows(2000) < 2.2 * count_join_rows(1000)


def test_wide_range_adds_lookups_only_for_its_own_key(spark):
    ranges = [("wide", [0], [10**17]), ("plain", [0], [9])]
    segments_df = split_into_segments(
        spark.createDataFrame(ranges, ["key", "low", "high"]), ["key"]
    )
    points_df = spark.createDataFrame([("wide", [5]), ("plain", [5])], ["key", "point"])
    lookup_counts_df = (
        RangeIndex(segments_df, ["key"])
        .join(points_df, "point", "left")
        .groupBy("key")
        .count()
    )
    assert dict(lookup_counts_df.collect()) == {"wide": 13, "plain": 1}


def test_lookup_join_allows_aqe_skew_handling(spark, no_broadcast):
    df = spark.range(60_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    with session_settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_final_plan(joined_df)
        assert joined_df.count() == 60_000


def test_lookup_join_does_not_match_null_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, None)], "x int, y string")
    joined_df = lookup_join(df, df.groupBy("x", "y").count(), ["x", "y"], "left")
    assert to_multiset(joined_df) == to_multiset([(1, "a", 1), (1, None, None)])


@pytest.mark.parametrize(
    ("size", "join"), [(2048, "BroadcastHashJoin"), (2049, "SortMergeJoin")]
)
def test_join_strategy_depends_on_measured_size(spark, size, join):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        assert join in get_final_plan(
            sized_lookup_join(spark.range(9), spark.range(5), "id", size)
        )


def is_one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.parametrize("padding", [0, 300])
def test_suggestions_match_brute_force_comparison(spark, padding):
    rng = random.Random(8)
    stems = {"".join(rng.choices("ABÉ𝄞", k=rng.randint(1, 6))) for _ in range(500)}
    names = [
        (rng.randint(1, 2), "X" * padding + stem + "Y" * padding)
        for stem in sorted(stems)
    ]
    known = names[::3]
    misspelt = [*names[1::3], *names[2::3], (1, "A" * 50_000)]
    expected = [
        (key, name, min(matches))
        for key, name in misspelt
        if (
            matches := [
                other
                for k, other in known
                if k == key and is_one_edit_apart(name, other)
            ]
        )
    ]
    dfs = (spark.createDataFrame(rows, ["key", "name"]) for rows in (misspelt, known))
    assert to_multiset(suggest_one_edit_matches(*dfs, ["key"], "name")) == to_multiset(
        expected
    )
