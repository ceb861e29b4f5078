"""Test slicing, lag, episode and running count operators against Python loops over sorted rows."""

import random
from datetime import datetime, timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from citytally.operators import running_level
from citytally.operators.sequences import find_episodes, with_previous
from citytally.operators.slices import SLICE_COLUMN, Slices
from tests.support import to_multiset

SLICE_SIZES = [1, 7, 10**9]
MIDNIGHT = datetime(2018, 5, 1)


@pytest.fixture(scope="module")
def log():
    """Return sorted (key, time, n, flag) rows with a hot key and many duplicate timestamps."""
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None, "", 'é"\n', "z"]
    times = [MIDNIGHT + timedelta(hours=7 * n, microseconds=n) for n in range(12)]
    rows = [
        (rng.choice(keys), rng.choice(times), n, rng.random() < 0.7) for n in range(400)
    ]
    return sorted(rows, key=lambda row: (repr(row[0]), *row[1:]))


@pytest.fixture(scope="module")
def shuffled(spark, log):
    rows = random.Random(4).sample(log, len(log))
    return spark.createDataFrame(
        rows, "key string, time timestamp_ntz, n long, flag boolean"
    )


@pytest.mark.parametrize("size", SLICE_SIZES)
def test_previous_rows_are_independent_of_slice_size(log, shuffled, size):
    result_df = with_previous(
        shuffled, ["key"], ["time", "n"], ["flag"], rows_per_slice=size
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, prev_row if prev_row and prev_row[0] == row[0] else None)
        for prev_row, row in zip([None, *log], log)
    )


@pytest.mark.parametrize("size", SLICE_SIZES)
def test_episodes_are_independent_of_slice_size(log, shuffled, size):
    runs = [list(run) for _, run in groupby(log, lambda row: (row[0], row[3]))]
    expected = [
        (
            run[0][0],
            run[0][1:3],
            len(run),
            next_run[0][1:3] if next_run[0][0] == run[0][0] else None,
        )
        for run, next_run in zip(runs, [*runs[1:], [["no such key"]]])
        if run[0][3]
    ]
    result_df = find_episodes(
        shuffled, ["key"], ["time", "n"], F.col("flag"), rows_per_slice=size
    )
    assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize("size", SLICE_SIZES)
def test_daily_levels_are_independent_of_slice_size(spark, log, size):
    rng = random.Random(5)
    events = sorted((time, n, rng.choice([1, -1])) for _, time, n, _ in log)
    expected, level = [], 0
    for day, changes in groupby(events, lambda event: event[0].date()):
        levels = list(accumulate((net for *_, net in changes), initial=level))
        expected.append((day, level, max(levels), levels[-1]))
        level = levels[-1]
    events_df = spark.createDataFrame(
        events[::-1], "time timestamp_ntz, sequence long, net int"
    )
    daily_df = running_level.summarise_events(events_df, rows_per_slice=size)
    assert to_multiset(running_level.compute_daily_levels(daily_df)) == to_multiset(
        expected
    )


def test_peak_level_equals_max_concurrent_intervals(spark):
    rng = random.Random(6)
    starts = [MIDNIGHT + timedelta(hours=rng.randrange(200)) for _ in range(300)]
    intervals = [
        (start, start + timedelta(hours=rng.randint(-2, 60))) for start in starts
    ]
    expected = max(
        sum(start <= instant < stop for start, stop in intervals) for instant in starts
    )
    df = spark.createDataFrame(
        [*intervals, (None, MIDNIGHT)], "a timestamp_ntz, b timestamp_ntz"
    )
    daily_df = running_level.summarise_instants(
        running_level.interval_changes(df, "a", "b")
    )
    assert running_level.compute_peak_level(daily_df).collect() == [(expected,)]


def test_hot_key_with_single_timestamp_is_split_across_slices(spark):
    df = spark.range(50_000).select(
        F.lit("hot").alias("key"), F.lit(0).alias("time"), "id"
    )
    sizes_df = (
        Slices(df, df.columns, rows_per_slice=500)
        .numbered()
        .groupBy(SLICE_COLUMN)
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < 5000


def test_slice_boundaries_are_capped_and_span_all_rows(spark):
    slices = Slices(spark.range(20_000), ["id"], rows_per_slice=2, max_cuts=100)
    sizes = slices.numbered().groupBy(SLICE_COLUMN).count().collect()
    assert len(sizes) <= 101
    assert max(size for _, size in sizes) < 3000


def test_slice_boundaries_are_constant_folded(shuffled):
    result_df = with_previous(shuffled, ["key"], ["time", "n"], [], rows_per_slice=10)
    assert "from_json" not in result_df._jdf.queryExecution().optimizedPlan().toString()
