from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from citytally.operators.trends import sum_per_key
from citytally.sources.stored_table import StoredTable
from tests.support import SimulatedCrash, interrupted_commit


@pytest.fixture
def open_counts(spark, tmp_path):
    merge = partial(sum_per_key, keys=["key"], values=["n"])
    return partial(
        StoredTable, spark, str(tmp_path / "counts"), "key bigint, n bigint", merge
    )


def make_unit_counts_df(spark, keys):
    return spark.range(keys, numPartitions=1).select(
        F.col("id").alias("key"), F.expr("1L AS n")
    )


def test_new_table_is_empty(open_counts):
    assert open_counts().read().collect() == []


def test_adding_batch_is_idempotent_across_runs(spark, open_counts):
    for batch_id in ["a/b é", "c", "a/b é"]:
        open_counts().add(make_unit_counts_df(spark, 2), batch_id)
    assert dict(open_counts().read().collect()) == {0: 2, 1: 2}


def test_interrupted_write_is_not_visible_until_retry_commits(spark, open_counts):
    open_counts().add(make_unit_counts_df(spark, 1), "first")
    with interrupted_commit(), pytest.raises(SimulatedCrash):
        open_counts().add(make_unit_counts_df(spark, 2), "second")
    assert dict(open_counts().read().collect()) == {0: 1}
    open_counts().add(make_unit_counts_df(spark, 2), "second")
    assert dict(open_counts().read().collect()) == {0: 2, 1: 1}
    assert len(open_counts().unused_folders()) == 1


def test_replace_preserves_snapshot_for_existing_readers(spark, open_counts):
    counts = open_counts()
    counts.add(make_unit_counts_df(spark, 3), "first")
    snapshot_df = counts.read()
    counts.replace(make_unit_counts_df(spark, 1))
    assert (snapshot_df.count(), counts.read().count()) == (3, 1)
    assert all(Path(folder).exists() for folder in counts.unused_folders())


def test_small_batches_are_compacted_without_rewriting_large_batch(spark, open_counts):
    counts = open_counts(max_open_folders=3)
    counts.add(make_unit_counts_df(spark, 20_000), "large")
    large_files = set(counts.read().inputFiles())
    for batch_index in [*range(7), 0]:
        counts.add(make_unit_counts_df(spark, 1), f"small-{batch_index}")
    files = set(counts.read().inputFiles())
    assert large_files < files
    assert len({Path(file).parent for file in files}) <= 3
    expected = dict.fromkeys(range(20_000), 1) | {0: 8}
    assert dict(counts.read().collect()) == expected

    counts.compact()
    assert len({Path(file).parent for file in counts.read().inputFiles()}) == 1
    assert dict(counts.read().collect()) == expected
    assert counts.has("small-3")
