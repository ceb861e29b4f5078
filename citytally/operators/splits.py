"""Deterministic train/test splits and fold assignment.

`randomSplit` depends on how the rows are partitioned, so a retried task or a resized cluster can
move a row to a different split. These expressions hash the row's key instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citytally.functions import ColumnOrName

SEED = 2015


def _hash_to_uniform(key: ColumnOrName, seed: int) -> Column:
    """Map the key to a uniform value in [0, 1) using the upper 53 bits of its hash."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)


def assign_train_test(
    key: ColumnOrName, train_fraction: float = 0.7, seed: int = SEED
) -> Column:
    """Assign `train` with probability `train_fraction`, and `test` otherwise."""
    return F.when(_hash_to_uniform(key, seed) < train_fraction, "train").otherwise(
        "test"
    )


def assign_fold(key: ColumnOrName, num_folds: int, seed: int = SEED) -> Column:
    """Assign a uniformly distributed fold index in [0, `num_folds`)."""
    return F.floor(_hash_to_uniform(key, seed) * num_folds).cast("int")
