"""Range partitioning for window operations on skewed keys.

A window partitioned by key sorts all of a key's rows in one task. Instead, the whole table,
ordered by key and sequence, is split into consecutive slices at randomly sampled boundary rows.
A hot key gets slices in proportion to its row count, even if all its timestamps are equal, and
windows run per key and slice. The choice of boundaries affects load balancing, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from citytally.sources.scratch import checkpoint_with_metrics

SLICE_COLUMN = "_slice"
ROWS_PER_SLICE = 100_000
# Boundaries are embedded in the query plan as a literal. Above this limit, slices grow instead.
MAX_BOUNDARIES = 2**16 - 1

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class Slices:
    """A range partitioning of a table by `columns`, a prefix of which must be a unique key."""

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        rows_per_slice: int = ROWS_PER_SLICE,
        max_cuts: int = MAX_BOUNDARIES,
    ):
        self._rows = df
        self._position = F.struct(*columns)
        self._type = df.select(*columns).schema.toNullable()
        self._cuts = self._draw_cuts(columns, rows_per_slice, max_cuts)

    def _draw_cuts(
        self, columns: Sequence[str], rows_per_slice: int, max_cuts: int
    ) -> list[str]:
        sampled = checkpoint_with_metrics(
            self._rows.select(*columns).sample(1 / rows_per_slice, seed=1)
        )
        if not sampled.row_count:
            return []
        # Boundaries are embedded in the plan as JSON, so only rows that round-trip exactly qualify.
        as_json = F.to_json(self._position, _JSON_OPTIONS)
        boundaries = (
            sampled.rows.sample(min(1.0, 0.9 * max_cuts / sampled.row_count), seed=2)
            .filter(F.from_json(as_json, self._type, _JSON_OPTIONS) == self._position)
            .orderBy(*columns)
            .limit(max_cuts)
        )
        return [boundary for (boundary,) in boundaries.select(as_json).collect()]

    def _literal(self, boundaries: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(boundaries)}]"), ArrayType(self._type), _JSON_OPTIONS
        )

    def numbered(self) -> DataFrame:
        """Add `_slice`, the number of boundaries before each row, found by binary search."""
        slice_id = F.col(SLICE_COLUMN)
        df = self._rows.withColumns(
            {SLICE_COLUMN: F.lit(0), "_position": self._position}
        )
        for depth in reversed(range(len(self._cuts).bit_length())):
            midpoints = self._literal(self._cuts[2**depth - 1 :: 2 ** (depth + 1)])
            above_midpoint = F.when(
                F.col("_position") > F.get(midpoints, slice_id), 1
            ).otherwise(0)
            df = df.withColumn(SLICE_COLUMN, 2 * slice_id + above_midpoint)
        return df.drop("_position")

    def row_before(self) -> Column:
        """Return the last row of the slice before `_slice`, which is the boundary row itself."""
        return F.get(self._literal(self._cuts), F.col(SLICE_COLUMN) - 1)
