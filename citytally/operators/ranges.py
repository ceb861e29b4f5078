"""Range join that matches points to the inclusive ranges containing them.

Points and the bounds `low` and `high` are arrays of non-negative integers (groups), compared
lexicographically. Joining on the keys alone would compare every point of a key with every range
of that key in a single task. Instead, each key is binned into grid cells, each range is split
into one segment per cell, and a point is only compared with the segments in its cell.

No single cell width suits both `1..99` and `0..999999999`, so there are several grids, each 16
times coarser than the previous one. A range is covered by fine cells at its ends and
progressively coarser cells towards its middle. A point probes its finest cell, plus one cell in
each coarser grid that its key uses. A range whose bounds share a prefix, such as `68-1..68-99`,
is split on the first group that differs. A range that spans prefixes, such as `68-31..70-20`,
first has a head and a tail split off, each within a single prefix.

Ranges that fully cover a cell produce identical segments there. Callers can merge these before
the join, so that each point has few matches even when ranges overlap heavily.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from citytally.sources.scratch import materialize

SEGMENT_COLUMNS = ["_cell", "_grid", "low", "high"]

# The finest cells span 2**6 values, and cells in each subsequent grid are 2**4 times wider.
_FINEST_BITS = 6
_STEP_BITS = 4
_MAX_SHARED_GROUPS = 3
_MAX_GROUP_SENTINEL = 2**63 - 1
# `_grid` is encoded as the split group's index * _GRIDS_PER_GROUP + the cell width in bits.
_GRIDS_PER_GROUP = 100


def _shift_bits(value: Column, direction: str, bits: Column) -> Column:
    return F.call_function(f"shift{direction}", value, bits)


def _cell(
    keys: Sequence[str], value: Column, group: Column, bits: Column, cell_id: Column
) -> Column:
    """Hash a cell to a single well-distributed join key that is cheap to sort."""
    return F.xxhash64(*keys, F.slice(value, 1, group), bits).bitwiseXOR(cell_id)


def _split_group_index(low: Column, high: Column) -> Column:
    """Return the length of the bounds' common prefix, excluding the last group of `low`."""
    prefix_length = F.lit(0)
    for length in range(1, _MAX_SHARED_GROUPS + 1):
        same_prefix = (F.array_size(low) > length) & (
            F.slice(low, 1, length) == F.slice(high, 1, length)
        )
        prefix_length = F.when(same_prefix, length).otherwise(prefix_length)
    return prefix_length


def _split_head_middle_tail(low: Column, high: Column) -> Column:
    """Split a range into consecutive subranges with aligned bounds after the first differing group.

    A head ends at the next power of two and a tail starts at 0, so ranges that span the same
    prefixes produce only a few distinct middle subranges.
    """
    depths = range(1, _MAX_SHARED_GROUPS + 1)
    split_points = []
    for depth in reversed(depths):
        prefix = F.slice(low, 1, depth)
        has_head = (F.array_size(low) > depth) & (prefix < F.slice(high, 1, depth))
        # The head's bounds must differ in this group, or it would split on its unbounded last one.
        bits = F.greatest(F.length(F.bin(F.get(low, depth) + 1)), F.lit(_FINEST_BITS))
        limit = _shift_bits(F.lit(1).cast("long"), "left", bits)
        prev_high = F.concat(prefix, F.array(limit - 1, F.lit(_MAX_GROUP_SENTINEL)))
        split_points.append((has_head, prev_high, F.concat(prefix, F.array(limit))))
    for depth in depths:
        prefix = F.slice(high, 1, depth)
        has_tail = (F.array_size(high) > depth) & (low <= prefix)
        split_points.append((has_tail, prefix, F.concat(prefix, F.lit([0]))))
    lows = F.array(
        low, *(F.when(applies, next_low) for applies, _, next_low in split_points)
    )
    highs = F.array(
        *(F.when(applies, prev_high) for applies, prev_high, _ in split_points), high
    )
    return F.arrays_zip(F.array_compact(lows), F.array_compact(highs))


def _covering_cell_ids(start: Column, end: Column, bits: Column) -> Column:
    """Return one grid's cell IDs for the parts of `start..end` that no coarser cell covers."""
    first = _shift_bits(start, "right", bits)
    last = _shift_bits(end, "right", bits)
    sibling_mask = 2**_STEP_BITS - 1
    edge_cells = F.array_union(
        F.sequence(first, F.least(last, first.bitwiseOR(sibling_mask))),
        F.sequence(F.greatest(first, last.bitwiseAND(~sibling_mask)), last),
    )
    inner_cells = F.array_except(edge_cells, F.array(first, last))
    return F.when(bits == _FINEST_BITS, edge_cells).otherwise(inner_cells)


def split_into_segments(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each range into disjoint segments with `SEGMENT_COLUMNS`, dropping reversed ranges."""
    low, high, group, bits, cell_id = map(
        F.col, ["low", "high", "_group", "_bits", "_number"]
    )
    start, end = F.get(low, group), F.get(high, group)
    finest_bits = F.lit(_FINEST_BITS)
    coarsest_bits = F.greatest(finest_bits, F.length(F.bin(end - start)) - 1)
    grid_bits = F.sequence(finest_bits, coarsest_bits, F.lit(_STEP_BITS))

    def prepend_prefix(*groups: Column) -> Column:
        return F.concat(F.slice(low, 1, group), F.array(*groups))

    cell_low = prepend_prefix(_shift_bits(cell_id, "left", bits))
    cell_high = prepend_prefix(
        _shift_bits(cell_id + 1, "left", bits) - 1, F.lit(_MAX_GROUP_SENTINEL)
    )
    other_columns = [name for name in ranges.columns if name not in SEGMENT_COLUMNS]
    return (
        ranges.filter(low <= high)
        .select(
            *other_columns,
            F.inline(_split_head_middle_tail(low, high)).alias("low", "high"),
        )
        .withColumn("_group", _split_group_index(low, high))
        .withColumn("_bits", F.explode(grid_bits))
        .withColumn("_number", F.explode(_covering_cell_ids(start, end, bits)))
        .select(
            *other_columns,
            _cell(keys, low, group, bits, cell_id).alias("_cell"),
            (group * _GRIDS_PER_GROUP + bits).alias("_grid"),
            F.greatest(low, cell_low).alias("low"),
            F.least(high, cell_high).alias("high"),
        )
    )


class RangeIndex:
    """An index of range segments, materialized once and reusable across joins."""

    def __init__(self, segments: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        observation = Observation()
        observed_df = segments.observe(
            observation, F.collect_set("_grid").alias("grids")
        )
        self._pieces = materialize(observed_df, "ranges")
        grids = {_FINEST_BITS, *observation.get["grids"]}
        self._fine_grids = sorted(
            grid for grid in grids if grid % _GRIDS_PER_GROUP == _FINEST_BITS
        )
        self._coarse_grids = None
        if len(grids) > len(self._fine_grids):
            coarse_segments = self._pieces.filter(
                ~F.col("_grid").isin(self._fine_grids)
            )
            grids_per_key = coarse_segments.groupBy(self._keys).agg(
                F.collect_set("_grid").alias("_grids")
            )
            self._coarse_grids = materialize(grids_per_key, "grids")

    def _with_grids(self, points: DataFrame) -> DataFrame:
        """Explode points by `_grid` to probe. A wide range only adds rows for its own key."""
        grids = F.lit(self._fine_grids)
        if self._coarse_grids is not None:
            points = points.join(self._coarse_grids, self._keys, "left")
            grids = F.concat(grids, F.coalesce("_grids", F.array()))
        return points.withColumn("_grid", F.explode(grids)).drop("_grids")

    def join(
        self, points: DataFrame, value_column: str, how: str = "inner"
    ) -> DataFrame:
        """Join each point to the segments that share its keys and contain its `value_column`.

        With `how="left"`, every point is kept, and each probed cell without a match produces a
        row with null segment columns.
        """
        point, grid = F.col(value_column), F.col("_grid")
        group = (grid / _GRIDS_PER_GROUP).cast("int")
        bits = grid % _GRIDS_PER_GROUP
        cell_id = _shift_bits(F.coalesce(F.get(point, group), F.lit(0)), "right", bits)
        probe_df = (
            self._with_grids(points)
            .filter((group < F.array_size(point)) | (grid == _FINEST_BITS))
            .withColumn("_cell", _cell(self._keys, point, group, bits, cell_id))
        )
        join_key_aliases = {
            name: f"_piece_{name}" for name in ["_cell", "_grid", *self._keys]
        }
        conditions = [
            F.col(name) == F.col(alias) for name, alias in join_key_aliases.items()
        ]
        conditions.append(point.between(F.col("low"), F.col("high")))
        segments = self._pieces.withColumnsRenamed(join_key_aliases)
        return probe_df.join(segments, conditions, how).drop(*join_key_aliases.values())
