"""Index street segments by name and derive their left and right house-number ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytally.functions.addresses import (
    house_parts,
    is_house_number,
    is_street_name,
    street_name,
)
from citytally.operators.ranges import RangeIndex, split_into_segments
from citytally.operators.ranking import with_row_numbers
from citytally.operators.validation import all_true
from citytally.sources.scratch import materialize

STREET_KEYS = ["street", "borocode"]
STREET_SIDE_KEYS = [*STREET_KEYS, "side"]
BOUND_FIELDS = ["l_low_hn", "l_high_hn", "r_low_hn", "r_high_hn"]
_STREET_NAME_FIELDS = ["full_stree", "st_label"]


def get_named_segment_ids(segments: DataFrame) -> DataFrame:
    """Return the non-null `physicalid` of each named segment row, without deduplicating."""
    has_name = is_street_name("full_stree") | is_street_name("st_label")
    return segments.filter(F.col("physicalid").isNotNull() & has_name).select(
        "physicalid"
    )


def explode_street_names(
    segments: DataFrame, *, equal_names_twice: bool = False
) -> DataFrame:
    """Explode segments with an ID and a borough into one row per name (full name and label)."""
    names = F.array_remove(F.array(*map(street_name, _STREET_NAME_FIELDS)), "")
    if not equal_names_twice:
        names = F.array_distinct(names)
    return segments.filter("physicalid is not null and borocode is not null").select(
        F.explode(names).alias("street"), "borocode", "physicalid", *BOUND_FIELDS
    )


def get_known_streets(segments: DataFrame) -> DataFrame:
    """Return the distinct (`street`, `borocode`) pairs in the segments."""
    return explode_street_names(segments).select(STREET_KEYS).distinct()


def _build_side_range_struct(side: str) -> Column:
    low, high = (
        house_parts(f"{side.lower()}_{bound}_hn").alias(bound)
        for bound in ("low", "high")
    )
    return F.struct(F.lit(side).alias("side"), low, high)


def build_side_ranges(
    segments: DataFrame, *, equal_names_twice: bool = False
) -> DataFrame:
    """Return the `low` and `high` house numbers per segment row, street name and `side`.

    A row with any invalid bound is considered unreliable, so both of its sides are dropped.
    """
    valid_segments = segments.filter(all_true(map(is_house_number, BOUND_FIELDS)))
    exploded = explode_street_names(valid_segments, equal_names_twice=equal_names_twice)
    return exploded.select(
        *STREET_KEYS,
        "physicalid",
        F.inline(F.array(_build_side_range_struct("L"), _build_side_range_struct("R"))),
    )


def nest_by_street(segments: DataFrame) -> DataFrame:
    """Return one row per street and borough, with its distinct `segments` in a sorted array.

    Intended for street lookups only. Matching does not use this nested form.
    """
    return (
        explode_street_names(segments)
        .groupBy(STREET_KEYS)
        .agg(
            F.sort_array(F.collect_set(F.struct("physicalid", *BOUND_FIELDS))).alias(
                "segments"
            )
        )
        .select(
            *STREET_KEYS, F.array_size("segments").alias("segment_count"), "segments"
        )
    )


def paginate_street_index(segments: DataFrame, page_size: int = 100) -> DataFrame:
    """Return the street index with at most `page_size` segments per row and a zero-based `page`.

    Unlike `nest_by_street`, this does not require an entire street to fit in one row or task.
    """
    segment_fields = ["physicalid", *BOUND_FIELDS]
    return (
        with_row_numbers(
            explode_street_names(segments).distinct(), STREET_KEYS, segment_fields
        )
        .groupBy(*STREET_KEYS, F.expr(f"place div {page_size:d}").alias("page"))
        .agg(F.sort_array(F.collect_list(F.struct(*segment_fields))).alias("segments"))
    )


def find_overlapping_segments(segments: DataFrame) -> DataFrame:
    """Return the pairs of segment IDs whose ranges overlap on the same side of a street.

    Two ranges overlap if and only if one starts inside the other, so only lower bounds are looked
    up in the range index. The cost scales with the number of overlaps rather than street length.
    """
    ranges = materialize(
        build_side_ranges(segments).filter("low <= high").distinct(), "sides"
    )
    lower_bounds = ranges.select(
        *STREET_SIDE_KEYS,
        F.col("physicalid").alias("other_id"),
        F.col("low").alias("start"),
    )
    return (
        RangeIndex(split_into_segments(ranges, STREET_SIDE_KEYS), STREET_SIDE_KEYS)
        .join(lower_bounds, "start")
        .filter(F.col("physicalid") != F.col("other_id"))
        .select(
            F.least("physicalid", "other_id").alias("physicalid_a"),
            F.greatest("physicalid", "other_id").alias("physicalid_b"),
            "side",
        )
        .distinct()
    )
