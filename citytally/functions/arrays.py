"""Array expressions with no built-in Spark equivalent."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from citytally.functions import ColumnOrName

_MAX_SEARCHED_KEYS = 64


def characters(text: ColumnOrName) -> Column:
    """Split a string into code points; an empty string returns an empty array."""
    return F.array_remove(F.split(text, ""), "")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, even if `func` references it for every array element."""
    return F.get(F.transform(F.array(value), func), 0)


def _exclude_keys_by_sorting(
    items: Column, keys: Column, excluded_keys: Column
) -> Column:
    """Sort keys together with exclusion markers, then drop key groups that start with a marker."""

    def make_entry(key: Column, index: Column) -> Column:
        return F.struct(key.alias("key"), index.alias("place"))

    def drop_excluded_groups(entries: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~F.get(entries, index)["key"].eqNullSafe(
                F.get(entries, index - 1)["key"]
            )

        def split_into_groups(offsets: Column) -> Column:
            return F.transform(
                offsets,
                lambda start, i: F.slice(
                    entries, start + 1, F.get(offsets, i + 1) - start
                ),
            )

        offsets = F.filter(F.sequence(F.lit(0), F.array_size(entries)), is_boundary)
        groups = _evaluate_once(offsets, split_into_groups)
        return F.filter(groups, lambda group: F.get(group, 0)["place"] >= 0)

    markers = F.transform(
        F.array_intersect(keys, excluded_keys), lambda key: make_entry(key, F.lit(-1))
    )
    entries = F.sort_array(F.concat(markers, F.transform(keys, make_entry)))
    indices = F.sort_array(
        F.flatten(_evaluate_once(entries, drop_excluded_groups))["place"]
    )
    return F.transform(indices, lambda index: F.get(items, index))


def exclude_by_keys(items: Column, keys: Column, excluded_keys: Column) -> Column:
    """Drop items whose entry in `keys` is in `excluded_keys`, preserving order and duplicates.

    `array_except` deduplicates, and a linear search per item takes quadratic time. Linear search
    is therefore used only when few keys remain; larger key sets are matched by sorting.
    """

    def filter_items(inputs: Column) -> Column:
        items = inputs["items"]
        keys = inputs["keys"]
        excluded_keys = inputs["unwanted"]

        def filter_by_keys(remaining_keys: Column) -> Column:
            matches = F.filter(
                items, lambda _, i: F.array_contains(remaining_keys, F.get(keys, i))
            )
            use_search = F.array_size(remaining_keys) <= _MAX_SEARCHED_KEYS
            return F.when(use_search, matches).otherwise(
                _exclude_keys_by_sorting(items, keys, excluded_keys)
            )

        filtered = _evaluate_once(F.array_except(keys, excluded_keys), filter_by_keys)
        return F.when(F.array_size(excluded_keys) == 0, items).otherwise(filtered)

    inputs = F.struct(
        items.alias("items"), keys.alias("keys"), excluded_keys.alias("unwanted")
    )
    return _evaluate_once(inputs, filter_items)
