"""Extract human-readable decision rules from a fitted tree."""

import re
from collections.abc import Iterator

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.plans.census.features import (
    get_labels_by_frequency,
    count_by_features_and_label,
    filter_complete_rows,
)
from citytally.plans.census.tree import MAX_DEPTH, count_correct, fit_tree
from citytally.sources.scratch import checkpoint

# Maps (feature index, split operator) to the output column for that bound.
_BOUND_NAMES = {
    (0, ">"): "age_above",
    (0, "<="): "age_upto",
    (1, ">"): "education_above",
    (1, "<="): "education_upto",
}
_BRANCH_PATTERN = re.compile(r"(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def parse_leaf_bounds(
    tree: DecisionTreeClassificationModel,
) -> Iterator[dict[str, float]]:
    """Parse `toDebugString` and yield each leaf's feature bounds in leaf index order."""
    path: list[tuple[str, float]] = []
    for line in tree.toDebugString.splitlines()[1:]:
        depth = len(line) - len(line.lstrip()) - 2
        del path[depth:]
        if branch_match := _BRANCH_PATTERN.search(line):
            feature_index, operator, threshold = branch_match.groups()
            path.append((_BOUND_NAMES[int(feature_index), operator], float(threshold)))
        else:
            # dict() keeps the last value per key, which is the deepest and tightest bound.
            yield dict(path)


def extract_leaf_rules(people: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Fit a tree on all complete rows and return each leaf's rule, support and correct count.

    `_above` bounds are exclusive, `_upto` bounds are inclusive, and null means unbounded.
    """
    counts = checkpoint(count_by_features_and_label(people))
    model = fit_tree(counts, get_labels_by_frequency(counts), max_depth)
    trees = (
        stage
        for stage in model.stages
        if isinstance(stage, DecisionTreeClassificationModel)
    )
    leaves = [bounds for tree in trees for bounds in parse_leaf_bounds(tree)]
    leaf_no = F.col("leaf_no").cast("int")
    bound_cols = (
        F.get(
            F.lit([leaf.get(name) for leaf in leaves]).cast("array<double>"), leaf_no
        ).alias(name)
        for name in _BOUND_NAMES.values()
    )
    leaf_stats = count_correct(
        model.transform(filter_complete_rows(counts)), "leaf_no", "predicted"
    )
    return leaf_stats.select(leaf_no, *bound_cols, "predicted", "people", "correct")
