"""Exchange clustering of units into the classes of a bigram model.

Each unit moves to the class that maximises the training likelihood (Martin, Liermann and Ney,
1998). Tasks reassign a subset of the units in parallel against fixed class counts, which are then
recomputed (Uszkoreit and Brants, 2008). Class 0 is reserved for unit 0, the end-of-text token.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.llm.arrays import run_start_mask, strings
from citytally.llm.bigrams import MIN_SHARDS, unpack_counts
from citytally.llm.tasks import Batches, map_batches

_UNITS_PER_BATCH = 64


def _xlogx(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(pair_counts: np.ndarray) -> float:
    """Return the part of the training log likelihood that depends on the class pair counts."""
    return float(_xlogx(pair_counts).sum() - 2 * _xlogx(pair_counts.sum(axis=1)).sum())


def _compute_context_gains(
    pair_counts: np.ndarray,
    current_classes: np.ndarray,
    context: np.ndarray,
    reverse_context: np.ndarray,
) -> np.ndarray:
    """Return the gain from adding each unit's `context` to each class's row of `pair_counts`.

    The unit's counts are first removed from its current class.
    """
    units, columns = np.nonzero(context)
    counts = context[units, columns]
    base_counts = pair_counts.T[columns]
    base_counts[np.arange(len(units)), current_classes[units]] -= counts
    is_current_class = columns == current_classes[units]
    base_counts[is_current_class] -= reverse_context[units[is_current_class]]
    starts = np.flatnonzero(run_start_mask(units))
    gains = np.zeros(context.shape)
    deltas = _xlogx(base_counts + counts[:, None]) - _xlogx(base_counts)
    gains[units[starts]] = np.add.reduceat(deltas, starts)
    return gains


def compute_move_gains(
    pair_counts: np.ndarray,
    current_classes: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the exact change in `log_likelihood` from moving each unit alone to each class.

    `next_counts` and `prev_counts` count a unit's neighbours by class. `self_loops` counts how
    often it follows itself; a move changes the class on both sides of those bigrams.
    """
    is_current_class = np.arange(len(pair_counts)) == current_classes[:, None]
    occurrences = next_counts.sum(axis=1, keepdims=True)
    self_loops = self_loops[:, None]
    other_next = next_counts - is_current_class * self_loops
    other_prev = prev_counts - is_current_class * self_loops
    gains = _compute_context_gains(
        pair_counts, current_classes, other_next, prev_counts
    )
    gains += _compute_context_gains(
        pair_counts.T, current_classes, other_prev, next_counts
    )

    # Correct the diagonal entries, which receive the row and column updates at the same time.
    diagonal_delta = other_next + other_prev + self_loops
    diagonal = pair_counts.diagonal() - is_current_class * diagonal_delta
    gains += _xlogx(diagonal + diagonal_delta) + _xlogx(diagonal)
    gains -= _xlogx(diagonal + other_next) + _xlogx(diagonal + other_prev)

    class_totals = pair_counts.sum(axis=1) - is_current_class * occurrences
    gains -= 2 * (_xlogx(class_totals + occurrences) - _xlogx(class_totals))
    return gains - gains[is_current_class][:, None]


def _count_neighbours_by_class(packed: bytes, classes: np.ndarray, class_count: int):
    """Return a shard's units, their neighbour counts by class, and their self-loop counts."""
    keys, counts = unpack_counts(packed)
    units, neighbours = np.divmod(keys, len(classes))
    is_run_start = run_start_mask(units)
    rows = np.cumsum(is_run_start) - 1
    row_count = is_run_start.sum()
    cells = rows * class_count + classes[neighbours]
    counts_by_class = np.bincount(cells, counts, row_count * class_count)
    is_self_loop = units == neighbours
    self_loops = np.bincount(rows[is_self_loop], counts[is_self_loop], row_count)
    return units[is_run_start], counts_by_class.reshape(-1, class_count), self_loops


def _count_class_pairs(
    contexts: DataFrame, classes: np.ndarray, class_count: int
) -> np.ndarray:
    def count_partition_pairs(batches: Batches) -> Batches:
        pair_counts = np.zeros((class_count, class_count))
        for batch in batches:
            for packed in strings(batch["following"]):
                units, next_counts, _ = _count_neighbours_by_class(
                    packed, classes, class_count
                )
                np.add.at(pair_counts, classes[units], next_counts)
        cells = np.flatnonzero(pair_counts)
        yield pa.record_batch({"cell": cells, "count": pair_counts.flat[cells]})

    partial_counts = map_batches(
        contexts.select("following"), count_partition_pairs, "cell long, count double"
    )
    cells, counts = partial_counts.groupBy("cell").sum("count").toArrow().columns
    pair_counts = np.zeros((class_count, class_count))
    pair_counts.flat[cells.to_numpy()] = counts.to_numpy()
    return pair_counts


def _find_best_classes(
    contexts: DataFrame, classes: np.ndarray, pair_counts: np.ndarray
) -> np.ndarray:
    def propose_moves(batches: Batches) -> Batches:
        for batch in batches:
            for following, preceding in zip(*map(strings, batch.columns)):
                units, next_counts, self_loops = _count_neighbours_by_class(
                    following, classes, len(pair_counts)
                )
                _, prev_counts, _ = _count_neighbours_by_class(
                    preceding, classes, len(pair_counts)
                )
                best_classes = np.zeros(len(units), np.int64)
                for start in range(0, len(units), _UNITS_PER_BATCH):
                    chunk = slice(start, start + _UNITS_PER_BATCH)
                    current_classes = classes[units[chunk]]
                    gains = compute_move_gains(
                        pair_counts,
                        current_classes,
                        next_counts[chunk],
                        prev_counts[chunk],
                        self_loops[chunk],
                    )
                    best_classes[chunk] = 1 + gains[:, 1:].argmax(axis=1)
                should_move = (best_classes != classes[units]) & (units != 0)
                yield pa.record_batch(
                    {"unit": units[should_move], "best": best_classes[should_move]}
                )

    moves = map_batches(
        contexts.select("following", "preceding"), propose_moves, "unit long, best long"
    )
    units, best_classes = moves.toArrow().columns
    new_classes = classes.copy()
    new_classes[units.to_numpy()] = best_classes.to_numpy()
    return new_classes


def exchange_classes(
    contexts: DataFrame, unit_count: int, seeds: range, word_classes: int, passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's class and the class pair counts, given the output of `count_contexts`.

    The first `seeds` start in singleton classes, and all other units start in the last class. Each
    pass considers up to half of the units. Moves that improve the likelihood individually may lower
    it together; such a pass is discarded and the next uses a smaller subset, so the likelihood
    never decreases. Data collected to the driver is bounded by the number of units and classes.
    """
    classes = np.full(unit_count, word_classes, np.int16)
    seed_units = [0, *seeds[: word_classes - 1]]
    classes[seed_units] = range(len(seed_units))
    pair_counts = _count_class_pairs(contexts, classes, word_classes + 1)
    subset_count = 2
    for iteration in range(passes):
        subset = contexts.filter(
            F.col("shard") % subset_count == iteration % subset_count
        )
        new_classes = _find_best_classes(subset, classes, pair_counts)
        if (new_classes == classes).all():
            continue
        new_pair_counts = _count_class_pairs(contexts, new_classes, word_classes + 1)
        if log_likelihood(new_pair_counts) > log_likelihood(pair_counts):
            classes = new_classes
            pair_counts = new_pair_counts
            subset_count = max(subset_count // 2, 2)
        else:
            subset_count = min(2 * subset_count, MIN_SHARDS)
    return classes, pair_counts
