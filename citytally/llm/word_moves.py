"""Reassign pooled words from their pool's class, using tables that scale with the corpus.

Training emits each pooled word with its pool's class (`own`) and its `contexts`. The contexts are
sparse counts with one slot per following class, one per preceding class and one for self-bigrams.
Each entry is packed as `count * slot_count + slot`. This is enough to choose the word's class and,
together with the pooled word bigrams, to update the class bigram counts exactly, so individual
tokens are never shuffled.

Scoring emits each pooled token with its previous, current and next class packed into one integer,
`around`. Its position in the text (`place`) is needed only if it is next to another pooled token.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.llm.arrays import flat, to_list_array, run_start_mask, struct
from citytally.llm.exchange import compute_move_gains
from citytally.llm.tasks import Batches, map_batches
from citytally.llm.words import Words

POOLED_CONTEXTS_SCHEMA = "word string, own int, contexts array<long>"
POOLED_PAIRS_SCHEMA = "first string, second string, count long"
POOLED_TOKENS_TYPE = "array<struct<word string, place int, around long>>"

_WORDS_PER_BATCH = 64

# Class bigram updates as (first classes, second classes, count deltas).
_Changes = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


def _has_pooled_successor(words: Words, pooled: np.ndarray) -> np.ndarray:
    """Return indices into `pooled` of tokens whose next token in the same text is also pooled."""
    return np.flatnonzero(np.diff(pooled + words.owners[pooled]) == 1)


def _aggregate_by_word(
    words: pa.Array,
    word_classes: np.ndarray,
    entries: tuple[np.ndarray, ...],
    class_count: int,
) -> pa.RecordBatch:
    """Sum (IDs, slots, counts) entries into one row per word. IDs index both word arrays."""
    (ids, slots, counts), slot_count = entries, 2 * class_count + 1
    keys, group_ids = np.unique(
        ids.astype(np.int64) * slot_count + slots, return_inverse=True
    )
    sums = np.bincount(group_ids, counts).astype(np.int64)
    ids, slots = np.divmod(keys, slot_count)
    starts = np.flatnonzero(run_start_mask(ids))
    return pa.record_batch(
        {
            "word": words.take(ids[starts]),
            "own": word_classes[ids[starts]],
            "contexts": to_list_array(
                np.append(starts, len(keys)), sums * slot_count + slots
            ),
        }
    )


def _entries(batch: pa.RecordBatch, class_count: int) -> tuple[np.ndarray, ...]:
    """Unpack a batch's contexts into row indices, slots and counts."""
    offsets, entries = flat(batch["contexts"])
    counts, slots = np.divmod(entries, 2 * class_count + 1)
    return np.repeat(np.arange(len(batch)), np.diff(offsets)), slots, counts


def count_pooled_contexts(
    words: Words, classes: np.ndarray, pooled: np.ndarray, class_count: int
) -> pa.RecordBatch:
    """Count the contexts of a batch's `pooled` tokens by word, given the classes of all tokens."""
    indices = pooled + words.owners[pooled]
    ids = words.ids[pooled]
    classes = classes.astype(np.int64)
    word_classes = np.zeros(len(words.vocabulary), np.int32)
    word_classes[ids] = classes[indices]
    pair_starts = _has_pooled_successor(words, pooled)
    repeat_ids = ids[pair_starts[ids[pair_starts] == ids[pair_starts + 1]]]
    slots = [
        classes[indices + 1],
        class_count + classes[indices - 1],
        np.full(len(repeat_ids), 2 * class_count),
    ]
    ids = np.concatenate([ids, ids, repeat_ids])
    entries = ids, np.concatenate(slots), np.ones(len(ids))
    return _aggregate_by_word(words.vocabulary, word_classes, entries, class_count)


def count_pooled_pairs(words: Words, pooled: np.ndarray) -> pa.RecordBatch:
    """Count the word bigrams in a batch where both tokens are `pooled`."""
    ids = words.ids[pooled].astype(np.int64)
    pair_starts = _has_pooled_successor(words, pooled)
    keys, counts = np.unique(
        ids[pair_starts] << 32 | ids[pair_starts + 1], return_counts=True
    )
    first, second = map(words.vocabulary.take, np.divmod(keys, 2**32))
    return pa.record_batch({"first": first, "second": second, "count": counts})


def extract_pooled_tokens(
    words: Words, classes: np.ndarray, pooled: np.ndarray, class_count: int
) -> pa.ListArray:
    """Return each text's `pooled` tokens with their context, given the classes of all tokens."""
    indices = pooled + words.owners[pooled]
    pair_starts = _has_pooled_successor(words, pooled)
    is_isolated = np.ones(len(pooled), bool)
    is_isolated[pair_starts] = is_isolated[pair_starts + 1] = False
    tokens = struct(
        word=words.vocabulary.take(words.ids[pooled]),
        place=pa.array(
            pooled - words.offsets[words.owners[pooled]], pa.int32(), mask=is_isolated
        ),
        around=np.ravel_multi_index(
            (classes[indices - 1], classes[indices], classes[indices + 1]),
            [class_count] * 3,
        ),
    )
    return to_list_array(np.searchsorted(pooled, words.offsets), tokens)


def _merge_sorted_contexts(batches: Batches, class_count: int) -> Batches:
    """Sum context counts sorted by word, handling words that span batch boundaries."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        words = batch["word"].dictionary_encode()
        ids = words.indices.to_numpy()
        rows, slots, counts = _entries(batch, class_count)
        word_classes = batch["own"].to_numpy()[run_start_mask(ids)]
        merged = _aggregate_by_word(
            words.dictionary, word_classes, (ids[rows], slots, counts), class_count
        )
        carryover = [merged[-1:]]
        yield merged[:-1]
    yield from carryover


def choose_moves(
    contexts: DataFrame, pair_counts: np.ndarray, min_count: int
) -> DataFrame:
    """Return words seen at least `min_count` times whose `best` class differs from `own`.

    Runs one pass of exchange clustering for all words at once, against the same `pair_counts`.
    Empty classes are excluded: every word would choose one, being scored as its only member.
    """
    class_count = len(pair_counts)
    candidate_classes = 1 + np.flatnonzero(pair_counts[1:].sum(axis=1))

    def choose_best_classes(batches: Batches) -> Batches:
        for batch in _merge_sorted_contexts(batches, class_count):
            rows, slots, counts = _entries(batch, class_count)
            batch = batch.filter(
                np.bincount(rows, counts * (slots < class_count)) >= min_count
            )
            current = batch["own"].to_numpy()
            best = np.zeros(len(batch), np.int32)
            for start in range(0, len(batch), _WORDS_PER_BATCH):
                chunk = slice(start, start + _WORDS_PER_BATCH)
                rows, slots, counts = _entries(batch[chunk], class_count)
                matrix = np.zeros((len(current[chunk]), 2 * class_count + 1))
                matrix[rows, slots] = counts
                next_counts = matrix[:, :class_count]
                prev_counts = matrix[:, class_count:-1]
                self_counts = matrix[:, -1]
                gains = compute_move_gains(
                    pair_counts, current[chunk], next_counts, prev_counts, self_counts
                )
                best[chunk] = candidate_classes[
                    gains[:, candidate_classes].argmax(axis=1)
                ]
            yield batch.append_column("best", pa.array(best)).filter(best != current)

    sorted_contexts = contexts.repartition("word").sortWithinPartitions("word")
    return map_batches(
        sorted_contexts, choose_best_classes, f"{POOLED_CONTEXTS_SCHEMA}, best int"
    )


def _sum_changes_by_cell(
    df: DataFrame,
    compute_deltas: Callable[[pa.RecordBatch], _Changes],
    class_count: int,
) -> DataFrame:
    """Sum the output of `compute_deltas` by class bigram cell within each partition."""

    def sum_partition(batches: Batches) -> Batches:
        pair_deltas = np.zeros((class_count, class_count), np.int64)
        for batch in batches:
            for first, second, deltas in compute_deltas(batch):
                np.add.at(pair_deltas, (first, second), deltas)
        cells = np.flatnonzero(pair_deltas)
        yield pa.record_batch({"cell": cells, "change": pair_deltas.flat[cells]})

    return map_batches(df, sum_partition, "cell long, change long")


def compute_pair_deltas(
    moves: DataFrame, word_pairs: DataFrame, class_count: int
) -> DataFrame:
    """Compute the `change` that `moves` make to each `cell` of the class bigram matrix.

    Each move is first applied as if the word's neighbours kept their classes. Where both words of
    a pair moved, a correction subtracts the pair's count from the two cells that mix old and new
    classes, and adds it to the (old, old) and (new, new) cells.
    """

    def compute_single_move_deltas(batch: pa.RecordBatch) -> _Changes:
        rows, slots, counts = _entries(batch, class_count)
        sides, neighbour_classes = np.divmod(slots, class_count)
        for column_name, sign in ("own", -1), ("best", 1):
            classes = batch[column_name].to_numpy()[rows]
            yield classes, neighbour_classes, sign * counts * (sides == 0)
            yield neighbour_classes, classes, sign * counts * (sides == 1)

    def compute_joint_move_corrections(batch: pa.RecordBatch) -> _Changes:
        counts, first_old, first_new, second_old, second_new = (
            column.to_numpy() for column in batch.columns
        )
        yield from ((first_new, second_old, -counts), (first_old, second_new, -counts))
        yield from ((first_old, second_old, counts), (first_new, second_new, counts))

    for side in ("first", "second"):
        classes = moves.select("word", "own", "best").toDF(
            side, f"{side}_own", f"{side}_best"
        )
        word_pairs = word_pairs.join(classes, side).drop(side)
    return (
        _sum_changes_by_cell(
            moves.drop("word"), compute_single_move_deltas, class_count
        )
        .union(
            _sum_changes_by_cell(
                word_pairs, compute_joint_move_corrections, class_count
            )
        )
        .groupBy("cell")
        .agg(F.sum("change").alias("change"))
    )


def compute_score_deltas(
    moved_tokens: pa.ListArray, transition_scores: np.ndarray
) -> pa.Array:
    """Compute each text's score change from its moved tokens (`place`, `around`, `best`).

    `transition_scores` holds the score contribution of each class bigram.
    """
    rows = np.repeat(np.arange(len(moved_tokens)), moved_tokens.value_lengths())
    # A null `place` becomes NaN, so it never counts as adjacent to another position.
    fields = [
        field.to_numpy(zero_copy_only=False)
        for field in moved_tokens.flatten().flatten()
    ]
    order = np.lexsort((fields[0], rows))
    positions, packed_classes, new_class = (field[order] for field in fields)
    prev_class, old_class, next_class = np.unravel_index(
        packed_classes, [len(transition_scores)] * 3
    )
    pair_starts = np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0))
    new_prev_class = prev_class.copy()
    new_prev_class[pair_starts + 1] = new_class[pair_starts]
    in_deltas = (
        transition_scores[new_prev_class, new_class]
        - transition_scores[prev_class, old_class]
    )
    out_deltas = (
        transition_scores[new_class, next_class]
        - transition_scores[old_class, next_class]
    )
    # Count the transition between two moved tokens only once, on the second token.
    out_deltas[pair_starts] = 0
    return pa.array(
        np.bincount(rows, in_deltas + out_deltas, len(moved_tokens)), pa.float64()
    )
