"""A class-based bigram language model (Brown et al., 1992), for ranking texts by perplexity.

P(word | previous word) = P(its class | the previous class) * P(word | its class). A text is
tokenized into ASCII-lowercased words followed by an end-of-text token.

Classes are assigned to *units*. Each frequent word is its own unit, and all other words are hashed
into pools by their last two letters, which bounds the model size. Pooled words with enough
occurrences are then reassigned based on their own contexts (see `word_moves`). These reassignments
and the full word counts grow with the corpus, so they stay in DataFrames and are joined.
"""

import zlib
from collections.abc import Callable
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.functions import ColumnOrName
from citytally.llm.arrays import strings, struct
from citytally.llm.bigrams import count_contexts
from citytally.llm.exchange import exchange_classes
from citytally.llm.tasks import (
    Batches,
    apply_arrow_udf,
    map_batches,
    broadcast_with_worker_cache,
    stored,
    sanitize_text,
    with_struct_fields,
)
from citytally.llm.word_moves import (
    POOLED_CONTEXTS_SCHEMA,
    POOLED_PAIRS_SCHEMA,
    POOLED_TOKENS_TYPE,
    compute_pair_deltas,
    compute_score_deltas,
    choose_moves,
    count_pooled_contexts,
    count_pooled_pairs,
    extract_pooled_tokens,
)
from citytally.llm.words import Words

# Unit ids are assigned in order: the end-of-text token, the pools, then the frequent words.
_END, _POOLS = 0, 1024
_FIRST_WORD_UNIT = 1 + _POOLS
_POOL_LETTERS = 2
_MAX_WORD_BYTES = 64
# Unseen words have the same total mass as singletons (Good-Turing), but each is rarer than one.
_UNSEEN_WORD_COUNT = 0.5


class _UnitLookup:
    """Maps words to unit ids and holds the training counts of the frequent words."""

    def __init__(self, frequent_words: pa.Table):
        self._words = frequent_words["word"].combine_chunks()
        self.counts = np.concatenate(
            [np.zeros(_FIRST_WORD_UNIT), frequent_words["count"].to_numpy()]
        )

    def of(self, texts: pa.Array) -> tuple[Words, np.ndarray]:
        words = Words(pc.ascii_lower(texts))
        indices = pc.index_in(words.vocabulary, self._words).fill_null(-1).to_numpy()
        suffixes = pc.utf8_slice_codeunits(
            words.vocabulary, -_POOL_LETTERS
        ).dictionary_encode()
        checksums = [
            zlib.crc32(suffix.encode()) for suffix in strings(suffixes.dictionary)
        ]
        pools = 1 + np.array(checksums, np.int64)[suffixes.indices.to_numpy()] % _POOLS
        return (
            words,
            np.where(indices < 0, pools, _FIRST_WORD_UNIT + indices)[words.ids],
        )

    def in_a_row(self, texts: pa.Array) -> np.ndarray:
        words, units = self.of(texts)
        return words.with_ends(units, _END)


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    `vocabulary` holds every training `word` with its `count`. The corpus had `token_count` tokens,
    including `text_count` end-of-text tokens, and `distinct_tokens` distinct ones. `classes` and
    `unseen` give each unit's class and the count it reserves for unseen words. `transitions` holds
    the class transition probabilities, and `class_totals` the emission probability denominators.
    `moves` maps each `word` reassigned from its pool's class to its `best` class; it is None if
    every word that meets the minimum count has its own unit.
    """

    vocabulary: DataFrame
    token_count: int
    text_count: int
    distinct_tokens: int
    units: Callable[[], _UnitLookup]
    classes: np.ndarray
    unseen: np.ndarray
    transitions: np.ndarray
    class_totals: np.ndarray
    moves: DataFrame | None


def _count_tokens(batches: Batches) -> Batches:
    """Yield word counts per batch, using the empty string as the end-of-text token."""
    for batch in batches:
        words = Words(pc.ascii_lower(batch["text"]))
        yield pa.record_batch(
            {
                "word": pa.concat_arrays([words.vocabulary, pa.array([""])]),
                "count": np.append(np.bincount(words.ids), len(batch)),
            }
        )


def _select_frequent_words(
    vocabulary: DataFrame, max_words: int, min_count: int
) -> pa.Table:
    """Collect the most frequent words, prefiltering by a count histogram to limit task output."""
    eligible = vocabulary.filter(F.octet_length("word").between(1, _MAX_WORD_BYTES))
    histogram = (
        eligible.groupBy(F.floor(F.log2("count")).alias("bits")).count().collect()
    )
    cumulative_count = 0
    for bits, word_count in sorted(histogram, reverse=True):
        cumulative_count += word_count
        if cumulative_count >= max_words:
            min_count = max(min_count, 2**bits - 1)
            break
    candidates = eligible.filter(F.col("count") >= min_count)
    return candidates.orderBy(F.desc("count"), "word").limit(max_words).toArrow()


def _reassign_pooled_words(
    texts: DataFrame,
    min_count: int,
    get_lookup: Callable[[], _UnitLookup],
    classes: np.ndarray,
    pairs: np.ndarray,
) -> tuple[DataFrame, np.ndarray]:
    """Return moves for pooled words seen at least `min_count` times, and updated pair counts."""
    class_count = len(pairs)

    def emit_context_counts(batches: Batches) -> Batches:
        for batch in batches:
            words, units = get_lookup().of(batch["text"])
            class_ids = classes[words.with_ends(units, _END)]
            yield count_pooled_contexts(
                words, class_ids, np.flatnonzero(units < _FIRST_WORD_UNIT), class_count
            )

    def emit_pair_counts(batches: Batches) -> Batches:
        for batch in batches:
            words, units = get_lookup().of(batch["text"])
            yield count_pooled_pairs(words, np.flatnonzero(units < _FIRST_WORD_UNIT))

    contexts = map_batches(texts, emit_context_counts, POOLED_CONTEXTS_SCHEMA)
    moves = stored(choose_moves(contexts, pairs, min_count), "word-moves")
    pair_deltas = compute_pair_deltas(
        moves, map_batches(texts, emit_pair_counts, POOLED_PAIRS_SCHEMA), class_count
    )
    cells, deltas = stored(pair_deltas, "pair-changes").toArrow().columns
    pairs = pairs.copy()
    pairs.flat[cells.to_numpy()] += deltas.to_numpy()
    return moves.select("word", "best"), pairs


def _smooth_witten_bell(pairs: np.ndarray, active_mask: np.ndarray) -> np.ndarray:
    """Return transition probabilities with Witten-Bell smoothing towards class unigram counts."""
    unigram_counts = (pairs.sum(axis=0) + 1) * active_mask
    distinct_successors = np.maximum(np.count_nonzero(pairs, axis=1), 1)[:, None]
    smoothed = pairs + distinct_successors * unigram_counts / unigram_counts.sum()
    return smoothed / smoothed.sum(axis=1, keepdims=True)


def train_class_model(
    docs: DataFrame,
    *,
    text: ColumnOrName = "text",
    word_classes: int = 64,
    passes: int = 8,
    max_single_words: int = 2**17,
    min_single_count: int = 10,
) -> ClassModel:
    """Count all words and bigrams, then run `passes` iterations of exchange clustering.

    A word gets its own unit if it is among the `max_single_words` most frequent (ties broken by
    code point order), occurs at least `min_single_count` times and has at most 64 bytes. These
    limits bound the broadcast size. One extra pass assigns every other word that meets
    `min_single_count` to the best class for its contexts. Rarer words have too little context to
    cluster reliably and use their pool's class. Exact counts are kept for all words.

    Null texts are treated as empty, and rows are not deduplicated. If the input is empty, all
    classes are equally likely.
    """
    texts = docs.select(sanitize_text(text).alias("text"))
    batch_counts = map_batches(texts, _count_tokens, "word string, count long")
    vocabulary = stored(
        batch_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )
    pool_id = 1 + F.crc32(F.right("word", F.lit(_POOL_LETTERS))) % _POOLS
    pool_stats = (
        vocabulary.groupBy(
            F.when(F.col("word") == "", _END).otherwise(pool_id).alias("unit")
        )
        .agg(F.sum("count"), F.count("*"), F.count_if(F.col("count") == 1))
        .collect()
    )
    frequent_words = _select_frequent_words(
        vocabulary, max_single_words, min_single_count
    )
    unit_count = _FIRST_WORD_UNIT + len(frequent_words)
    tokens_per_unit, distinct_counts, singleton_counts = unit_stats = np.zeros(
        (3, unit_count), np.int64
    )
    for unit, *counts in pool_stats:
        unit_stats[:, unit] = counts

    get_lookup = broadcast_with_worker_cache(
        docs.sparkSession, _UnitLookup, frequent_words
    )
    token_count = int(tokens_per_unit.sum())
    contexts = count_contexts(
        texts, lambda batch: get_lookup().in_a_row(batch), unit_count, token_count
    )
    contexts = stored(contexts, "contexts")
    units_by_frequency = range(_FIRST_WORD_UNIT, unit_count)
    classes, pairs = exchange_classes(
        contexts, unit_count, units_by_frequency, word_classes, passes
    )
    eligible_words = vocabulary.filter(
        (F.col("count") >= min_single_count) & (F.col("word") != "")
    )
    moves = None
    if eligible_words.count() > len(frequent_words):
        moves, pairs = _reassign_pooled_words(
            texts, min_single_count, get_lookup, classes, pairs
        )

    unseen_counts = np.zeros(unit_count)
    unseen_counts[1:_FIRST_WORD_UNIT] = (
        singleton_counts[1:_FIRST_WORD_UNIT] + 1 / _POOLS
    )
    class_totals = pairs.sum(axis=0) + np.bincount(classes, unseen_counts, len(pairs))
    class_totals[classes[_END]] = 1
    return ClassModel(
        vocabulary=vocabulary,
        token_count=token_count,
        text_count=int(tokens_per_unit[_END]),
        distinct_tokens=int(distinct_counts.sum()),
        units=get_lookup,
        classes=classes,
        unseen=unseen_counts,
        transitions=_smooth_witten_bell(pairs, class_totals > 0),
        class_totals=class_totals,
        moves=moves,
    )


def _compute_transition_scores(model: ClassModel) -> np.ndarray:
    """Return the log10 score of each class pair, excluding the second word's count term."""
    return np.log10(
        np.maximum(model.transitions, 1e-300) / np.maximum(model.class_totals, 1)
    )


def _compute_partial_scores(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score texts without the counts and moves of pooled words, and list those in `pooled`."""
    get_lookup = model.units
    classes = model.classes
    transition_scores = _compute_transition_scores(model)

    def score_batch(texts: pa.Array) -> pa.StructArray:
        words, units = get_lookup().of(texts)
        class_ids = classes[words.with_ends(units, _END)]
        text_indices = words.with_ends(words.owners, np.arange(len(texts)))
        counts = get_lookup().counts[units]
        return struct(
            n_tokens=words.counts + 1,
            known=words.sum(counts > 0),
            base=words.sum(np.log10(counts + 1)),
            own=np.bincount(
                text_indices,
                transition_scores[np.roll(class_ids, 1), class_ids],
                len(texts),
            )
            + words.sum(np.log10(np.maximum(counts, 1))),
            pooled=extract_pooled_tokens(
                words,
                class_ids,
                np.flatnonzero(units < _FIRST_WORD_UNIT),
                len(transition_scores),
            ),
        )

    schema = f"n_tokens long, known long, base double, own double, pooled {POOLED_TOKENS_TYPE}"
    return with_struct_fields(
        docs, apply_arrow_udf(docs.sparkSession, score_batch, schema, "text")
    ).drop("text")


def _compute_pooled_scores(partial_scores: DataFrame, model: ClassModel) -> DataFrame:
    """Sum the score terms of pooled words per `row`, looking up counts and moves in one join."""
    count = F.col("count")
    aggregations = (
        F.count(count).alias("pooled_known"),
        F.sum(F.log10(count + 1)).alias("pooled_base"),
        F.sum(F.log10(F.coalesce(count, F.lit(_UNSEEN_WORD_COUNT)))).alias(
            "pooled_own"
        ),
    )
    tokens = partial_scores.select("row", F.inline("pooled"))
    if model.moves is None:
        return (
            tokens.join(model.vocabulary, "word", "left")
            .groupBy("row")
            .agg(*aggregations)
        )

    vocabulary = stored(
        model.vocabulary.join(model.moves, "word", "left"), "moved-vocabulary"
    )
    moved_token = F.when(F.col("best").isNotNull(), F.struct("place", "around", "best"))
    transition_scores = _compute_transition_scores(model)
    score_delta = apply_arrow_udf(
        partial_scores.sparkSession,
        lambda m: compute_score_deltas(m, transition_scores),
        "double",
        "moved",
    )
    return (
        tokens.join(vocabulary, "word", "left")
        # The join spreads a text across partitions, so partial aggregation would only widen rows.
        .repartition("row")
        .groupBy("row")
        .agg(*aggregations, F.collect_list(moved_token).alias("moved"))
        .withColumn("pooled_own", F.col("pooled_own") + score_delta)
        .drop("moved")
    )


def score_texts(
    docs: DataFrame,
    model: ClassModel,
    *,
    id_column: str = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Return each row's id with `n_tokens`, `n_known`, `base_score`, `score` and `perplexity`.

    `n_known` counts the tokens seen in training. `score` is the model's log10 probability of the
    whole text, with unseen words given a count of 0.5. `base_score` is the log10 probability under
    an add-one unigram baseline. A null or empty text has only the end-of-text token. Rows are
    scored independently, even if their ids are null or duplicated. Other columns are dropped.
    """
    texts = docs.select(F.col(id_column).alias("id"), sanitize_text(text).alias("text"))
    partial_scores = _compute_partial_scores(texts, model).withColumn(
        "row", F.monotonically_increasing_id()
    )
    partial_scores = stored(partial_scores, "partial-scores")
    known_count, base_score, model_score = (
        F.col(n) + F.zeroifnull(f"pooled_{n}") for n in ("known", "base", "own")
    )
    log_denominator = log10(model.token_count + model.distinct_tokens + 1)
    return partial_scores.join(
        _compute_pooled_scores(partial_scores, model), "row", "left"
    ).select(
        F.col("id").alias(id_column),
        "n_tokens",
        (known_count + int(model.text_count > 0)).alias("n_known"),
        (
            base_score
            + log10(model.text_count + 1)
            - F.col("n_tokens") * log_denominator
        ).alias("base_score"),
        model_score.alias("score"),
        F.pow(10, -model_score / F.col("n_tokens")).alias("perplexity"),
    )
