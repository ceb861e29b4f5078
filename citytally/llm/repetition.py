"""Quality rules for repetition within a text, measured with a word-level suffix array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.functions import ColumnOrName
from citytally.llm.arrays import count_distinct_per_group, to_list_array, struct
from citytally.llm.suffix_array import find_longest_repeats
from citytally.llm.tasks import apply_arrow_udf, sanitize_text, with_struct_fields
from citytally.llm.words import Words

_SYMBOL = "[#*$%&|<>]"
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " repeat_chars long, longest_repeat long, repeat_spans array<struct<start: long, stop: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """The minimum repeat length and the thresholds that a text must meet to pass."""

    min_repeat_words: int = 5
    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_repeat_char_percent: int = 25
    max_longest_repeat: int = 200


def _find_repeat_lengths(words: Words) -> np.ndarray:
    """Return the length of the longest within-text repeat starting at each word."""
    # Each text gets its own symbol range and end sentinel, so one suffix array covers the batch.
    text_indices = np.arange(len(words.counts))
    sentinel = len(words.vocabulary)
    symbols = words.with_ends(
        words.owners << 32 | words.ids, text_indices << 32 | sentinel
    )
    return np.delete(find_longest_repeats(symbols), words.offsets[1:] + text_indices)


def _find_covered_spans(words: Words, covered: np.ndarray) -> pa.ListArray:
    """Return each text's runs of covered words as `[start, stop)` word positions."""
    text_starts = words.offsets + np.arange(len(words.offsets))
    edges = np.flatnonzero(np.diff(words.with_ends(covered, False), prepend=False))
    offsets = np.searchsorted(edges[0::2], text_starts)
    shift = np.repeat(text_starts[:-1], np.diff(offsets))
    return to_list_array(
        offsets, struct(start=edges[0::2] - shift, stop=edges[1::2] - shift)
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    non_blank = pc.not_equal(pc.ascii_ltrim_whitespace(lines), "")
    text_indices = pc.list_parent_indices(line_lists).filter(non_blank).to_numpy()
    line_ids = lines.filter(non_blank).dictionary_encode().indices.to_numpy()
    return np.bincount(text_indices, minlength=len(texts)) - count_distinct_per_group(
        text_indices, line_ids, len(texts)
    )


def measure_repetition(texts: pa.Array, min_repeat_words: int) -> pa.StructArray:
    """Compute the metrics described in `check_repetition` for a batch of texts."""
    words = Words(texts)
    lengths = _find_repeat_lengths(words)
    lengths[lengths < min_repeat_words] = 0
    positions = np.arange(len(lengths))
    covered = np.maximum.accumulate(positions + lengths) > positions
    max_lengths = np.zeros(len(texts), np.int64)
    np.maximum.at(max_lengths, words.owners, lengths)
    char_counts = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    symbol_counts = pc.count_substring_regex(words.vocabulary, _SYMBOL).to_numpy()[
        words.ids
    ]
    return struct(
        n_words=words.counts,
        word_chars=words.sum(char_counts),
        n_symbols=words.sum(symbol_counts),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=words.sum(covered),
        repeat_chars=words.sum(char_counts * covered),
        longest_repeat=max_lengths,
        repeat_spans=_find_covered_spans(words, covered),
    )


def check_repetition(
    docs: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    *,
    text: ColumnOrName = "text"
) -> DataFrame:
    """Add repetition metrics and pass/fail flags for each text, without a shuffle.

    A repeat is an exact sequence of at least `min_repeat_words` words that occurs more than once
    in a text. Occurrences may overlap, and the first one also counts. The added columns are:

    - `n_words` and `word_chars`: the number of words and of code points in them;
    - `n_symbols`: the number of `#*$%&|<>` characters;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
    - `repeat_spans`: the union of all repeats, with its size in `n_repeat_words` and `repeat_chars`;
    - `longest_repeat`: the length of the longest repeat in words, or 0 if there is none;
    - `base_failed`: true if the text has too few words or too high a share of them in repeats;
    - `kept`: true if the base checks pass and both the share of characters in repeats and the
      longest repeat are within limits.

    Thresholds are inclusive. Null and empty texts get zero counts and fail. Each row is evaluated
    independently, on its full text.
    """
    metrics = apply_arrow_udf(
        docs.sparkSession,
        lambda texts: measure_repetition(texts, rules.min_repeat_words),
        _METRICS_SCHEMA,
        sanitize_text(text),
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_word_percent * F.col("n_words")
    )
    within_limits = (F.col("longest_repeat") <= rules.max_longest_repeat) & (
        100 * F.col("repeat_chars")
        <= rules.max_repeat_char_percent * F.col("word_chars")
    )
    return with_struct_fields(docs, metrics).withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )
