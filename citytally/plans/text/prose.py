"""Sentence tokenization, keyword extraction and word-level diffs for individual documents."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citytally.functions.arrays import exclude_by_keys
from citytally.functions.text import (
    STOPWORDS,
    capitalised_spans,
    space_tokens,
    split_literal,
    word_tokens,
    words_only,
)
from citytally.operators.ranking import get_top_n


def tokenize_sentences(documents: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Return each `word` with its `sentence_no` and `word_no`. Only full stops end sentences."""
    return (
        documents.select(
            key_col,
            F.posexplode(split_literal(text_col, ".")).alias("sentence_no", "sentence"),
        )
        .select(
            key_col,
            "sentence_no",
            F.posexplode(word_tokens("sentence")).alias("word_no", "word"),
        )
        .withColumns({name: F.col(name) + 1 for name in ("sentence_no", "word_no")})
    )


def keywords(
    documents: DataFrame,
    key_col: str,
    text_col: str,
    *,
    stopwords: Iterable[str] = STOPWORDS,
    keep_trailing_stopwords: bool = False,
) -> DataFrame:
    """Extract each `keyword` (a phrase of two or more capitalised words), numbered by `place`."""
    spans = capitalised_spans(
        text_col, stopwords, keep_trailing_stopwords=keep_trailing_stopwords
    )
    return documents.select(key_col, F.posexplode(spans).alias("index", "span")).select(
        key_col,
        (F.col("index") + 1).alias("place"),
        words_only("span").alias("keyword"),
    )


def get_top_keywords(
    documents: DataFrame, key_col: str, text_col: str, limit: int = 100
) -> DataFrame:
    """Return the top keywords by document frequency (`texts`), with their total `occurrences`."""
    keyword_counts = (
        keywords(documents, key_col, text_col)
        .groupBy("keyword")
        .agg(
            F.count_distinct(key_col).alias("texts"), F.count("*").alias("occurrences")
        )
    )
    return get_top_n(keyword_counts, [F.desc("texts"), "keyword"], limit).select(
        "place", *keyword_counts.columns
    )


def new_words(
    text_col: str, previous_text_col: str, *, case_sensitive: bool = False
) -> Column:
    """Return the space-separated words in `text_col` absent from `previous_text_col`, in order."""
    current, previous = (
        F.coalesce(name, F.lit("")) for name in (text_col, previous_text_col)
    )
    comparison_texts = (
        (current, previous) if case_sensitive else (F.lower(current), F.lower(previous))
    )
    return exclude_by_keys(space_tokens(current), *map(space_tokens, comparison_texts))
