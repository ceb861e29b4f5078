"""Word counts and statistics for a corpus, given as a DataFrame with one `line` per row.

Tokenizers are defined in `citytally.functions.text.TOKENIZERS`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytally.functions.parsing import recode
from citytally.functions.text import TOKENIZERS, strip, whitespace_tokens
from citytally.operators.ranking import get_top_n_per_key
from citytally.operators.sketches import find_frequent_items

TOP_WORD_COUNTS = {"space": 10, "regex": 10, "whitespace": 3}


def explode_words(lines: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenize lines and return one row per `word` occurrence."""
    tokenizer_spec = TOKENIZERS[tokenizer]
    tokens = lines.select(F.explode(tokenizer_spec.cut(strip("line"))).alias("word"))
    return (
        tokens.select(F.lower("word").alias("word"))
        if tokenizer_spec.lower_case
        else tokens
    )


def word_counts(lines: DataFrame, tokenizer: str = "whitespace") -> DataFrame:
    """Count the `occurrences` of each `word`."""
    return (
        explode_words(lines, tokenizer)
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )


def get_most_frequent_word(lines: DataFrame, tokenizer: str = "regex") -> DataFrame:
    """Return the word with the most `occurrences`, breaking ties by `word` descending."""
    counts = word_counts(lines, tokenizer).select("occurrences", "word")
    return counts.orderBy(F.desc("occurrences"), F.desc("word")).limit(1)


def get_top_words_per_tokenizer(
    lines: DataFrame, limits: Mapping[str, int] = TOP_WORD_COUNTS
) -> DataFrame:
    """Return the top N words for each tokenizer; `limits` maps tokenizer names to N.

    No tokenizer produces tokens that span a space, so the corpus is scanned once to count
    space-delimited chunks. Each tokenizer then runs only on the distinct chunks.
    """
    chunk_counts = word_counts(lines, "space").withColumnRenamed("word", "piece")
    tokenizations = F.array(
        *(
            F.struct(
                F.lit(name).alias("tokenizer"),
                F.lit(TOKENIZERS[name].lower_case).alias("lower_case"),
                TOKENIZERS[name].cut("piece").alias("cut"),
            )
            for name in limits
        )
    )
    word = F.when(F.col("lower_case"), F.lower("token")).otherwise(F.col("token"))
    token_counts = (
        chunk_counts.select("occurrences", F.inline(tokenizations))
        .withColumn("token", F.explode("cut"))
        .groupBy("tokenizer", word.alias("word"))
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    sort_keys = [F.desc("occurrences"), "word"]
    return (
        get_top_n_per_key(token_counts, ["tokenizer"], sort_keys, max(limits.values()))
        .filter(F.col("place") <= recode("tokenizer", limits))
        .select("tokenizer", "place", "word", "occurrences")
    )


def estimate_frequent_words(
    lines: DataFrame, inverse_support: int = 1000, tokenizer: str = "regex"
) -> DataFrame:
    """Estimate counts for words with a relative frequency of at least `1 / inverse_support`."""
    frequent_words = find_frequent_items(
        explode_words(lines, tokenizer), "word", inverse_support
    )
    return frequent_words.toDF("word", "approx_occurrences", "total_words")


def compute_corpus_stats(lines: DataFrame) -> DataFrame:
    """Return one row with the total characters (excluding line breaks), words and lines."""
    return lines.agg(
        F.zeroifnull(F.sum(F.length("line"))).alias("char_count"),
        F.zeroifnull(F.sum(F.array_size(whitespace_tokens("line")))).alias(
            "word_count"
        ),
        F.count("*").alias("line_count"),
    )
