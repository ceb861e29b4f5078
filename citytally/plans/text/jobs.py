"""Corpus jobs that read plain text files or directories."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from citytally.plans.text import corpus, prose
from citytally.sources.text_files import Paths, read_documents, read_lines


def count_words(
    spark: SparkSession, paths: Paths, *, tokenizer: str = "whitespace"
) -> DataFrame:
    """Count how often each word occurs in text files."""
    return corpus.word_counts(read_lines(spark, paths), tokenizer)


def find_top_words(
    spark: SparkSession,
    paths: Paths,
    *,
    counts: Mapping[str, int] = corpus.TOP_WORD_COUNTS
) -> DataFrame:
    """List the most frequent words in text files for each tokenizer."""
    return corpus.get_top_words_per_tokenizer(read_lines(spark, paths), counts)


def find_most_used_word(spark: SparkSession, paths: Paths) -> DataFrame:
    """Find the single most frequent word in text files."""
    return corpus.get_most_frequent_word(read_lines(spark, paths))


def measure_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Count the total characters, words and lines in text files."""
    return corpus.compute_corpus_stats(read_lines(spark, paths))


def extract_file_keywords(
    spark: SparkSession, paths: Paths, *, keep_trailing_stopwords: bool = False
) -> DataFrame:
    """Extract capitalised phrases from text files, treating each file as one document."""
    documents = read_documents(spark, paths)
    return prose.keywords(
        documents, "file", "text", keep_trailing_stopwords=keep_trailing_stopwords
    )
