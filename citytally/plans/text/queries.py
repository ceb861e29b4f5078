"""Text report queries over a directory of archived tables."""

from pyspark.sql import DataFrame, SparkSession

from citytally.plans.text import corpus, jobs, prose
from citytally.sources.feeds import BUSINESS_BLURBS, DOCUMENTS
from citytally.sources.replay import stage_text_files


def word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each word occurs in the documents."""
    return jobs.count_words(spark, stage_text_files(spark, sf_dir))


def word_count_regex(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count words as runs of word characters and apostrophes, ignoring other punctuation."""
    return jobs.count_words(spark, stage_text_files(spark, sf_dir), tokenizer="regex")


def word_count_spaces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count words case-sensitively, splitting each line on spaces only."""
    return jobs.count_words(spark, stage_text_files(spark, sf_dir), tokenizer="space")


def top_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequent words in the documents for each of the three tokenizers."""
    return jobs.find_top_words(spark, stage_text_files(spark, sf_dir))


def most_used_word(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the single most frequent word in the documents."""
    return jobs.find_most_used_word(spark, stage_text_files(spark, sf_dir))


def text_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the total characters, words and lines in the documents."""
    return jobs.measure_files(spark, stage_text_files(spark, sf_dir))


def approx_frequent_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate which words make up at least 0.1% of all tokens, using bounded memory."""
    documents = DOCUMENTS.read_spread(spark, sf_dir)
    return corpus.estimate_frequent_words(documents.withColumnRenamed("text", "line"))


def sentence_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each business description into words with sentence and word positions."""
    return prose.tokenize_sentences(
        BUSINESS_BLURBS.read(spark, sf_dir), "business_id", "about"
    )


def extract_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract phrases of two or more capitalised words from each business description."""
    return prose.keywords(BUSINESS_BLURBS.read(spark, sf_dir), "business_id", "about")


def extract_keywords_legacy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract keywords, keeping trailing stopwords to match legacy output."""
    descriptions = BUSINESS_BLURBS.read(spark, sf_dir)
    return prose.keywords(
        descriptions, "business_id", "about", keep_trailing_stopwords=True
    )


def top_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 100 keywords by the number of businesses that use them."""
    ranked_keywords = prose.get_top_keywords(
        BUSINESS_BLURBS.read(spark, sf_dir), "business_id", "about"
    )
    return ranked_keywords.withColumnRenamed("texts", "businesses")


def word_difference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words in each business description that are absent from its previous version."""
    added_words = prose.new_words("about", "earlier_about").alias("new_words")
    return BUSINESS_BLURBS.read(spark, sf_dir).select("business_id", added_words)


def word_difference_exact_case(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the new words in each business description, using a case-sensitive comparison."""
    added_words = prose.new_words("about", "earlier_about", case_sensitive=True).alias(
        "new_words"
    )
    return BUSINESS_BLURBS.read(spark, sf_dir).select("business_id", added_words)
