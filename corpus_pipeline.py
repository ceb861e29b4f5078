"""Build training sequences from raw documents: two quality filters, fuzzy deduplication, packing.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER

Each stage consumes the output of the previous one. Its result is written to the shared checkpoint
directory and read back, so losing an executor only requires retrying its running tasks.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citytally.llm.classifier import train_classifier
from citytally.llm.jaccard import drop_similar_texts
from citytally.llm.packing import decompose_documents, bucket_by_length, write_buckets
from citytally.llm.quality import score_quality
from citytally.llm.queries import END_ID, WORD_VOCABULARY
from citytally.llm.repetition import check_repetition
from citytally.llm.tables import DOCUMENTS, LABELS
from citytally.llm.tasks import stored
from citytally.llm.vocabulary import tokenizer_file
from citytally.session import build_session


def _with_document_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the full row as a `document` struct, safe from column name clashes."""
    return docs.select(F.struct("*").alias("document")).select(
        "document", *(F.col("document")[name].alias(name) for name in columns)
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a predicted quality probability above 0.5, based on text and source.

    The classifier is trained on the `labels` table. Null and empty texts are dropped.
    """
    classifier = train_classifier(docs, LABELS.read(spark, sf_dir))
    wrapped = _with_document_struct(docs, "text", "source", "lang")
    scored = score_quality(wrapped, classifier, host="source", path="lang")
    return scored.filter("kept").select("document.*")


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that have at least ten words and pass the repetition checks."""
    return (
        check_repetition(_with_document_struct(docs, "text"))
        .filter("kept")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Duplicate rows are reduced to one. Texts without words never match other documents.
    """
    return drop_similar_texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into sequences of `tokens` with power-of-two lengths up to 2048.

    A null or empty text produces one sequence containing only the end token.
    """
    chunks = decompose_documents(docs, tokenizer_file(WORD_VOCABULARY), end_id=END_ID)
    checksum = F.crc32("tokens").alias("ids_crc32")
    return bucket_by_length(chunks).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "tokens",
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("quality_rules", drop_repetitive),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build training sequences from the `documents` table in `sf_dir`."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run all stages and write the sequences, partitioned by length."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    write_buckets(run(build_session("corpus-pipeline"), args.tables), args.output)


if __name__ == "__main__":
    main()
