"""Corpus reports over a directory of tables. Each report applies one operator to a full table."""

from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citytally.llm.arrays import flat, strings, struct
from citytally.llm.bpe import BytePairCodec
from citytally.llm.class_model import score_texts, train_class_model
from citytally.llm.classifier import train_classifier
from citytally.llm.embeddings import cluster_similar_vectors
from citytally.llm.jaccard import JaccardJoin, cluster_similar_texts
from citytally.llm.main_text import extract_main_text
from citytally.llm.packing import TOKEN_TYPE, decompose_documents, bucket_by_length
from citytally.llm.quality import score_quality
from citytally.llm.repetition import check_repetition
from citytally.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from citytally.llm.token_counts import count_tokens, read_piece_scores
from citytally.llm.vocabulary import tokenizer_file
from citytally.llm.warc_reader import read_archives
from citytally.llm.warc_writer import write_archives
from citytally.sources.scratch import make_scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_ID = 1


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each record's metadata."""
    warc_dir = make_scratch_path(spark, "warc")
    write_archives(PAGES.read(spark, data_dir), warc_dir)
    fields = F.col("fields")
    is_revisit = fields["warc-type"] == "revisit"
    size = F.when(is_revisit, fields["payload-length"].cast("long")).otherwise(
        F.length("payload")
    )
    header_digest = F.substring_index(fields["warc-payload-digest"], ":", -1)
    return read_archives(spark, warc_dir).select(
        fields["page-id"].cast("long").alias("page_id"),
        size.alias("payload_bytes"),
        F.when(is_revisit, header_digest)
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words and tokens per document using the SentencePiece vocabulary as a unigram model."""
    scores = read_piece_scores(tokenizer_file(PIECE_VOCABULARY))
    counts = count_tokens(DOCUMENTS.read_spread(spark, data_dir), scores)
    return counts.select(
        "doc_id", "source", "lang", "n_words", "n_tokens", "log_probability"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality. Documents have no URL, so sites are keyed by source and language."""
    docs = DOCUMENTS.read(spark, data_dir)
    classifier = train_classifier(docs, LABELS.read(spark, data_dir))
    scored = score_quality(docs, classifier, host="source", path="lang")
    return scored.select("doc_id", "kept", "quality", "evidence", "site_prior")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label at cosine similarity >= 0.93."""
    return cluster_similar_vectors(EMBEDDINGS.read(spark, data_dir))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition rules."""
    docs = DOCUMENTS.read_spread(spark, data_dir).select("doc_id", "text")
    metrics = check_repetition(docs).drop("text", "repeat_spans")
    detail_cols = ["repeat_chars", "longest_repeat"]
    return metrics.select(*metrics.drop(*detail_cols).columns, *detail_cols)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with its checksum."""
    docs = DOCUMENTS.read_spread(spark, data_dir)
    chunks = decompose_documents(docs, tokenizer_file(WORD_VOCABULARY), end_id=END_ID)
    checksum = F.crc32("tokens").alias("ids_crc32")
    return bucket_by_length(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by 4-word shingles at Jaccard similarity >= 0.85."""
    join = JaccardJoin(shingle_words=4, threshold=0.85)
    return cluster_similar_texts(DOCUMENTS.read_spread(spark, data_dir), join)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class-based language model trained with one seventh held out."""
    docs = DOCUMENTS.read_spread(spark, data_dir)
    model = train_class_model(docs.filter(~_is_held_out()))
    return score_texts(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.token_count).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _digest_ids(id_lists):
    offsets, ids = flat(id_lists)
    ids = ids.astype(TOKEN_TYPE)
    digests = [sha256(ids[start:stop]).hexdigest() for start, stop in pairwise(offsets)]
    return struct(n_tokens=np.diff(offsets), ids_sha256=pa.array(digests, pa.string()))


def _digest_texts(texts):
    encoded = strings(texts.cast(pa.binary()))
    return pa.array([sha256(text).hexdigest() for text in encoded], pa.string())


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    codec = BytePairCodec(spark, tokenizer_file(WORD_VOCABULARY))
    ids = codec.encode("text")
    # Chaining the digest UDFs onto the codec runs them in the same worker, so no ids reach the JVM.
    digests = DOCUMENTS.read_spread(spark, data_dir).select(
        "doc_id",
        F.arrow_udf(_digest_ids, "n_tokens long, ids_sha256 string")(ids).alias(
            "encoded"
        ),
        F.arrow_udf(_digest_texts, "string")(codec.decode(ids)).alias("decoded_sha256"),
    )
    return digests.select("doc_id", "encoded.*", "decoded_sha256")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = PAGES.read_spread(spark, data_dir)
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
