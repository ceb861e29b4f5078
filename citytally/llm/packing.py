"""Build training sequences that need no padding and never cross document boundaries.

Each document is split into chunks by the binary decomposition of its length. Chunks are bucketed
by length for batch sampling (Pouransari et al., "Dataset Decomposition", 2024).
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citytally.functions import ColumnOrName
from citytally.llm.arrays import flat, lengths_to_offsets
from citytally.llm.tasks import (
    Batches,
    map_batches,
    broadcast_with_worker_cache,
    sanitize_text,
)
from citytally.llm.vocabulary import library_encoder

TOKEN_TYPE = np.dtype("<u4")

# Sequence id layout, from high to low bits: bucket, shard, position within the shard.
_SHARD_BITS, _PLACE_BITS = 20, 32


def split_power_of_two_lengths(
    lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of every chunk.

    Each document yields its `max_length` chunks first, then one per set bit of the remainder.
    """
    sizes = max_length >> np.arange(max_length.bit_length())
    counts = lengths[:, None] // sizes
    counts[:, 1:] &= 1
    doc_indices = np.repeat(np.arange(len(lengths)), counts.sum(axis=1))
    return doc_indices, np.repeat(np.tile(sizes, len(lengths)), counts.ravel())


def decompose_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    max_length: int = 2048,
    id_column: str = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id` and split the ids into chunks of power-of-two lengths.

    Each chunk has its `doc_id`, its token offset as `start`, its `length`, the document's token
    count as `doc_tokens`, and its `tokens` as little-endian unsigned 32-bit integers. A null or
    empty text yields one chunk containing only `end_id`. Rows are processed independently, even
    with null or duplicate ids. Other columns are dropped.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    tokenizer_config = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = broadcast_with_worker_cache(
        docs.sparkSession, library_encoder, tokenizer_config
    )

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in batches:
            offsets, token_ids = flat(get_encoder()(batch["text"]))
            stream = np.insert(token_ids.astype(TOKEN_TYPE), offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            doc_indices, chunk_lengths = split_power_of_two_lengths(
                doc_lengths, max_length
            )
            # Chunks cover the stream contiguously, so reuse its buffer with new offsets.
            chunk_offsets = lengths_to_offsets(chunk_lengths)
            buffers = [
                None,
                pa.py_buffer(chunk_offsets * TOKEN_TYPE.itemsize),
                pa.py_buffer(stream),
            ]
            tokens = pa.Array.from_buffers(
                pa.large_binary(), len(chunk_lengths), buffers
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": chunk_offsets[:-1]
                    - lengths_to_offsets(doc_lengths)[doc_indices],
                    "length": chunk_lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "tokens": tokens.cast(pa.binary()),
                }
            )

    texts = docs.select(
        F.col(id_column).alias("doc_id"), sanitize_text(text).alias("text")
    )
    id_type = dict(texts.dtypes)["doc_id"]
    schema = (
        f"doc_id {id_type}, start long, length long, doc_tokens long, tokens binary"
    )
    return map_batches(texts, tokenize_and_split, schema)


def bucket_by_length(chunks: DataFrame, *, seed: int = 0) -> DataFrame:
    """Make each chunk its own sequence, adding a unique `sequence_id` and an `offset` of 0.

    Sorting by id orders the buckets by ascending length, each shuffled by `seed`. Ids are not
    consecutive and depend only on the chunks, not on their partitioning. Full-length chunks may
    dominate the data, so each bucket is numbered in about a million independent shards to avoid
    skew. Chunks with the same document and start get adjacent ids.
    """
    bucket = F.bit_count(F.col("length") - 1).cast("long")
    sort_key = F.xxhash64(F.lit(seed), "doc_id", "start", "doc_tokens")
    shard = F.shiftleft(bucket, _SHARD_BITS) + F.pmod(sort_key, F.lit(1 << _SHARD_BITS))
    index = (
        F.row_number().over(
            Window.partitionBy(shard).orderBy(sort_key, "doc_id", "start")
        )
        - 1
    )
    return chunks.withColumns(
        {
            "sequence_id": F.shiftleft(shard, _PLACE_BITS) + index,
            "offset": F.lit(0).cast("long"),
        }
    )


def write_buckets(sequences: DataFrame, output_path: str) -> None:
    """Write sequences to a new Parquet table partitioned by length, in shuffled order."""
    ordered = sequences.sortWithinPartitions("length", "sequence_id")
    ordered.write.partitionBy("length").parquet(output_path)
