"""Exact bigram counts, stored as compressed arrays rather than one row per bigram.

Token IDs are below `vocab_size`, and a bigram's key is `token_id * vocab_size + neighbour_id`. A
corpus has nearly as many bigrams as tokens, so they are packed to about two bytes each to shuffle.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from citytally.llm.arrays import run_start_mask, strings
from citytally.llm.tasks import Batches, map_batches

MIN_SHARDS, MAX_SHARDS = 16, 8192
_PAIRS_PER_SHARD = 1_000_000
_SHARD_SCHEMA = "shard long, pairs binary"

Counts = tuple[np.ndarray, np.ndarray]


def pack_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode sorted keys, then byte-shuffle and compress them with their counts."""
    values = np.concatenate([np.diff(keys, prepend=0), counts]).astype("<i8")
    byte_width = int(values.max(initial=0)).bit_length() // 8 + 1
    planes = values.view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    return bytes([byte_width]) + zstandard.compress(planes.tobytes(), 1)


def unpack_counts(packed: bytes) -> Counts:
    """Decode the keys and counts encoded by `pack_counts`."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        value_bytes[:, byte_index] = plane
    deltas, counts = value_bytes.view("<i8").reshape(2, -1)
    return np.cumsum(deltas), counts


def _sum_counts(partial_counts: list[Counts]) -> Counts:
    keys, counts = (np.concatenate(arrays) for arrays in zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _merge_shard_counts(batches: Batches) -> Counts:
    """Sum a shard's counts incrementally, keeping memory proportional to its distinct bigrams."""
    partial_counts, num_buffered = [], 0
    for batch in batches:
        for packed in strings(batch["pairs"]):
            partial_counts.append(unpack_counts(packed))
            num_buffered += len(partial_counts[-1][0])
            if num_buffered > max(len(partial_counts[0][0]), _PAIRS_PER_SHARD):
                partial_counts = [_sum_counts(partial_counts)]
                num_buffered = 0
    return _sum_counts(partial_counts)


def _partition_by_shard(
    keys: np.ndarray, counts: np.ndarray, shard_ids: np.ndarray
) -> pa.RecordBatch:
    """Partition sorted keys and their counts into one packed row per non-empty shard."""
    order = np.argsort(shard_ids.astype(np.uint16), kind="stable")
    starts = np.flatnonzero(run_start_mask(shard_ids[order]))
    indices_by_shard = (
        order[start:stop] for start, stop in pairwise([*starts, len(order)])
    )
    packed = [
        pack_counts(keys[indices], counts[indices]) for indices in indices_by_shard
    ]
    return pa.record_batch(
        {"shard": shard_ids[order[starts]], "pairs": pa.array(packed, pa.binary())}
    )


def count_contexts(
    texts_df: DataFrame,
    tokenize: Callable[[pa.Array], np.ndarray],
    vocab_size: int,
    token_count: int,
) -> DataFrame:
    """Return packed counts of `following` and `preceding` tokens for each `shard` of token IDs.

    `tokenize` returns a batch's token IDs as a flat array. Each text ends with the same end token,
    which also precedes its first word. A token's shard is its ID modulo a power of two.

    Bigrams are aggregated per batch, then by bigram hash, and only then grouped by token. This
    limits skew: even the most frequent word sends a task at most one count per neighbouring token.
    """
    target_shards = min(token_count, vocab_size**2) // _PAIRS_PER_SHARD
    num_shards = min(max(1 << target_shards.bit_length(), MIN_SHARDS), MAX_SHARDS)

    def count_bigrams(batches: Batches) -> Batches:
        for batch in batches:
            ids = tokenize(batch.column(0))
            keys, counts = np.unique(
                np.roll(ids, 1) * vocab_size + ids, return_counts=True
            )
            yield _partition_by_shard(
                keys, counts, (keys // vocab_size * 31 + keys % vocab_size) % num_shards
            )

    def reshard_by_token(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = _merge_shard_counts(batches)
        reversed_keys = (
            vocab_size**2 + keys % vocab_size * vocab_size + keys // vocab_size
        )
        order = np.argsort(reversed_keys)
        for bigrams in ((keys, counts), (reversed_keys[order], counts[order])):
            yield _partition_by_shard(
                *bigrams, bigrams[0] // vocab_size % vocab_size % num_shards
            )

    def merge_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = _merge_shard_counts(batches)
        split_idx = np.searchsorted(keys, vocab_size**2)
        yield pa.record_batch(
            {
                "shard": keys[:1] // vocab_size % vocab_size % num_shards,
                "following": [pack_counts(keys[:split_idx], counts[:split_idx])],
                "preceding": [
                    pack_counts(keys[split_idx:] - vocab_size**2, counts[split_idx:])
                ],
            }
        )

    return (
        map_batches(texts_df, count_bigrams, _SHARD_SCHEMA)
        .groupBy("shard")
        .applyInArrow(reshard_by_token, _SHARD_SCHEMA)
        .groupBy("shard")
        .applyInArrow(merge_contexts, "shard long, following binary, preceding binary")
    )
