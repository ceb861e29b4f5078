"""Word shingling for batches of texts, with each shingle represented as a 64-bit hash."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from citytally.llm.arrays import flat, to_list_array, run_start_mask, struct
from citytally.llm.words import Words, hash_words

# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted, distinct `width`-word shingle hashes of each ASCII-lowercased text.

    A text shorter than `width` words yields one shingle, and a text with no words yields none.
    """
    words = Words(pc.ascii_lower(texts))
    hashes = hash_words(words.vocabulary)[words.ids]
    remaining_words = words.offsets[1:][words.owners] - np.arange(len(hashes))
    shingles = np.zeros(len(hashes), np.uint64)
    for step in range(width):
        shingles ^= np.roll(hashes, -step) * (remaining_words > step)
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(29)

    is_complete = remaining_words >= np.minimum(words.counts, width)[words.owners]
    shingles = shingles[is_complete].view(np.int64)
    text_indices = words.owners[is_complete]
    text_range = np.arange(len(texts) + 1)
    for start, stop in pairwise(np.searchsorted(text_indices, text_range).tolist()):
        shingles[start:stop].sort()
    distinct = run_start_mask(shingles) | run_start_mask(text_indices)
    return to_list_array(
        np.searchsorted(text_indices[distinct], text_range), shingles[distinct]
    )


def compute_signatures(sets: pa.ListArray, sample_fraction: float) -> pa.StructArray:
    """Return each set's 128-bit `digest`, `size`, and a hash-based shingle sample (`watched`)."""
    offsets, shingles = flat(sets)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:stop])
        for start, stop in pairwise(offsets)
    ]
    sample_indices = np.flatnonzero(shingles & 0xFFFF < sample_fraction * 0x10000)
    return struct(
        digest=pa.array(digests, pa.binary()),
        size=np.diff(offsets),
        watched=to_list_array(
            np.searchsorted(sample_indices, offsets), shingles[sample_indices]
        ),
    )
