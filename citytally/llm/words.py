"""Tokenize batches of text on ASCII whitespace (space and control characters tab through CR)."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from citytally.llm.arrays import strings


class Words:
    """Dictionary-encoded tokens for a batch of texts, stored as `ids` into `vocabulary`.

    Text `i` spans `ids[offsets[i]:offsets[i + 1]]`; `owners` maps each token to its text index.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        words = token_lists.flatten()
        offsets = token_lists.offsets.to_numpy().astype(np.int64)
        # Leading or trailing whitespace produces an empty token.
        is_empty = pc.binary_length(words).to_numpy() == 0
        if is_empty.any():
            words = words.filter(~is_empty)
            offsets -= np.searchsorted(np.flatnonzero(is_empty), offsets)
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary.cast(pa.string())
        self.ids = encoded.indices.to_numpy()
        self.offsets = offsets
        self.counts = np.diff(offsets)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token `values` for each text."""
        sums = np.bincount(self.owners, values, minlength=len(self.counts))
        return sums.astype(np.float64 if values.dtype.kind == "f" else np.int64)

    def with_ends(
        self, values: np.ndarray, end_markers: np.ndarray | int
    ) -> np.ndarray:
        """Return the per-token `values` with an end marker inserted after each text."""
        return np.insert(values, self.offsets[1:], end_markers)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    hashes = map(xxhash.xxh3_64_intdigest, strings(words.cast(pa.binary())))
    return np.fromiter(hashes, np.uint64, len(words))


class WordCache:
    """A cache of per-word `compute` results, limited to roughly `max_bytes` of Arrow arrays.

    A dictionary of Python objects would use five times the memory. When the cache is full, the
    least frequently used words are evicted. Words lost to eviction or a hash collision are
    recomputed on their next lookup.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 24 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        # Unused slots point to an empty-string sentinel, which never matches a word.
        self._entries = np.zeros(max_bytes // 8, np.int32)
        self._words = pa.array([""])
        self._results = compute([""])
        self._hits = np.zeros(1, np.int32)

    def _slots(self, words: pa.Array) -> np.ndarray:
        return hash_words(words) % np.uint64(len(self._entries))

    def _forget_rare_words(self) -> None:
        most_used = 1 + np.argsort(-self._hits[1:])[: len(self._hits) // 3]
        keep_indices = np.append(0, most_used[::-1])
        self._words, self._results = self._words.take(keep_indices), self._results.take(
            keep_indices
        )
        # Decay hit counts so that words from a new source can displace those from an earlier one.
        self._hits = self._hits[keep_indices] // 2
        self._entries[:] = 0
        self._entries[self._slots(self._words)] = np.arange(len(keep_indices))

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each word, computing cache misses. `words` must be distinct."""
        if self._words.nbytes + self._results.nbytes > self._max_bytes:
            self._forget_rare_words()
        slots = self._slots(words)
        entries = self._entries[slots]
        is_miss = pc.not_equal(self._words.take(entries), words).to_numpy(
            zero_copy_only=False
        )
        self._hits[entries[~is_miss]] += 1
        if is_miss.any():
            new_words = words.filter(is_miss)
            self._results = pa.concat_arrays(
                [self._results, self._compute(strings(new_words))]
            )
            entries[is_miss] = len(self._words) + np.arange(len(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
            self._hits = np.pad(self._hits, (0, len(new_words)))
            self._entries[slots[is_miss]] = entries[is_miss]
            # Arrow would otherwise retain the replaced arrays' memory for the worker's lifetime.
            pa.default_memory_pool().release_unused()
        return self._results.take(entries)
