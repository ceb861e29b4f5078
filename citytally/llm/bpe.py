"""Byte-pair encoding (BPE) and decoding using a `tokenizers` vocabulary file.

This module implements merging and decoding. Normalisation and pre-tokenization are delegated to
the components configured in the file, since the vocabulary depends on their Unicode tables. ASCII
words take a fast path if probing shows those components only lowercase and split off punctuation.
"""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import product
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citytally.functions import ColumnOrName
from citytally.llm.arrays import to_list_array, lengths_to_offsets, strings
from citytally.llm.tasks import (
    limit_arrow_batch_size,
    broadcast_with_worker_cache,
    sanitize_text,
)
from citytally.llm.vocabulary import make_batch_encoder

Merges = dict[tuple[int, int], tuple[int, int]]

_TOMBSTONE = -1
_PUNCTUATION = ".,;:!?"
_ASCII_WORD = re.compile(f"([A-Za-z]+)([{_PUNCTUATION}]?)")
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Apply BPE merges in O(n log n), lowest rank first, breaking ties by leftmost position.

    `merges` maps each pair to its rank and merged symbol. Symbols form a circular doubly linked
    list with a sentinel. Stale heap entries are deleted lazily: an entry is skipped when the pair
    at its position no longer has the recorded rank.
    """
    get_merge = merges.get
    candidates = map(get_merge, zip(symbols, symbols[1:]))
    heap = [(merge[0], index) for index, merge in enumerate(candidates) if merge]
    heapify(heap)
    symbols = [*symbols, _TOMBSTONE]
    next_index = [*range(1, len(symbols)), 0]
    prev_index = [*range(-1, len(symbols) - 1)]
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        merge = get_merge((symbols[left], symbols[right]))
        if not merge or merge[0] != rank:
            continue
        merged = symbols[left] = merge[1]
        symbols[right] = _TOMBSTONE
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        if merge := get_merge((symbols[predecessor], merged)):
            heappush(heap, (merge[0], predecessor))
        if merge := get_merge((merged, symbols[successor])):
            heappush(heap, (merge[0], left))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


def _build_char_to_byte_map() -> dict[str, int]:
    """Map byte-level characters to bytes: printable Latin-1 is as is, the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(0x100)) - set(printable))
    return {
        chr(code): byte
        for code, byte in [*zip(printable, printable), *enumerate(non_printable, 0x100)]
    }


def _pre_tokenize_ascii_word(text: str) -> list[str] | None:
    """Lowercase an ASCII word and split off trailing punctuation; return None for other text."""
    match = _ASCII_WORD.fullmatch(text)
    return match and [match[1].lower(), *match[2]]


def _build_ascii_probes() -> list[str]:
    """Return each letter and a word of all letter pairs, with and without each punctuation mark."""
    all_pairs = "".join(map("".join, product(ascii_letters, repeat=2)))
    return [
        word + suffix
        for word in (all_pairs, *ascii_letters)
        for suffix in ("", *_PUNCTUATION)
    ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    unsupported = [name for name in _UNSUPPORTED_OPTIONS if model.get(name)]
    for token in config["added_tokens"]:
        unsupported += [name for name in _UNSUPPORTED_TOKEN_OPTIONS if token[name]]
    unsupported += {model["type"], decoder["type"]} - {"BPE", "ByteLevel"}
    if unsupported:
        raise ValueError(
            f"the tokenizer uses what is not supported: {', '.join(unsupported)}"
        )


class _VocabularyTables:
    """Per-worker lookup tables for encoding and decoding with one vocabulary."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._ids = vocab = config["model"]["vocab"]
        self._word_end = config["model"]["end_of_word_suffix"] or ""
        pairs = (
            p.split(" ") if isinstance(p, str) else p for p in config["model"]["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._at_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._folds = all(
            self._pre_tokens(w) == _pre_tokenize_ascii_word(w)
            for w in _build_ascii_probes()
        )
        self.encode = make_batch_encoder(tokenizer, self._encode_all)

        self._byte_level = config["decoder"] is not None
        char_to_byte = _build_char_to_byte_map() if self._byte_level else {}
        id_to_bytes = {
            id_: (
                bytes(map(char_to_byte.get, token))
                if set(token) <= char_to_byte.keys()
                else token.encode()
            )
            for token, id_ in (vocab | self._added).items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def _pre_tokens(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._pre_tokenizer is None:
            return [text] if text else []
        return [
            pre_token for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(text)
        ]

    def _encode_one(self, text: str) -> list[int]:
        ids, get_id = [], self._ids.get
        for part in self._at_added.split(text):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for pre_token in (
                self._folds and _pre_tokenize_ascii_word(part)
            ) or self._pre_tokens(part):
                symbols = [
                    *map(get_id, pre_token[:-1]),
                    get_id(pre_token[-1] + self._word_end),
                ]
                if None in symbols:
                    symbols = [symbol for symbol in symbols if symbol is not None]
                ids += merge_symbols(symbols, self._merges)
        return ids

    def _encode_all(self, texts: list[str]) -> pa.ListArray:
        return pa.array(
            [self._encode_one(text) for text in texts], pa.list_(pa.int32())
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = id_lists.flatten().fill_null(_TOMBSTONE).to_numpy()
        out_of_range = (ids < 0) | (ids >= len(self._spellings))
        tokens = self._spellings.take(pa.array(ids, mask=out_of_range))
        unknown_indices = np.flatnonzero(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        known_tokens = to_list_array(
            offsets - np.searchsorted(unknown_indices, offsets), tokens.drop_null()
        )
        joined = pc.binary_join(known_tokens, b"" if self._byte_level else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in strings(joined)], pa.string()
        )


class BytePairCodec:
    """BPE encoder and decoder for columns. The tokenizer file is read on the driver and broadcast.

    Both operations run row by row without a shuffle, so duplicate rows are preserved.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        _check_supported(json.loads(tokenizer_json))
        limit_arrow_batch_size(spark)
        self._tables = broadcast_with_worker_cache(
            spark, _VocabularyTables, tokenizer_json
        )

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as `array<int>` token IDs; null or empty text gives an empty array.

        No special tokens are added, but any that appear in the text are mapped to their IDs.
        """
        get_tables = self._tables
        return F.arrow_udf(lambda texts: get_tables().encode(texts), "array<int>")(
            sanitize_text(text)
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token IDs to text, skipping unknown IDs; a null array gives an empty string.

        A byte-level vocabulary reconstructs the text. If no decoder is configured, the raw token
        strings are joined with spaces.
        """
        get_tables = self._tables
        return F.arrow_udf(lambda id_lists: get_tables().decode(id_lists), "string")(
            ids
        )
