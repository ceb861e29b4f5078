"""Vocabulary file lookup and batch encoding with the `tokenizers` library."""

import os
from collections.abc import Callable
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from citytally.llm.arrays import flat, to_list_array, lengths_to_offsets, strings
from citytally.llm.words import WordCache, Words

Encoder = Callable[[pa.Array], pa.ListArray]

_TEXTS_PER_CALL = 256


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _drops_whitespace(tokenizer: Tokenizer) -> bool:
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or any(
        token.split() != [token] for token in added_tokens
    ):
        return False
    pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str("a b\tc\nd\ve\ff\rg")
    return [pre_token for pre_token, _ in pre_tokens] == list("abcdefg")


def make_batch_encoder(
    tokenizer: Tokenizer, encode: Callable[[list[str]], pa.ListArray]
) -> Encoder:
    """Wrap `encode` as an encoder for Arrow string arrays.

    If the tokenizer drops whitespace, a text's token ids are the concatenation of its words' ids,
    so only words missing from the worker's cache are encoded.
    """
    if not _drops_whitespace(tokenizer):
        return lambda texts: encode(strings(texts))
    cache = WordCache(encode)

    def encode_by_word(texts: pa.Array) -> pa.ListArray:
        words = Words(texts)
        offsets, ids = flat(cache(words.vocabulary).take(words.ids))
        return to_list_array(offsets[words.offsets], ids)

    return encode_by_word


def _encode_with_tokenizer(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    ids, lengths = [], np.zeros(len(texts), np.int64)
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = texts[start : start + _TEXTS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        text_indices = np.array(encoding.word_ids, np.int64)
        lengths[start : start + len(batch)] = np.bincount(
            text_indices, minlength=len(batch)
        )
    return to_list_array(lengths_to_offsets(lengths), np.array(ids, np.int32))


def _word_end_mask(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a mask of the ids that end a pre-token, or None if a word might not end in one."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocab = tokenizer.get_vocab()
    covers_all_bytes = suffix and all(
        char + suffix in vocab for char in ByteLevel.alphabet()
    )
    if not (covers_all_bytes and _drops_whitespace(tokenizer)):
        return None
    is_word_end = np.zeros(max(vocab.values()) + 1, bool)
    is_word_end[[id_ for token, id_ in vocab.items() if token.endswith(suffix)]] = True
    return is_word_end


def _encode_words(
    tokenizer: Tokenizer, closing: np.ndarray, words: list[str]
) -> pa.ListArray:
    """Return each word's token ids. Alphabetic words are encoded as one string for a 2x speedup.

    The ids are then split with the end-of-word mask `closing`. If there are more end-of-word ids
    than words, a word produced multiple pre-tokens, and the batch falls back to per-word encoding.
    """
    is_alpha = np.fromiter(map(str.isalpha, words), bool, len(words))
    alpha_words = [*compress(words, is_alpha)]
    encoded = [_encode_with_tokenizer(tokenizer, [*compress(words, ~is_alpha)])]
    for start in range(0, len(alpha_words), _TEXTS_PER_CALL):
        batch = alpha_words[start : start + _TEXTS_PER_CALL]
        (encoding,) = tokenizer.encode_batch_fast(
            [" ".join(batch)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        offsets = np.append(0, np.flatnonzero(closing[ids]) + 1)
        is_aligned = len(offsets) == len(batch) + 1
        encoded.append(
            to_list_array(offsets, ids)
            if is_aligned
            else _encode_with_tokenizer(tokenizer, batch)
        )
    return pa.concat_arrays(encoded).take(
        np.argsort(np.argsort(is_alpha, kind="stable"))
    )


def library_encoder(definition: str) -> Encoder:
    """Build a `tokenizers`-based encoder with no special tokens, truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if (is_word_end := _word_end_mask(tokenizer)) is not None:
        return make_batch_encoder(
            tokenizer, partial(_encode_words, tokenizer, is_word_end)
        )
    return make_batch_encoder(tokenizer, partial(_encode_with_tokenizer, tokenizer))
