import random
from math import exp
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers.models import Unigram

from citytally.llm.token_counts import Segmenter, count_tokens, read_piece_scores
from citytally.llm.vocabulary import tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words

PIECES = {
    "▁": -2.0,
    "a": -2.31,
    "b": -2.573,
    "▁a": -3.1,
    "ab": -3.77,
    "bab": -4.019,
    "aaa": -8.0,
}


def enumerate_segmentations(text: str):
    if not text:
        yield []
    for piece in filter(text.startswith, PIECES):
        yield from (
            [piece, *tail] for tail in enumerate_segmentations(text[len(piece) :])
        )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=9), unique=True))
def test_segmenter_finds_highest_scoring_segmentation(words):
    for word, actual in zip(words, Segmenter(PIECES)(words).to_pylist(), strict=True):
        score, n_tokens = max(
            (sum(map(PIECES.get, s)), len(s))
            for s in enumerate_segmentations("▁" + word)
        )
        assert actual == {"tokens": n_tokens, "score": pytest.approx(score)}


def test_shared_prefix_is_scored_once():
    words = ["abab", "b", "aba", "abb", "ba"]
    with patch.object(
        Segmenter, "_forward", autospec=True, side_effect=Segmenter._forward
    ) as spy:
        Segmenter(PIECES)(words)
    assert spy.call_count == len(
        {word[:end] for word in words for end in range(len(word) + 1)}
    )


def test_ties_prefer_longest_last_piece_and_unknown_characters_use_byte_fallback():
    actual = Segmenter({"▁": -1.0, "a": -1.0, "aa": -2.0})(["aa", "€"])
    assert actual.to_pylist() == [
        {"tokens": 2, "score": -3.0},
        {"tokens": 4, "score": -13.0},
    ]


def test_token_counts_match_reference_unigram_model(spark):
    scores = read_piece_scores(tokenizer_file("piece_bpe_32k.model"))
    assert sum(map(exp, scores.values())) == pytest.approx(1)
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    reference_model = Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, True)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(2), 30_000),
    ]
    docs = documents(spark, texts).withColumns(
        {"N_TOKENS": F.lit("x"), "_fields": F.lit(7)}
    )
    rows = count_tokens(docs, scores).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = sum(
            len(reference_model.tokenize("▁" + word)) for word in split_words(row.text)
        )
        assert (row.n_words, row.n_tokens, row["_fields"]) == (
            len(split_words(row.text)),
            expected,
            7,
        )
    assert count_tokens(documents(spark, []), scores).collect() == []
