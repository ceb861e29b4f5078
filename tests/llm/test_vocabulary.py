import random
import sys

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from citytally.llm.vocabulary import library_encoder, tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))


def assert_encoding_matches_library(tokenizer: Tokenizer, texts: list[str]) -> None:
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert library_encoder(tokenizer.to_str())(pa.array(texts)).to_pylist() == expected


def test_batch_encoding_matches_individual_encoding(library):
    assert_encoding_matches_library(
        library, [*EDGE_CASE_TEXTS[1:], *generate_text(random.Random(23), 3000).split()]
    )


def test_word_split_by_tokenizer_does_not_misalign_batch(library):
    assert_encoding_matches_library(library, ["before", "İzmir", "after"])


def test_batch_encoding_matches_individual_encoding_for_all_unicode_letters(library):
    assert_encoding_matches_library(
        library, [*filter(str.isalpha, map(chr, range(sys.maxunicode)))]
    )
