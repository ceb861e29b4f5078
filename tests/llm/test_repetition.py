import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citytally.llm.repetition import check_repetition, measure_repetition
from citytally.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words


def find_repeated_ngrams(words: list[str], ngram_size: int) -> list[int]:
    ngrams = [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]


def brute_force_metrics(text: str, ngram_size: int) -> dict:
    words = split_words(text)
    covered = {
        i + j
        for i in find_repeated_ngrams(words, ngram_size)
        for j in range(ngram_size)
    }
    starts = sorted(i for i in covered if i - 1 not in covered)
    stops = sorted(i + 1 for i in covered if i + 1 not in covered)
    lines = [line for line in text.split("\n") if split_words(line)]
    repeat_lengths = (
        n for n in range(ngram_size, len(words)) if find_repeated_ngrams(words, n)
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "repeat_chars": sum(len(words[i]) for i in covered),
        "longest_repeat": max(repeat_lengths, default=0),
        "repeat_spans": [{"start": a, "stop": b} for a, b in zip(starts, stops)],
    }


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([0, 2, 4]), max_size=80), st.sampled_from([-1, 1, 5]))
def test_suffix_and_lcp_arrays_match_naive_construction(symbols, sentinel):
    symbols = [*symbols, sentinel]
    order = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    lcp = [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in zip(order, order[1:])
    ]
    assert build_suffix_array(np.array(symbols)).tolist() == order
    assert build_lcp_array(np.array(symbols), np.array(order)).tolist() == [0, *lcp]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(["a ", "A ", "é# ", "a\n", "\n"]))),
    st.integers(1, 5),
)
def test_batch_metrics_match_per_document_brute_force(fragments, ngram_size):
    texts = [*map("".join, fragments), *EDGE_CASE_TEXTS[1:]]
    metrics = measure_repetition(pa.array(texts), ngram_size).to_pylist()
    assert metrics == [brute_force_metrics(text, ngram_size) for text in texts]


def test_each_threshold_is_enforced_and_inclusive(spark):
    def repeat_passage(passage: list[str], filler_count: int) -> str:
        return " ".join([*passage, *(f"w{n}" for n in range(filler_count)), *passage])

    expected = {
        None: (True, False),
        "": (True, False),
        repeat_passage([], 9): (True, False),
        repeat_passage([], 10): (False, True),
        repeat_passage(list("abcde"), 40): (False, True),
        repeat_passage(list("abcde"), 39): (True, False),
        repeat_passage([letter * 30 for letter in "abcde"], 90): (False, False),
        repeat_passage([f"p{n}" for n in range(200)], 5000): (False, True),
        repeat_passage([f"p{n}" for n in range(201)], 5000): (False, False),
        generate_text(random.Random(4), 200_000): (False, True),
        "again " * 300_000: (True, False),
    }
    docs = documents(spark, [*expected, *expected]).withColumn("kept", F.lit("clashes"))
    rows = check_repetition(docs).orderBy("doc_id").drop("text").collect()
    assert [(row.base_failed, row.kept) for row in rows] == 2 * list(expected.values())
    assert (rows[-1].n_repeat_words, rows[-1].longest_repeat) == (300_000, 299_999)
    assert check_repetition(documents(spark, [])).collect() == []
