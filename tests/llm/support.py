"""Small test corpora and brute-force reference helpers. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "an ber co dé en fi gö ha in lu mo ña or qui ra st th un".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Tie tie TIE tie",
    "no break wide\x1cseparator\x85next\x00nul",
    "ΟΔΟΣ İstanbul STRAßE é ́alone 한국어 𝔘𝔫𝔦 👩‍👩‍👧 ﻿",
    "it's I'LL we've 1234 3.14 a_b #*$%&|<> <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "a" * 5000,
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return split_words((text or "").encode().lower().decode())


def generate_text(rng: random.Random, word_count: int) -> str:
    """Generate sentences of random synthetic words."""
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    )
    return " ".join(word + rng.choice([""] * 9 + [",", ".", ".\n"]) for word in words)


def make_near_duplicate(rng: random.Random, text: str, edit_count: int) -> str:
    """Return a near-duplicate of `text` with random words replaced, inserted or deleted."""
    words = split_words(text)
    for _ in range(edit_count):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = split_words(
            generate_text(rng, rng.randint(0, 1))
        )
    return " ".join(words)


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame of texts with sequential `doc_id` values starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def find_connected_components(neighbours: list[list[int]]) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    component_ids = {}
    for start in range(len(neighbours)):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return [component_ids[node] for node in range(len(neighbours))]
