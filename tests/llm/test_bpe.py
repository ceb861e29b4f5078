import json
import random
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from citytally.llm.bpe import BytePairCodec, merge_symbols
from citytally.llm.vocabulary import tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text

MERGES = {
    (0, 0): (0, 3),
    (0, 1): (1, 4),
    (3, 0): (2, 5),
    (4, 4): (3, 6),
    (2, 3): (4, 7),
}


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2)))
def test_priority_queue_merge_matches_naive_bpe(symbols):
    merged = merge_symbols(symbols, MERGES)
    while candidates := [
        (MERGES[p], i) for i, p in enumerate(pairwise(symbols)) if p in MERGES
    ]:
        (_, symbol), i = min(candidates)
        symbols[i : i + 2] = [symbol]
    assert merged == symbols


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, name):
    rng = random.Random(1)
    code_points = [*range(0x3000), *range(0x1F300, 0x1F700), *[0x20] * 2000]
    noise = ["".join(map(chr, rng.choices(code_points, k=200))) for _ in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *noise,
        generate_text(rng, 30_000),
        "ab" * 50_000,
    ]
    texts += [
        "Plain",
        "MiXed?",
        "Word. WORD, s; t: twice!! .before in.side it's. a1. wordé,",
    ]
    path = tokenizer_file(name)
    codec = BytePairCodec(spark, path)
    reference = Tokenizer.from_file(path)
    encoded = (
        documents(spark, texts).coalesce(2).withColumn("ids", codec.encode("text"))
    )
    rows = encoded.withColumn("decoded", codec.decode("ids")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == reference.decode(row.ids, skip_special_tokens=False)
        assert name.startswith("word") or row.decoded == (row.text or "")


def test_codec_skips_null_and_unknown_ids_and_handles_empty_input(spark):
    codec = BytePairCodec(spark, tokenizer_file("word_bpe_49k.json"))
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([0, None, -1, 10**6, 1],)], "ids array<int>"
    )
    decoded = ids_df.coalesce(1).select(codec.decode("ids"))
    assert [row[0] for row in decoded.collect()] == ["", "", '! "']
    assert documents(spark, []).select(codec.encode("text")).collect() == []


def test_rejects_unsupported_tokenizer_options(spark, tmp_path):
    spec = json.loads(Path(tokenizer_file("word_bpe_49k.json")).read_text())
    spec["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="dropout"):
        BytePairCodec(spark, str(tmp_path / "other.json"))
