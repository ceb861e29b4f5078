import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citytally.llm.packing import (
    split_power_of_two_lengths,
    decompose_documents,
    bucket_by_length,
    write_buckets,
)
from citytally.llm.vocabulary import tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import to_multiset


def pack_documents(docs, tokenizer_name="word_bpe_49k.json"):
    return bucket_by_length(
        decompose_documents(
            docs, tokenizer_file(tokenizer_name), end_id=1, max_length=64
        )
    )


def test_chunk_lengths_follow_binary_decomposition():
    doc_indices, lengths = split_power_of_two_lengths(np.array([1, 8, 7, 21]), 8)
    assert doc_indices.tolist() == [0, 1, 2, 2, 2, 3, 3, 3, 3]
    assert lengths.tolist() == [1, 8, 4, 2, 1, 8, 8, 4, 1]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_contain_every_token_once_without_padding(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(3), 20_000),
    ]
    docs = documents(spark, texts).coalesce(2).withColumn("length", F.lit("clashes"))
    sequences = pack_documents(docs, name).orderBy("sequence_id").collect()
    lengths = [row.length for row in sequences]
    assert lengths == sorted(lengths) and set(lengths) <= {1, 2, 4, 8, 16, 32, 64}
    assert len({row.sequence_id for row in sequences}) == len(sequences)

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for doc_id, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        token_ids = []
        for row in sorted(row for row in sequences if row.doc_id == doc_id):
            assert (row.start, row.doc_tokens, row.offset) == (
                len(token_ids),
                len(expected),
                0,
            )
            assert len(row.tokens) == 4 * row.length
            token_ids += np.frombuffer(row.tokens, "<u4").tolist()
        assert token_ids == expected


def test_sequence_ids_are_partition_independent_and_unique_for_duplicate_rows(
    spark, tmp_path
):
    rows = [
        (1, "the same row"),
        (1, "the same row"),
        (None, "no id"),
        (None, None),
        (-5, "a b c"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sequences = pack_documents(docs.coalesce(1))
    write_buckets(pack_documents(docs.repartition(2)), str(tmp_path / "out"))
    written = (
        spark.read.parquet(str(tmp_path / "out")).select(sequences.columns).collect()
    )
    assert to_multiset(written) == to_multiset(sequences)
    assert len({row.sequence_id for row in written}) == len(written) == 6
    assert len(list(tmp_path.glob("out/length=*"))) == 3


def test_empty_input_returns_no_sequences_and_invalid_max_length_raises(spark):
    assert pack_documents(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        decompose_documents(documents(spark, []), "unused", end_id=1, max_length=1000)
