import html
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from citytally.llm import queries, sql
from citytally.llm.tables import DOCUMENTS, PAGES
from citytally.llm.vocabulary import tokenizer_file
from tests.llm.support import lower_words
from tests.support import assert_equals_sql


@pytest.fixture(scope="module")
def texts(spark, data_dir) -> dict[int, str]:
    return dict(DOCUMENTS.read(spark, data_dir).select("doc_id", "text").collect())


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(queries.WORD_VOCABULARY))


@pytest.fixture(scope="module")
def library_ids(texts, library) -> dict[int, list[int]]:
    encodings = library.encode_batch(list(texts.values()), add_special_tokens=False)
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


def test_archived_pages(spark, data_dir):
    assert_equals_sql(
        queries.archived_pages(spark, data_dir), sql.ARCHIVED_PAGES, data_dir
    )


def test_near_duplicate_texts(spark, data_dir):
    clusters = queries.near_duplicate_texts(spark, data_dir)
    assert_equals_sql(clusters, sql.NEAR_DUPLICATE_TEXTS, data_dir)


def test_repetition_verdicts(spark, data_dir):
    result = queries.repetition_verdicts(spark, data_dir)
    counts = result.drop("kept", "repeat_chars", "longest_repeat")
    assert_equals_sql(counts, sql.REPETITION_COUNTS, data_dir)


def test_encoding_digests(spark, data_dir, library, library_ids):
    assert sorted(map(tuple, queries.encoding_digests(spark, data_dir).collect())) == [
        (
            doc_id,
            len(token_ids),
            sha256(np.array(token_ids, "<u4")).hexdigest(),
            sha256(
                library.decode(token_ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, token_ids in sorted(library_ids.items())
    ]


def test_packed_pieces(spark, data_dir, library_ids):
    chunks = queries.packed_pieces(spark, data_dir).collect()
    assert sum(row.length for row in chunks) == sum(
        len(ids) + 1 for ids in library_ids.values()
    )
    assert {row.length for row in chunks} == {2**power for power in range(12)}
    for row in chunks:
        token_ids = [*library_ids[row.doc_id], 1][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4"))


def test_class_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, data_dir, texts
):
    rows = queries.language_model_scores(spark, data_dir).collect()
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    train_tokens = sum(
        len(lower_words(texts[doc_id])) + 1 for doc_id in texts.keys() - held_out
    )
    assert {row.doc_id for row in rows if row.held_out} == held_out
    assert {row.train_tokens for row in rows} == {train_tokens} and len(rows) == len(
        texts
    )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def test_page_texts_match_article_content(spark, data_dir):
    expected = {}
    for page in PAGES.read(spark, data_dir).collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        expected[page.page_id] = "\n\n".join(filter(None, blocks))
    assert (
        dict(queries.page_texts(spark, data_dir).select("page_id", "text").collect())
        == expected
    )
