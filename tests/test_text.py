import pytest

from citytally.plans.text import corpus, jobs, prose
from tests.support import to_multiset


def make_lines_df(spark, *lines):
    return spark.createDataFrame(zip(lines), "line string")


def test_ties_break_ascending_for_top_words_and_descending_for_most_frequent_word(
    spark,
):
    lines = make_lines_df(spark, "ant bee ant bee")
    assert corpus.get_top_words_per_tokenizer(lines, {"regex": 1}).collect() == [
        ("regex", 1, "ant", 2)
    ]
    assert corpus.get_most_frequent_word(lines).collect() == [(2, "bee")]


def test_single_pass_counts_match_individual_tokenizer_counts(spark):
    lines = make_lines_df(
        spark, "\tDon't  don't\xa0go, \tGO\t ΟΔΟΣ.Α ", "", "go-go \x1c go\x1c"
    )
    tokenizers = ["space", "regex", "whitespace"]
    expected = [
        (name, *row)
        for name in tokenizers
        for row in corpus.word_counts(lines, name).collect()
    ]
    assert to_multiset(
        corpus.get_top_words_per_tokenizer(lines, dict.fromkeys(tokenizers, 99)).drop(
            "place"
        )
    ) == to_multiset(expected)


def test_file_stats_exclude_line_terminators(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("é 𝄞\r\n\rlast".encode())
    (tmp_path / "b.txt").write_bytes(b"one\n")
    paths = [str(tmp_path / "a.txt"), str(tmp_path / "b.txt")]
    assert jobs.measure_files(spark, paths).collect() == [(10, 4, 4)]


@pytest.mark.parametrize(("keep", "extra"), [(False, []), (True, ["Paris in"])])
def test_extracts_keywords_from_file(spark, tmp_path, keep, extra):
    text = "When Bank of\nNova opened, the Port Royal paper agreed. We saw Paris in spring."
    (tmp_path / "about.txt").write_text(text)
    keywords = jobs.extract_file_keywords(
        spark, str(tmp_path), keep_trailing_stopwords=keep
    )
    expected = ["Bank of Nova", "Port Royal", *extra]
    assert keywords.select("place", "keyword").collect() == list(enumerate(expected, 1))


def test_stopwords_are_configurable(spark):
    texts = spark.createDataFrame(
        [(1, "Casa de Nova and Bank of Nova")], ["id", "text"]
    )
    assert (
        prose.keywords(texts, "id", "text", stopwords=["de"]).first().keyword
        == "Casa de Nova"
    )
    assert prose.keywords(texts, "id", "text", stopwords=[]).collect() == []


def test_sentence_numbering_includes_empty_sentences(spark):
    texts = spark.createDataFrame([(1, "It's on!.. Go"), (2, None)], ["id", "text"])
    expected = [(1, 1, 1, "It"), (1, 1, 2, "s"), (1, 1, 3, "on"), (1, 3, 1, "Go")]
    assert prose.tokenize_sentences(texts, "id", "text").collect() == expected


@pytest.mark.parametrize(("case_sensitive", "first"), [(False, []), (True, ["Red"])])
def test_new_words_preserves_case_order_and_duplicates(spark, case_sensitive, first):
    texts = spark.createDataFrame(
        [("Red red fox  fox", "red"), (None, "a"), ("a\tb", None)]
    )
    result = texts.select(prose.new_words("_1", "_2", case_sensitive=case_sensitive))
    assert [words for (words,) in result.collect()] == [
        [*first, "fox", "fox"],
        [],
        ["a\tb"],
    ]


def test_new_words_handles_very_long_text(spark):
    words = [f"w{n}" for n in range(300_000)]
    texts = spark.createDataFrame([(" ".join(words), " ".join(words[::2]))])
    assert texts.select(prose.new_words("_1", "_2")).first()[0] == words[1::2]
