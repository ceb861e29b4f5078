import random
from collections import Counter
from math import isfinite, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from citytally.llm import class_model
from citytally.llm.bigrams import pack_counts, unpack_counts
from citytally.llm.class_model import score_texts, train_class_model
from citytally.llm.exchange import log_likelihood, compute_move_gains
from citytally.llm.tasks import stored
from citytally.session import session_settings
from tests.llm.support import EDGE_CASE_TEXTS, documents, lower_words, generate_text

WORDS_BY_CLASS = [
    [f"{role}{n}" for n in range(12)] for role in ("the", "red", "fox", "ran")
]


def generate_sentences(rng: random.Random, count: int) -> str:
    return " ".join(rng.choice(words) for _ in range(count) for words in WORDS_BY_CLASS)


def count_class_bigrams(
    units: np.ndarray, classes: np.ndarray, class_count: int
) -> np.ndarray:
    bigrams = np.zeros((class_count, class_count))
    np.add.at(bigrams, (classes[np.roll(units, 1)], classes[units]), 1)
    return bigrams


def get_class_sequence(
    model, moves: dict[str, int], texts: list[str | None]
) -> np.ndarray:
    tokens = [token for text in texts for token in [*lower_words(text), ""]]
    unit_classes = model.classes[
        model.units().in_a_row(pa.array([text or "" for text in texts]))
    ]
    return np.array(
        [
            moves.get(token, default)
            for token, default in zip(tokens, unit_classes, strict=True)
        ]
    )


@pytest.mark.parametrize("keys", [[], [0], [3, 255, 256, 2**40, 2**62]])
def test_packed_counts_round_trip(keys):
    keys = np.array(keys, np.int64)
    assert np.array_equal(
        unpack_counts(pack_counts(keys, keys[::-1])), [keys, keys[::-1]]
    )


def test_move_gains_match_recomputed_log_likelihood():
    rng = np.random.default_rng(13)
    units = rng.zipf(1.4, 600) % 12
    classes = rng.integers(0, 3, 12)
    unit_bigrams = count_class_bigrams(units, np.arange(12), 12)
    membership = np.eye(4)[classes]
    bigrams = count_class_bigrams(units, classes, 4)
    gains = compute_move_gains(
        bigrams,
        classes,
        unit_bigrams @ membership,
        unit_bigrams.T @ membership,
        unit_bigrams.diagonal(),
    )
    for (unit, target), gain in np.ndenumerate(gains):
        new_bigrams = count_class_bigrams(
            units, np.where(np.arange(12) == unit, target, classes), 4
        )
        assert gain == pytest.approx(
            log_likelihood(new_bigrams) - log_likelihood(bigrams), abs=1e-8
        )


def test_words_cluster_by_part_of_speech_and_word_order_affects_score(spark):
    rng = random.Random(14)
    train_df = documents(spark, [generate_sentences(rng, 9) for _ in range(99)])
    model = train_class_model(train_df, word_classes=7)
    classes_by_role = [
        set(model.classes[model.units().of(pa.array(words))[1]])
        for words in WORDS_BY_CLASS
    ]
    assert sum(map(len, classes_by_role)) == len(set().union(*classes_by_role))

    fluent = generate_sentences(rng, 9)
    docs = documents(spark, [fluent, " ".join(reversed(fluent.split()))])
    fluent_row, reversed_row = score_texts(docs, model).orderBy("doc_id").collect()
    assert (
        fluent_row.score
        > fluent_row.base_score
        == pytest.approx(reversed_row.base_score)
    )
    assert fluent_row.perplexity < 14 and reversed_row.perplexity > 1000


def test_words_outside_broadcast_vocabulary_cluster_by_context_not_suffix(spark):
    rng = random.Random(30)
    # The adjective and the very long verb share a suffix and are rarer than the other 48 words.
    adjective, verb = "shining", "s" * 70 + "inging"
    fluent = f"the1 {adjective} fox1 {verb}"
    swapped = f"the1 {verb} fox1 {adjective}"
    train_df = documents(
        spark, [generate_sentences(rng, 9) for _ in range(99)] + 12 * [fluent]
    )
    model = train_class_model(train_df, word_classes=7, max_single_words=48)
    scored = (
        score_texts(documents(spark, [fluent, swapped]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert scored[0].score > scored[1].score + 4
    moves = dict(model.moves.collect())
    for word, class_words in (adjective, WORDS_BY_CLASS[1]), (verb, WORDS_BY_CLASS[3]):
        assert get_class_sequence(model, moves, [word])[0] in get_class_sequence(
            model, moves, class_words
        )


def test_scores_match_per_token_reference_with_most_words_pooled(spark, no_broadcast):
    rng = random.Random(15)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *(generate_text(rng, 30) for _ in range(30)),
    ]
    options = {"word_classes": 5, "passes": 2, "max_single_words": 20}
    model = train_class_model(documents(spark, train_texts), **options)
    counts = Counter(
        token for text in train_texts for token in [*lower_words(text), ""]
    )
    assert (model.token_count, model.distinct_tokens) == (counts.total(), len(counts))

    moves = dict(model.moves.collect())
    assert moves and all(counts[word] >= 10 for word in moves)
    bigrams = count_class_bigrams(
        get_class_sequence(model, moves, train_texts), np.arange(6), 6
    )
    n_successors = np.count_nonzero(bigrams, axis=1)[:, None]
    priors = (bigrams.sum(axis=0) + 1) / (bigrams.sum() + 6)
    transitions = (bigrams + n_successors * priors) / (
        bigrams.sum(axis=1, keepdims=True) + n_successors
    )
    totals = bigrams.sum(axis=0) + np.bincount(model.classes, model.unseen)

    texts = [*train_texts, "unheard-of WORDS " + generate_text(rng, 50)]
    docs = documents(spark, texts).withColumns(
        {"score": F.lit("clashes"), "row": F.lit(0)}
    )
    for text, row in zip(
        texts, score_texts(docs, model).orderBy("doc_id").collect(), strict=True
    ):
        tokens, class_ids = [*lower_words(text), ""], get_class_sequence(
            model, moves, [text]
        )
        emission_counts = [counts[token] or 0.5 for token in tokens]
        expected = np.log10(
            transitions[np.roll(class_ids, 1), class_ids]
            * emission_counts
            / totals[class_ids]
        ).sum()
        expected_base = sum(
            log10((counts[t] + 1) / (model.token_count + len(counts) + 1))
            for t in tokens
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        assert (row.score, row.base_score) == pytest.approx((expected, expected_base))


def test_checkpoints_are_bounded_by_vocabulary_size_and_scoring_explodes_once(
    spark, monkeypatch, capsys
):
    row_counts = []

    def store_and_count(df, label):
        checkpoint_df = stored(df, label)
        row_counts.append(checkpoint_df.count())
        return checkpoint_df

    monkeypatch.setattr(class_model, "stored", store_and_count)
    rng = random.Random(31)
    docs = documents(spark, [generate_sentences(rng, 99) for _ in range(20)])
    model = train_class_model(docs, word_classes=5, passes=2, max_single_words=8)
    assert model.moves.count() and max(row_counts) <= model.distinct_tokens
    score_texts(docs, model).explain()
    assert capsys.readouterr().out.count("Generate ") == 1


def test_consecutive_reassigned_words_are_counted_exactly_across_arrow_batches(
    spark, no_broadcast
):
    rng = random.Random(32)
    # Half of the words share a suffix and start in one pool, so adjacent words get reassigned.
    words = [
        word + rng.choice(["", "zz"]) for word in generate_sentences(rng, 600).split()
    ]
    runs = [" ".join([word] * rng.choice([1, 1, 1, 3])) for word in words]
    texts = [
        None,
        "once",
        *(" ".join(runs[i : i + 40]) for i in range(0, len(runs), 40)),
    ]
    docs = documents(spark, texts)
    options = {"word_classes": 5, "passes": 2, "max_single_words": 8}
    moves = dict(train_class_model(docs, **options).moves.collect())
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        model = train_class_model(docs, **options)
        scored = score_texts(docs, model).orderBy("doc_id").collect()
    assert dict(model.moves.collect()) == moves and len(moves) > 24

    bigrams = count_class_bigrams(
        get_class_sequence(model, moves, texts), np.arange(6), 6
    )
    n_successors = np.count_nonzero(bigrams, axis=1)[:, None]
    smoothed = bigrams + n_successors * (bigrams.sum(axis=0) + 1) / (bigrams.sum() + 6)
    assert model.transitions == pytest.approx(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    counts = Counter(word for text in texts for word in lower_words(text))
    for text, row in zip(texts, scored, strict=True):
        class_ids = get_class_sequence(model, moves, [text])
        emission_counts = [*map(counts.get, lower_words(text)), 1]
        token_probs = (
            model.transitions[np.roll(class_ids, 1), class_ids]
            * emission_counts
            / model.class_totals[class_ids]
        )
        assert row.score == pytest.approx(np.log10(token_probs).sum())


def test_empty_model_handles_nulls_duplicates_and_empty_input(spark):
    model = train_class_model(documents(spark, []), passes=1)
    rows = [(1, "a b"), (1, "a b"), (None, None)]
    scored = score_texts(
        spark.createDataFrame(rows, "doc_id long, text string"), model
    ).collect()
    assert Counter(tuple(row)[:4] for row in scored) == {
        (1, 3, 0, 0): 2,
        (None, 1, 0, 0): 1,
    }
    assert all(isfinite(row.score) and row.score < 0 for row in scored)
    assert score_texts(documents(spark, []), model).collect() == []
