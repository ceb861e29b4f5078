"""Token counting under a unigram model, without materializing the tokens.

A word's best (Viterbi) segmentation is derived from those of its prefixes. Distinct words are
inserted into a trie, so each shared prefix is scored only once, and a word's terminal node holds
its token count.
"""

from collections.abc import Mapping
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from citytally.functions import ColumnOrName
from citytally.llm.arrays import struct
from citytally.llm.tasks import (
    apply_arrow_udf,
    broadcast_with_worker_cache,
    sanitize_text,
    with_struct_fields,
)
from citytally.llm.words import WordCache, Words

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0


def read_piece_scores(model_path: str) -> dict[str, float]:
    """Read the non-reserved pieces of a SentencePiece model and their natural log probabilities.

    A unigram model stores these directly. A BPE model stores only integer ranks, which are
    converted to probabilities with Zipf's law, so token counts only approximate true BPE counts.
    """
    model = SentencePieceProcessor(model_file=model_path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        id_
        for id_ in range(len(model))
        if not any(check(id_) for check in reserved_checks)
    ]
    scores = [model.get_score(id_) for id_ in ids]
    if all(score.is_integer() for score in scores):
        ranks = range(1, len(ids) + 1)
        normalizer = sum(1 / rank for rank in ranks)
        scores = [-log(rank * normalizer) for rank in ranks]
    return dict(zip(model.id_to_piece(ids), scores))


class Segmenter:
    """Computes the token count and score of each word's most probable segmentation."""

    def __init__(self, piece_scores: Mapping[str, float]):
        # Index every suffix of every piece so that the backward search can stop at the first miss.
        self._endings = {
            piece[i:]: -inf for piece in piece_scores for i in range(len(piece))
        }
        self._endings.update(piece_scores)
        self._unknown = min(piece_scores.values(), default=0.0) - UNKNOWN_PENALTY

    def _forward(self, word: str, path: list[tuple]) -> tuple[dict, float, int]:
        """Compute the next trie node from `path`, the nodes of all shorter prefixes of `word`."""
        end, get_score = len(path), self._endings.get
        best_score, best_count = -inf, 0
        if get_score(word[end - 1], -inf) == -inf:
            _, prev_score, count = path[-1]
            best_score = prev_score + self._unknown
            best_count = count + len(word[end - 1].encode())
        for start in range(end - 1, -1, -1):
            score = get_score(word[start:end])
            if score is None:
                break
            _, prev_score, count = path[start]
            if prev_score + score >= best_score:
                best_score = prev_score + score
                best_count = count + 1
        return {}, best_score, best_count

    def __call__(self, words: list[str]) -> pa.StructArray:
        """Return each word's token count (`tokens`) and log probability (`score`).

        A trie node is a tuple of (children, forward score, token count). Words are inserted in
        sorted order, so earlier branches are never revisited and can be freed.
        """
        root = ({}, 0.0, 0)
        token_counts = np.zeros(len(words), np.int32)
        scores = np.zeros(len(words))
        for index in sorted(range(len(words)), key=words.__getitem__):
            word, path = WORD_START + words[index], [root]
            for char in word:
                children = path[-1][0]
                if char not in children:
                    children.clear()
                    children[char] = self._forward(word, path)
                path.append(children[char])
            _, scores[index], token_counts[index] = path[-1]
        return struct(tokens=token_counts, score=scores)


def count_tokens(
    docs: DataFrame, piece_scores: Mapping[str, float], *, text: ColumnOrName = "text"
) -> DataFrame:
    """Add `n_words`, `n_tokens` and the natural `log_probability` of each text's best segmentation.

    Text is pre-tokenized on ASCII whitespace, and each word is prefixed with U+2581.
    Out-of-vocabulary characters fall back to one token per UTF-8 byte. Ties are broken in favor of
    the segmentation with the longest last piece. Null and empty texts yield zeros. Each row is
    counted independently, with no deduplication or shuffle.
    """
    spark = docs.sparkSession
    get_cache = broadcast_with_worker_cache(
        spark, lambda scores: WordCache(Segmenter(scores)), dict(piece_scores)
    )

    def count_batch(texts: pa.Array) -> pa.StructArray:
        words = Words(texts)
        token_counts, scores = (
            field.to_numpy() for field in get_cache()(words.vocabulary).flatten()
        )
        return struct(
            n_words=words.counts,
            n_tokens=words.sum(token_counts[words.ids]),
            log_probability=words.sum(scores[words.ids]),
        )

    schema = "n_words long, n_tokens long, log_probability double"
    return with_struct_fields(
        docs, apply_arrow_udf(spark, count_batch, schema, sanitize_text(text))
    )
