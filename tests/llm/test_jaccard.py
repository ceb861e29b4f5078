import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citytally.llm import jaccard
from citytally.llm.jaccard import JaccardJoin, drop_similar_texts, cluster_similar_texts
from citytally.llm.set_index import BlockIndex, OverlapCounter, find_tile_links
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    lower_words,
    generate_text,
    find_connected_components,
)
from tests.support import to_multiset, get_final_plan

PREFIX_TYPE = pa.list_(pa.struct({"shingle": pa.int64(), "remaining": pa.int64()}))


def make_tile(sets, threshold: Fraction, probes=None) -> pa.Table:
    sets = [sorted(members) for members in sets]
    prefixes = [
        [
            (shingle, len(s) - i)
            for i, shingle in enumerate(s)
            if len(s) - i >= threshold * len(s)
        ]
        for s in sets
    ]
    return pa.table(
        {
            "size": [len(members) for members in sets],
            "shingles": sets,
            "prefix": pa.array(prefixes, PREFIX_TYPE),
            "probes": probes or [True] * len(sets),
            "indexed": [not probe for probe in probes or [False] * len(sets)],
        }
    )


def is_similar(left: set, right: set, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_clusters(texts, config: JaccardJoin) -> list[tuple]:
    width, sets = config.shingle_words, []
    for words in map(lower_words, texts):
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        sets.append({tuple(words[start : start + width]) for start in starts})
    neighbours = [
        [
            j
            for j, right in enumerate(sets)
            if i != j and is_similar(left, right, config.ratio)
        ]
        for i, left in enumerate(sets)
    ]
    return list(
        zip(
            range(len(sets)),
            map(len, sets),
            find_connected_components(neighbours),
            map(len, neighbours),
        )
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(-5, 6), min_size=1), min_size=1, max_size=20),
    st.fractions(Fraction(1, 10), 1, max_denominator=20),
    st.booleans(),
)
def test_tile_emits_each_similar_pair_once(sets, threshold, bipartite):
    probes = [i % 2 == 0 for i in range(len(sets))] if bipartite else None
    pairs = zip(*find_tile_links(make_tile(sets, threshold, probes), threshold))
    assert sorted(tuple(sorted(pair)) for pair in pairs) == [
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if is_similar(sets[i], sets[j], threshold)
        and (not bipartite or probes[i] != probes[j])
    ]


def test_index_scan_applies_positional_and_length_filters():
    probe = set(range(100, 120))
    similar = set(range(100, 119)) | {0}
    late_overlap = {1, 2, 3, 4, 100, *range(200, 215)}
    too_large = set(range(100, 140))
    tile = make_tile([probe, similar, late_overlap, too_large], Fraction(4, 5))
    prefixes = tile["prefix"].combine_chunks()
    sizes = tile["size"].to_numpy()
    index = BlockIndex(prefixes, sizes, np.ones(4, bool), Fraction(4, 5))
    assert set(index.scan(0)) == {0, 1}


def test_near_duplicate_overlap_is_computed_from_reference_set_difference():
    counter = OverlapCounter(pa.array([[*range(999), 1000 + i] for i in range(4)]))
    counter.of(0, np.arange(4))
    with patch.object(counter, "count", side_effect=counter.count) as count_spy:
        assert counter.of(3, np.arange(4)).tolist() == [999, 999, 999, 1000]
    assert sum(len(call.args[0]) for call in count_spy.call_args_list) == 2


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(4, 0.85, block_sets=16), JaccardJoin(1, 0.5, block_shingles=900)],
)
def test_clusters_and_link_counts_match_brute_force(spark, join):
    rng = random.Random(8)
    frequent_text = generate_text(rng, 90)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    chain = [generate_text(rng, 120)]
    for _ in range(25):
        chain.append(make_near_duplicate(rng, chain[-1], 2))
    numbered_words = [f"w{n}" for n in range(23)]
    texts = [
        *(2 * EDGE_CASE_TEXTS),
        *chain,
        *(
            make_near_duplicate(rng, frequent_text, rng.randint(0, 3))
            for _ in range(90)
        ),
        *(f"{passage} {generate_text(rng, rng.randint(1, 30))}" for _ in range(40)),
        *(" ".join(numbered_words[:length]) for length in (23, 20, 19, 16, 3, 2)),
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(30)),
        *(long_text, make_near_duplicate(rng, long_text, 50), frequent_text.upper()),
    ]
    rng.shuffle(texts)
    assert to_multiset(
        cluster_similar_texts(documents(spark, texts), join)
    ) == to_multiset(brute_force_clusters(texts, join))


def test_template_variants_are_compared_once_without_losing_links(spark):
    rng, config = random.Random(18), JaccardJoin()
    similar, bridged, dissimilar = (generate_text(rng, 104) for _ in range(3))

    def make_variants(template, prefix, count, unique_word_count):
        suffixes = (
            " ".join(f"{prefix}{n}-{k}" for k in range(unique_word_count))
            for n in range(count)
        )
        return [f"{template} {suffix}" for suffix in suffixes]

    # With 20 unique words each, variants are similar to the template but not to each other.
    texts = [
        *make_variants(similar, "c", 600, 1),
        *make_variants(similar, "c", 3, 1),
        make_near_duplicate(rng, similar, 1),
    ]
    texts += [
        bridged,
        *make_variants(bridged, "b", 30, 20),
        *make_variants(bridged, "b", 2, 20),
    ]
    texts += [
        *make_variants(dissimilar, "a", 30, 20),
        *make_variants(dissimilar, "a", 1, 20),
    ]
    with patch.object(jaccard, "_tiles", side_effect=jaccard._tiles) as tiles_spy:
        clusters_df = cluster_similar_texts(documents(spark, texts), config)
    assert to_multiset(clusters_df) == to_multiset(brute_force_clusters(texts, config))
    assert tiles_spy.call_args.args[0].count() == 4


def apply_shared_edits(rng: random.Random, text: str, edit_count: int) -> str:
    """Return a near-duplicate whose edits recur in other copies, so its shared shingles differ."""
    words = text.split()
    for pos in rng.sample(range(len(words)), edit_count):
        words[pos] = "changed"
    return " ".join(words)


def test_dense_and_sparse_clusters_match_brute_force_without_link_counts(spark):
    rng = random.Random(21)
    config = JaccardJoin(block_sets=6, crowded_blocks=2)
    dense = generate_text(rng, 150)
    sparse = generate_text(rng, 60)
    passage = generate_text(rng, 80)
    # Most texts in the sparse cluster match only a few others, which fall in distant blocks.
    texts = [
        *EDGE_CASE_TEXTS,
        *(apply_shared_edits(rng, dense, rng.randint(1, 4)) for _ in range(120)),
        *(apply_shared_edits(rng, sparse, 2) for _ in range(120)),
        *(f"{passage} {generate_text(rng, rng.randint(1, 30))}" for _ in range(40)),
    ]
    rng.shuffle(texts)
    with patch.object(jaccard, "_settled", side_effect=jaccard._settled) as settled_spy:
        clusters_df = cluster_similar_texts(
            documents(spark, texts), config, count_links=False
        )
    assert settled_spy.called
    assert to_multiset(clusters_df) == to_multiset(
        [row[:3] for row in brute_force_clusters(texts, config)]
    )


def test_deduplicating_dense_cluster_limits_tile_replication(spark):
    rng = random.Random(22)
    config = JaccardJoin(block_sets=8)
    original = generate_text(rng, 250)
    texts = [apply_shared_edits(rng, original, 2) for _ in range(1200)]
    with patch.object(
        jaccard, "_tile_summaries", side_effect=jaccard._tile_summaries
    ) as summaries_spy:
        deduplicated_df = drop_similar_texts(documents(spark, texts), config)
    assert to_multiset(deduplicated_df) == to_multiset([(0, texts[0])])
    # Without pruning, each text would be compared against all of the roughly 150 blocks.
    assert sum(call.args[2].count() for call in summaries_spy.call_args_list) < 6 * len(
        texts
    )


def test_keeps_one_full_row_per_cluster_with_null_and_duplicate_ids(
    spark, no_broadcast
):
    rng = random.Random(9)
    a, b, c, d = (generate_text(rng, 200) for _ in range(4))
    expected = [(3, a), (3, b), (None, c), (8, d), (1, None), (2, None), (4, "")]
    duplicates = [
        (3, a),
        (None, a),
        (5, make_near_duplicate(rng, a, 2)),
        (None, c),
        (None, make_near_duplicate(rng, d, 1)),
    ]
    docs = spark.createDataFrame(duplicates + expected, "doc_id long, text string")
    docs = docs.withColumns({name: F.lit(7) for name in ("_row", "row", "size")})
    deduplicated_df = drop_similar_texts(docs)
    assert to_multiset(deduplicated_df) == to_multiset(
        [(*row, 7, 7, 7) for row in expected]
    )
    # Expect one shuffle for the input rows and one for the keys to drop.
    assert get_final_plan(deduplicated_df).count("Exchange hashpartitioning") == 2


def test_empty_input_returns_no_clusters(spark):
    clusters_df = cluster_similar_texts(documents(spark, []))
    assert clusters_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert clusters_df.collect() == []
