import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from citytally.llm.words import WordCache, Words
from tests.llm.support import split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\t\n\v\f\r\x1c\x85\xa0\x00")))
def test_splits_words_on_ascii_whitespace(texts):
    words = Words(pa.array(["sliced off", *texts])[1:])
    actual = words.vocabulary.take(words.ids).to_pylist()
    assert actual == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]


def test_cached_word_is_not_recomputed():
    misses = []
    cache = WordCache(
        lambda words: misses.extend(words) or pa.array(map(len, words), pa.int64())
    )
    cache(pa.array(["a", "bb"]))
    assert cache(pa.array(["ccc", "bb"])).to_pylist() == [3, 2]
    assert misses == ["", "a", "bb", "ccc"]


def test_small_cache_stays_correct_under_collisions_and_eviction():
    cache = WordCache(
        lambda words: pa.array([word[::-1] for word in words]), max_bytes=400
    )
    for start in range(0, 300, 7):
        words = [str(i) for i in range(start, start + 20)]
        assert cache(pa.array(words)).to_pylist() == [word[::-1] for word in words]


def test_full_cache_retains_most_frequently_used_word():
    misses = []
    cache = WordCache(
        lambda words: misses.extend(words) or pa.array(words), max_bytes=100_000
    )
    for i in range(60):
        cache(pa.array(["common", str(i) * 5000]))
    cache(pa.array([str(i) * 5000 for i in range(60)]))
    assert misses.count("common") == 1 and len(misses) > 100
