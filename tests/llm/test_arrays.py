"""Tests for the array helpers shared by the text operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from locusmill.llm.hashing import NOT_FOUND, HashTable
from locusmill.llm.spans import NON_WHITESPACE, Spans
from locusmill.llm.workers import SLICE_BYTES, WordCache, iter_text_slices

TEXTS = st.lists(st.none() | st.text("ab é\n\0", max_size=60), max_size=6)
KEYS = st.tuples(st.integers(0, 5), st.integers(0, 2**64 - 1) | st.integers(0, 5))


@given(TEXTS)
def test_spans_match_whitespace_split_on_sliced_array(texts):
    spans = Spans.of_runs(pa.array(["before", *texts, "after"])[1:-1], NON_WHITESPACE)
    expected = [(text or "").encode().split() for text in texts]
    all_words = [word for words in expected for word in words]
    assert spans.counts().tolist() == list(map(len, expected))
    assert spans.values().to_pylist() == all_words
    assert (
        len(set(zip(all_words, spans.hashes(), strict=True)))
        == len(set(all_words))
        == len(set(spans.hashes()))
    )
    assert spans.cut(3).values().to_pylist() == [
        word[i : i + 3] for word in all_words for i in range(0, len(word), 3)
    ]


@given(st.sets(KEYS), st.lists(KEYS))
def test_hash_table_lookup_matches_dict(keys, extra_keys):
    expected = {key: value for value, key in enumerate(keys)}
    table = HashTable(
        np.array(list(expected), np.uint64).reshape(-1, 2).T, np.arange(len(expected))
    )
    probes = [*expected, *extra_keys]
    assert table.get(*np.array(probes, np.uint64).reshape(-1, 2).T).tolist() == [
        expected.get(key, NOT_FOUND) for key in probes
    ]


def test_text_slices_cover_all_rows_with_bounded_size():
    texts = pa.array(
        ["x" * (SLICE_BYTES // 3)] * 10 + [None, "y" * (3 * SLICE_BYTES), ""]
    )
    slices = [texts[rows] for rows in iter_text_slices(texts)]
    assert pa.concat_arrays(slices) == texts
    assert max(map(len, slices)) <= 4


def test_word_cache_clears_when_full_and_recomputes():
    cache = WordCache(most_bytes=400)
    cache_misses = []

    def compute(words):
        cache_misses.extend(words)
        return [word.upper() for word in words]

    assert cache.get([b"a", b"b"], compute) == [b"A", b"B"]
    assert cache.get([b"b", b"c", b"d"], compute) == [b"B", b"C", b"D"]
    assert cache.get([b"a"], compute) == [b"A"]
    assert cache_misses == [b"a", b"b", b"c", b"d", b"a"]
