import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from locusmill.llm.decontamination import decontaminate
from locusmill.llm.hashing import NOT_FOUND
from locusmill.llm.spans import lengths_to_offsets
from locusmill.llm.suffix_automaton import SuffixAutomaton
from tests.llm.texts import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    create_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.lists(st.integers(0, 3), max_size=12).map(tuple), max_size=5)


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def get_ngrams(words, n):
    return (
        [words[start : start + n] for start in range(len(words) - n + 1)] if n else []
    )


def brute_force_overlap(text, items, window):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        n = min(window, len(item))
        item_ngrams = set(get_ngrams(item, n))
        for start in (
            start
            for start, ngram in enumerate(get_ngrams(words, n))
            if ngram in item_ngrams
        ):
            hit_positions.update(range(start, start + n))
            matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(1, 5))
def test_automaton_finds_longest_matches_and_all_ngrams(items, texts, width):
    automaton = SuffixAutomaton(items, width)
    vocab = {word for item in items for word in item}
    word_ids = np.array(
        [word if word in vocab else NOT_FOUND for text in texts for word in text],
        np.int64,
    )
    states, lengths = automaton.longest_matches(
        word_ids, lengths_to_offsets(list(map(len, texts)))
    )
    item_ngrams = {
        ngram for item in items for n in range(13) for ngram in get_ngrams(item, n)
    }
    prefixes = [text[: end + 1] for text in texts for end in range(len(text))]
    assert lengths.tolist() == [
        sum(prefix[start:] in item_ngrams for start in range(len(prefix)))
        for prefix in prefixes
    ]

    occurrences = zip(*automaton.occurrences(states, lengths), strict=True)
    assert {
        (end, item_idx)
        for end, window in occurrences
        for item_idx in automaton.holders(np.array([window]))
    } == {
        (end, item_idx)
        for end, prefix in enumerate(prefixes)
        for item_idx, item in enumerate(items)
        if prefix[-min(width, len(item)) :] in get_ngrams(item, min(width, len(item)))
    }


def test_hits_match_brute_force_regardless_of_benchmark_sharding(any_spark):
    rng = random.Random(0)

    def make_random_text(n_words):
        return "".join(
            rng.choice(["a", "B", "b", "é", "7"]) + rng.choice([" ", ", ", "\n"])
            for _ in range(n_words)
        )

    items = [(item_id, make_random_text(rng.randint(3, 20))) for item_id in range(25)]
    items += [
        (None, "no id"),
        (3, "same id"),
        (30, None),
        (31, "?!"),
        (100, "x"),
        items[0],
    ]
    texts = [
        *(make_random_text(rng.randint(0, 40)) for _ in range(60)),
        "No ID, same id",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (None, "x x"), (0, texts[0])]
    documents_df = with_conflicting_columns(
        create_df(any_spark, rows), "_found", "n_hit", "spans"
    )
    result_df = decontaminate(
        documents_df, create_df(any_spark, items, ITEM_SCHEMA), window=5
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "_found"
    ) == sort_rows(
        (doc_id, *brute_force_overlap(text, items, 5), "mine") for doc_id, text in rows
    )


def test_removes_long_matches_and_rejects_heavily_contaminated_documents(spark):
    item = [f"w{i}" for i in range(14)]
    clean_text = generate_text(1, 20)
    short_match = " ".join(item[:9])
    long_match = ", ".join(item[1:13]).upper()
    rows = [
        (1, f"{clean_text} {short_match}."),
        (2, f"é: {long_match}. {clean_text}"),
        (3, f"{long_match} and more"),
        (4, None),
    ]
    rows.append((5, f"{LONG_TEXTS[0]} {LONG_TEXTS[1]} {long_match}"))
    result_df = decontaminate(
        create_df(spark, rows), create_df(spark, [(7, " ".join(item))], ITEM_SCHEMA)
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "longest_match", "spans", "clean_text", "kept"
    ) == [
        (1, 9, [], rows[0][1], True),
        (2, 12, [(1, 13)], f"é: . {clean_text}", True),
        (3, 12, [(0, 12)], " and more", False),
        (4, 0, [], None, True),
        (5, 12, [(200_001, 200_013)], f"{LONG_TEXTS[0]} {LONG_TEXTS[1]} ", True),
    ]


def test_handles_empty_input_and_rejects_zero_window(spark):
    documents_df = create_df(spark, [(1, "some words")])
    items_df = create_df(spark, [(1, "some")], ITEM_SCHEMA)
    assert collect_sorted_rows(
        decontaminate(documents_df, items_df.limit(0)), "n_hit", "clean_text"
    ) == [(0, "some words")]
    assert decontaminate(documents_df.limit(0), items_df).collect() == []
    with pytest.raises(ValueError, match="at least one word"):
        decontaminate(documents_df, items_df, window=0)
