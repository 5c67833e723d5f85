import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from locusmill.llm.components import ConnectedComponents
from locusmill.llm.minhash import MinHash
from locusmill.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.texts import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    create_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)


def get_shingles(text):
    words = tuple((text or "").encode().lower().split())
    return {
        words[start : start + 5] for start in range(max(len(words) - 4, bool(words)))
    }


def find_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force_near_dedup(rows, is_candidate=lambda id_a, id_b: True):
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in rows}
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2)
        if a and 175 * len(a & b) >= 75 * (len(a) + len(b)) and is_candidate(id_a, id_b)
    ]
    component = find_connected_components(shingle_sets, edges)
    return sort_rows(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component[doc_id],
            component[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    )


def make_word_sequence(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_texts():
    """Generate exact duplicates, a transitive chain, edits near the similarity threshold, and texts sharing a passage."""
    rng = random.Random(0)
    texts = [generate_text(0, 50)] * 12 + [
        generate_text(0, 50).upper().replace(" ", " \t")
    ]
    texts += [
        make_word_sequence("chain", 6 * step, 6 * step + 64) for step in range(20)
    ]
    texts += [
        apply_random_edits(generate_text(1, 120), rng, rng.randint(1, 5))
        for _ in range(60)
    ]
    texts += [
        f"{generate_text(2, 60)} {make_word_sequence(f'own{i}x', 0, 3 + i % 25)}"
        for i in range(50)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("n_shingles", [4, 40, 4000])
def test_minhash_signatures_estimate_jaccard_similarity(n_shingles):
    minhash = MinHash()
    subset_size = n_shingles * 3 // 4
    texts = [
        make_word_sequence(f"s{pair}x", 0, size + 4)
        for pair in range(200)
        for size in (n_shingles, subset_size)
    ]
    shingle_sets = minhash.shingle_sets(pa.array(texts))
    signatures = minhash.signatures(shingle_sets)
    buckets = minhash.buckets(shingle_sets)
    assert all(
        np.isin(signature, shingles).all()
        for signature, shingles in zip(signatures, shingle_sets, strict=True)
    )
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        0.75, abs=0.015
    )
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()
    assert not (buckets[:-2:2] == buckets[2::2]).any()


def test_groups_match_brute_force(spark):
    at_and_below_threshold = [
        make_word_sequence("on", 0, 104),
        make_word_sequence("on", 0, 79),
        make_word_sequence("off", 0, 104),
        make_word_sequence("off", 0, 78),
    ]
    long_duplicates = [
        *LONG_TEXTS,
        f"{LONG_TEXTS[0]} and more",
        LONG_TEXTS[0][:700_000],
    ]
    rows = list(
        enumerate(
            make_near_duplicate_texts()
            + at_and_below_threshold
            + long_duplicates
            + 2 * EDGE_CASE_TEXTS,
            -5,
        )
    )
    rows += rows[:10]
    documents_df = with_conflicting_columns(
        create_df(spark, rows), "node", "kept", "digest"
    )
    assert collect_sorted_rows(
        group_near_duplicates(documents_df), "*"
    ) == brute_force_near_dedup(rows)


def test_star_edges_preserve_bucket_connectivity_when_sharded(sharding_spark):
    minhash = MinHash(bands=1, band_rows=1)
    texts = make_near_duplicate_texts()
    (bucket,) = minhash.buckets(minhash.shingle_sets(pa.array(texts))).T
    grouped_df = group_near_duplicates(
        create_df(sharding_spark, enumerate(texts)), minhash
    )
    assert collect_sorted_rows(grouped_df, "*") == brute_force_near_dedup(
        list(enumerate(texts)), lambda a, b: bucket[a] == bucket[b]
    )


def test_drop_near_duplicates_keeps_first_per_group_and_preserves_columns(spark):
    text = generate_text(0, 80)
    rows = [
        (2, text),
        (2, text),
        (3, f"{text} more"),
        (None, text),
        (4, None),
        (5, None),
        (6, "a"),
        (6, "b"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_df(spark, rows), "_id", "kept")
    )
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "_id", "kept"
    ) == sort_rows((*row, "mine", "mine") for row in rows if row[0] != 3)


def test_handles_empty_input(spark):
    assert group_near_duplicates(create_df(spark, [])).collect() == []


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    pairs = [
        *zip(chain, chain[1:], strict=False),
        *((999, node) for node in range(900, 950)),
    ]
    pairs += [rng.sample(range(300, 500), 2) for _ in range(120)]
    edges = [(max(pair), min(pair)) for pair in pairs]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    stars_df = ConnectedComponents.of(
        create_df(spark, edges, "node long, parent long")
    ).stars
    assert collect_sorted_rows(stars_df, "*") == sort_rows(
        (node, root) for node, root in expected.items() if node != root
    )
