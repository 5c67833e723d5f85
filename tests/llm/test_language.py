import math

import numpy as np
import pytest

from locusmill.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from locusmill.llm.segmentation import PieceTrie
from locusmill.llm.vocabularies import text_pieces, tokenizer_file
from tests.llm.texts import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def pieces():
    return text_pieces(tokenizer_file("piece_bpe_32k.model").read_bytes())


@pytest.fixture(scope="module")
def model(spark, pieces):
    rows = [
        (seed, generate_text(seed, 60, lang), lang)
        for seed in range(30)
        for lang in SYLLABLES
    ]
    invalid_rows = [
        (None, None, "en"),
        (1, generate_text(1, 50), None),
        (2, "1 2 3", "digits only"),
        (3, None, "no text"),
    ]
    return train_language_model(
        create_df(spark, rows + invalid_rows, LABELLED_SCHEMA),
        pieces,
        documents_per_language=15,
    )


def iter_segmentations(word, pieces):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in iter_segmentations(word[len(piece) :], pieces)
            )


def test_lattice_sums_over_all_segmentations():
    trie = PieceTrie([b"ab", b"ba", b"aba", b"abab", b"bb", "é".encode()])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(trie.pieces)), 2).T
    words = [b"abababb", b"a", "baéb".encode(), b"zz"]
    frequencies = np.array([3, 1, 2, 5])
    paths = [list(iter_segmentations(word, trie.pieces)) for word in words]
    likelihoods = np.array(
        [
            sum(probabilities[path].prod(axis=0) for path in word_paths)
            for word_paths in paths
        ]
    )
    expected_counts = np.zeros(len(trie.pieces))
    for word_paths, likelihood, frequency in zip(
        paths, likelihoods[:, 0], frequencies, strict=True
    ):
        for path in word_paths:
            np.add.at(
                expected_counts,
                path,
                frequency * probabilities[path, 0].prod() / likelihood,
            )

    lattice = trie.lattice(words)
    np.testing.assert_allclose(
        lattice.log_likelihoods(np.log(probabilities)), np.log(likelihoods)
    )
    np.testing.assert_allclose(
        lattice.expected_counts(np.log(probabilities[:, 0]), frequencies),
        expected_counts,
    )


def test_classifies_unseen_text_regardless_of_case_and_punctuation(spark, model):
    samples = [
        (generate_text(f"unseen{seed}", 12, lang), lang)
        for seed in range(10)
        for lang in SYLLABLES
    ]
    rows = [
        (None, text, lang)
        for sample, lang in samples
        for text in (sample, sample.upper().replace(" ", "!! $$ "))
    ]
    predictions = identify_languages(
        create_df(spark, rows, LABELLED_SCHEMA), model
    ).collect()
    assert model.languages == sorted(SYLLABLES)
    np.testing.assert_allclose(np.exp(model.log_probabilities).sum(axis=0), 1)
    assert all(
        row.lang_pred == row.lang and 0.99 < row.score <= 1 for row in predictions
    )


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(0, 20_000, 'fr')} {generate_text(0, 180_000, 'de')}"
    assert (
        identify_languages(create_df(spark, [(1, text)]), model).first().lang_pred
        == "de"
    )


def test_handles_edge_case_rows(spark, model):
    rows = 2 * list(enumerate(EDGE_CASE_TEXTS + LONG_TEXTS))
    documents_df = with_conflicting_columns(
        create_df(spark, rows), "score", "LANG_PRED"
    )
    predictions = identify_languages(documents_df, model).collect()
    assert len(predictions) == len(rows) == 2 * len(set(predictions))
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in SYLLABLES, 0 < row.score <= 1) == (
            has_letter,
            has_letter,
        )
        assert has_letter or (row.lang_pred, row.score) == ("und", 0)
        assert row["_value"] == "mine"


def test_tie_resolves_to_first_language(spark, model):
    tied_model = LanguageModel(
        model.trie, ["en-GB", "en-US"], model.log_probabilities[:, [1, 1, -1]].copy()
    )
    row = identify_languages(
        create_df(spark, [(1, generate_text(0, 20))]), tied_model
    ).first()
    assert row.lang_pred == "en-GB" and math.isclose(row.score, 1 / 2)


def test_unseen_script_scores_near_zero(spark, model):
    assert (
        identify_languages(create_df(spark, [(1, "漢字と かな")]), model).first().score
        < 0.001
    )


def test_handles_empty_input(spark, pieces, model):
    empty_df = create_df(spark, [], LABELLED_SCHEMA)
    predictions_df = identify_languages(
        create_df(spark, [(1, "words")]), train_language_model(empty_df, pieces)
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0)]
    assert identify_languages(empty_df, model).collect() == []
