"""Tests for the built-in queries on the example corpus."""

import hashlib
import struct
import zlib

import pandas as pd
import pytest
import sentencepiece
from tokenizers import Tokenizer

from locusmill.llm import queries, queries_sql
from locusmill.llm.corpus import PIECE_TOKENIZER, WORD_TOKENIZER
from locusmill.llm.vocabularies import tokenizer_file
from tests.llm import test_near_duplicates, test_quality_rules
from tests.llm.texts import sort_rows, collect_sorted_rows, write_tables
from tests.support import as_pandas, assert_same_rows, run_duckdb_query

SQL_BY_QUERY = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.deduplicated_lines: queries_sql.DEDUPLICATED_LINES,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
}


@pytest.fixture(scope="module")
def documents(example_study):
    return pd.read_parquet(f"{example_study}/documents.parquet")


@pytest.fixture(scope="module")
def labels(example_study):
    return pd.read_parquet(f"{example_study}/labels.parquet")


@pytest.fixture(scope="module")
def texts(documents):
    return list(zip(documents.doc_id, documents.text, strict=True))


def is_held_out(doc_ids):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_queries_match_reference_sql(spark, example_study, query):
    assert_same_rows(
        query(spark, example_study),
        run_duckdb_query(example_study, SQL_BY_QUERY[query]),
    )


def test_language_predictions_are_accurate_without_label_leakage(
    spark, documents, tmp_path
):
    mislabelled_documents = documents.assign(
        lang=documents.lang.mask(is_held_out(documents.doc_id), "leaked")
    )
    predictions = as_pandas(
        queries.document_languages(
            spark, write_tables(tmp_path, documents=mislabelled_documents)
        )
    ).merge(documents)
    assert (
        len(predictions) == len(documents)
        and (predictions.held_out == is_held_out(predictions.doc_id)).all()
    )
    assert "leaked" not in set(predictions.lang_pred)
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.97


def test_quality_predictions_are_accurate_without_label_leakage(
    spark, example_study, documents, labels, tmp_path
):
    flipped_labels = labels.assign(
        quality=labels.quality.mask(is_held_out(labels.doc_id), 1 - labels.quality)
    )
    scores = as_pandas(queries.quality_scores(spark, example_study))
    data_dir = write_tables(tmp_path, documents=documents, labels=flipped_labels)
    assert_same_rows(queries.quality_scores(spark, data_dir), scores)
    held_out = scores[scores.held_out].merge(labels)
    assert (
        len(scores) == len(documents)
        and (held_out.predicted == held_out.quality).mean() >= 0.95
    )


def test_near_duplicate_groups_match_brute_force(spark, example_study, texts):
    groups_df = queries.near_duplicate_groups(spark, example_study)
    assert collect_sorted_rows(
        groups_df, "*"
    ) == test_near_duplicates.brute_force_near_dedup(texts)


def test_quality_verdicts_match_brute_force_and_keep_high_quality_documents(
    spark, example_study, texts, labels
):
    verdicts_df = queries.quality_verdicts(spark, example_study)
    assert collect_sorted_rows(
        verdicts_df, "doc_id", *test_quality_rules.SIGNAL_COLUMNS
    ) == sort_rows(
        (doc_id, *test_quality_rules.brute_force_signals(text))
        for doc_id, text in texts
    )
    labelled_verdicts = as_pandas(verdicts_df).merge(labels)
    assert not labelled_verdicts.kept[labelled_verdicts.base_failed].any()
    assert (
        labelled_verdicts.kept[
            ~labelled_verdicts.base_failed & (labelled_verdicts.quality == 1)
        ].mean()
        >= 0.99
    )


def test_token_digests_match_reference_tokenizer(spark, example_study, texts):
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file(WORD_TOKENIZER)))

    def compute_digests(text):
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        contents = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(content).hexdigest() for content in contents)

    expected = sort_rows((doc_id, *compute_digests(text)) for doc_id, text in texts)
    assert (
        collect_sorted_rows(queries.token_round_trip(spark, example_study), "*")
        == expected
    )


def test_token_counts_match_sentencepiece(spark, example_study, texts):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_file(PIECE_TOKENIZER))
    )
    counts = [
        (doc_id, len(text.encode()), len(reference_tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    expected = sort_rows((*row, row[2] > 4096) for row in counts)
    assert (
        collect_sorted_rows(queries.document_token_counts(spark, example_study), "*")
        == expected
    )
