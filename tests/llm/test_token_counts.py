import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from locusmill.llm.corpus import PIECE_TOKENIZER
from locusmill.llm.token_counts import TokenCounter, count_tokens, frequent_pre_tokens
from locusmill.llm.vocabularies import tokenizer_file
from tests.llm.texts import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    create_df,
    sort_rows,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import get_query_plan

FRAGMENTS = st.sampled_from(
    [" ", "   ", "▁", "\r", "\n", "\0", "the", "<s>", "international", "};"]
)


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file(PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def counter(model_file):
    return TokenCounter(
        model_file.read_bytes(), [b" ", b" the", b" the\0", b"  international"]
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=6), max_size=10).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_sentencepiece_for_arbitrary_text(counter, library, texts):
    assert counter.count(pa.array(texts)).tolist() == [
        len(library.encode(text)) for text in texts
    ]


@pytest.mark.parametrize("table_entries", [0, 1000])
def test_edge_case_counts_match_with_and_without_lookup_table(
    spark, model_file, library, table_entries
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *LONG_TEXTS, "a " * 4095, "a " * 4096]),
        (None, "twice"),
        (None, "twice"),
    ]
    documents_df = with_conflicting_columns(create_df(spark, rows), "n_tokens", "n")
    counts_df = count_tokens(documents_df, model_file, table_entries=table_entries)
    expected_counts = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit", "n"
    ) == sort_rows((*row, row[2] > 4096, "mine") for row in expected_counts)
    assert "Exchange" not in get_query_plan(counts_df)


def test_lookup_table_selects_most_frequent_short_pre_tokens(spark):
    texts_df = create_df(
        spark, 20 * [("b a a far_too_long_for_a_key " * 3 + "c",)], "text string"
    )
    assert frequent_pre_tokens(texts_df, 2, 1000) == [b" a", b" b"]


def test_handles_empty_input(spark, model_file):
    assert count_tokens(create_df(spark, []), model_file).collect() == []
