import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from locusmill.llm.corpus import (
    SMALL_BUFFER_CONF,
    WORD_TOKENIZER,
    configure_small_buffers,
)
from locusmill.llm.vocabularies import tokenizer_file
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    LONG_TEXTS,
    create_df,
    generate_text,
    with_conflicting_columns,
    write_tables,
)

QUESTION = generate_text("question", 30)
FOOTER = generate_text("footer", 12)
CLEAN_TEXTS = [
    (generate_text(seed, 60, lang), lang) for seed in range(10) for lang in ("en", "fr")
]


@pytest.fixture
def benchmark_dir(tmp_path):
    return write_tables(tmp_path, benchmark={"item_id": [1], "text": [QUESTION]})


def create_documents_df(spark, labelled_texts):
    rows = [
        (doc_id, text, lang, "web", text and len(text))
        for doc_id, (text, lang) in enumerate(labelled_texts)
    ]
    return create_df(spark, rows, DOCUMENT_SCHEMA)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, tmp_path, benchmark_dir
):
    unique_texts = [generate_text(f"own{seed}", 60) for seed in range(6)]
    # Each case is (input text, expected text). None means the document should be dropped.
    cases = [(None, None), ("12 34", None), ("漢字", None)]
    cases += [
        (
            f"{unique_texts[n]}\n{FOOTER}",
            unique_texts[n] if n < 4 else f"{unique_texts[n]}\n{FOOTER}",
        )
        for n in range(5)
    ]
    cases += [
        (CLEAN_TEXTS[0][0], None),
        (f"{CLEAN_TEXTS[2][0]} and a little more", None),
    ]
    cases += [
        (f"{unique_texts[5]} {QUESTION}", f"{unique_texts[5]} "),
        (f"answer: {QUESTION}", None),
    ]
    documents_df = create_documents_df(
        spark, CLEAN_TEXTS + [(text, None) for text, _ in cases]
    )
    result = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=documents_df.toArrow())
    ).collect()

    expected_texts = [text for text, _ in CLEAN_TEXTS] + [
        expected for _, expected in cases
    ]
    assert {row.doc_id: row.text for row in result} == {
        doc_id: text for doc_id, text in enumerate(expected_texts) if text
    }
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file(WORD_TOKENIZER)))
    for row in result:
        ids = reference_tokenizer.encode(row.text, add_special_tokens=False).ids
        assert (row.n_chars, row.token_ids, row.n_tokens) == (
            len(row.text),
            ids,
            len(ids),
        )
        assert row.decoded_text == reference_tokenizer.decode(ids)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, benchmark_dir, name, stage
):
    edge_case_rows = [
        (None, None, None, None, None),
        (None, generate_text(99, 40), None, None, 7),
        (50, LONG_TEXTS[0], "en", "web", None),
    ]
    documents_df = create_documents_df(spark, CLEAN_TEXTS).union(
        create_df(spark, edge_case_rows + edge_case_rows, DOCUMENT_SCHEMA)
    )
    documents_df = with_conflicting_columns(
        documents_df, "row", "score", "kept", "clean_text", "a.b"
    )
    result_df = stage(spark, documents_df, benchmark_dir)
    n_input_columns = len(documents_df.columns)
    assert result_df.dtypes[:n_input_columns] == documents_df.dtypes
    assert len(result_df.columns) == n_input_columns or name == "bpe_encoding"
    expected = [
        tuple(row)
        for row in documents_df.collect()
        if row.text or name != "language_id"
    ]
    assert sorted(
        (row[:n_input_columns] for row in result_df.collect()), key=repr
    ) == sorted(expected, key=repr)
    assert (
        stage(spark, create_df(spark, [], DOCUMENT_SCHEMA), benchmark_dir).collect()
        == []
    )


@pytest.mark.parametrize(
    "chosen",
    [
        {},
        {"parquet.hadoop.vectored.io.enabled": "true"},
        {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"},
    ],
)
def test_configure_small_buffers_respects_user_overrides(spark, chosen):
    session = spark.newSession()
    for key, value in chosen.items():
        session.conf.set(key, value)
    configure_small_buffers(session)
    assert {
        key: session.conf.get(key) for key in SMALL_BUFFER_CONF
    } == SMALL_BUFFER_CONF | chosen
