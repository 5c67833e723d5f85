"""Five-stage pipeline from raw documents to training tokens. Each stage consumes the previous stage's full output.

A stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but the last
preserve the input columns and update ``n_chars`` when they modify a text. Nulls, duplicate rows and long texts are
handled as documented by each stage's operator, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusmill.llm.bpe import encode_texts
from locusmill.llm.corpus import (
    train_corpus_language_model,
    configure_small_buffers,
    read_table,
    load_word_tokenizer,
)
from locusmill.llm.decontamination import decontaminate
from locusmill.llm.language import UNDETERMINED, identify_languages
from locusmill.llm.line_dedup import drop_repeated_lines
from locusmill.llm.near_duplicates import drop_near_duplicates
from locusmill.runtime.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labels in ``docs`` and keep the documents it classifies confidently.

    Texts that are null or contain no letters are dropped. If there are no training labels, all rows are dropped.
    """
    configure_small_buffers(spark)
    predictions = identify_languages(
        _nest_input_columns(docs), train_corpus_language_model(docs)
    )
    return predictions.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    ).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate frequent lines, keeping each in one document. Rows are retained even if their text becomes empty."""
    configure_small_buffers(spark)
    return _with_clean_text(drop_repeated_lines(_nest_input_columns(docs)), docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and all rows with no words or no id."""
    configure_small_buffers(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the ``benchmark`` table, and drop documents that are more than half contaminated."""
    scanned = decontaminate(
        _nest_input_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _with_clean_text(scanned.where("kept"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``decoded_text`` and ``n_tokens`` to each document. A null text has no tokens."""
    configure_small_buffers(spark)
    return encode_texts(
        docs, load_word_tokenizer(), ("n_tokens", "token_ids", "decoded_text")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct so that operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _with_clean_text(cleaned: DataFrame, docs: DataFrame) -> DataFrame:
    updated_row = F.col("row").withField("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = F.col("clean_text").eqNullSafe(F.col("text"))
    return cleaned.select(
        F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")
