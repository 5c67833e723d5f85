"""Queries that apply each corpus operator to a full table. Texts and tokens are returned as digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusmill.llm.bpe import encode_texts
from locusmill.llm.columns import text_or_empty
from locusmill.llm.corpus import (
    PIECE_TOKENIZER,
    held_out,
    train_corpus_language_model,
    read_table,
    load_word_tokenizer,
)
from locusmill.llm.decontamination import decontaminate
from locusmill.llm.language import identify_languages
from locusmill.llm.line_dedup import drop_repeated_lines
from locusmill.llm.near_duplicates import group_near_duplicates
from locusmill.llm.quality_classifier import score_quality, train_quality_model
from locusmill.llm.quality_rules import apply_quality_rules
from locusmill.llm.token_counts import count_tokens
from locusmill.llm.url_filter import RULE_SCHEMA, apply_url_rules
from locusmill.llm.vocabularies import tokenizer_file
from locusmill.llm.warc_reader import read_warc
from locusmill.llm.warc_writer import write_warc
from locusmill.runtime.files import temporary_folder
from locusmill.runtime.scratch import get_shared_folder
from locusmill.runtime.sizing import create_literal_df

# The crawl policy, as (host, path, verdict) tuples.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on labelled documents outside the held-out set."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(documents, train_corpus_language_model(documents))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap a benchmark item, and report the matching items."""
    overlap = decontaminate(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL. Unmatched pages are allowed."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"),
        create_literal_df(spark, URL_RULES, RULE_SCHEMA),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document into BPE tokens and decode them again."""
    output_columns = ("n_tokens", "packed_ids", "decoded_text")
    encoded = encode_texts(
        read_table(spark, data_dir, "documents"), load_word_tokenizer(), output_columns
    )
    digests = F.sha2("packed_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded_text", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on labels outside the held-out set."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        documents, read_table(spark, data_dir, "labels").where(~held_out())
    )
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 4,096-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file(PIECE_TOKENIZER)
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive, or contain little besides their source's boilerplate."""
    verdicts = apply_quality_rules(read_table(spark, data_dir, "documents"))
    signals = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.select(
        "doc_id", *signals, "base_failed", "kept", "n_boilerplate_lines"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping them only in the one with the highest id."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    digest = F.sha2(text_or_empty("clean_text"), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, then read them back and return the record metadata."""
    warc_dir = out_dir or temporary_folder(spark, get_shared_folder(spark)).location
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
