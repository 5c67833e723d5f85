"""Rule-based quality filtering: repetition within a document, and boilerplate across a host's documents.

Uses only built-in DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusmill.llm.columns import (
    let,
    strip_whitespace,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from locusmill.llm.lines import (
    line_hash,
    split_lines,
    explode_lines,
    with_marked_lines,
    remove_lines_at,
)
from locusmill.runtime.joins import join_lookup
from locusmill.runtime.scratch import materialize, materialize_with_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    # A document fails if it has too few words, or too high a percentage in repeated ``repeat_window``-word n-grams.
    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8
    # A line is boilerplate if its document frequency within a host exceeds both this count and this percentage.
    max_line_documents: int = 5
    max_line_percent: int = 5
    # A document with lines removed is depleted if its remaining length (in code points) is below either threshold.
    min_remaining_length: int = 80
    min_remaining_percent: int = 20


def apply_quality_rules(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Remove each host's boilerplate lines and flag the documents that pass the quality rules.

    Adds the counts from :func:`text_signals`, ``base_failed`` (too short or too repetitive), ``n_boilerplate_lines``,
    ``clean_text``, ``depleted`` (too little text remains) and ``kept`` (neither failed nor depleted).

    Lines are compared after trimming whitespace, lowercasing A-Z and normalising digits to 0. Blank lines are never
    boilerplate. Document frequency counts distinct texts, so exact duplicates count once and don't turn each other's
    lines into boilerplate. Every input row is still returned.

    Null or empty text has no words and fails. Long text is never truncated. Rows with a null host are grouped as one
    host, and ids may be null. Empty input returns an empty DataFrame. Output columns overwrite input columns with
    the same name.
    """
    signals_df = with_struct_fields(
        documents, text_signals(text_col, rules.repeat_window)
    )
    boilerplate_col = unique_column_name(signals_df, "boilerplate")
    marked_df = with_marked_lines(
        signals_df,
        _boilerplate(documents, rules, id_col, text_col, host_col),
        id_col,
        text_col,
        boilerplate_col,
    )

    n_words = F.col("n_words")
    length = F.col("text_length")
    remaining = length - F.aggregate(
        F.col(boilerplate_col)["length"],
        F.lit(0).cast("long"),
        lambda acc, n: acc + n + 1,
    )
    too_short = (remaining < rules.min_remaining_length) | (
        100 * remaining < rules.min_remaining_percent * length
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    output_columns = {
        "base_failed": (n_words < rules.min_words) | too_repetitive,
        "n_boilerplate_lines": F.size(boilerplate_col).cast("long"),
        "clean_text": remove_lines_at(text_col, F.col(boilerplate_col)["position"]),
        "depleted": (F.size(boilerplate_col) > 0) & too_short,
    }
    return (
        marked_df.withColumns(output_columns)
        .withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))
        .drop(boilerplate_col)
    )


def text_signals(text_col: str, repeat_window: int) -> Column:
    """Return a struct of quality signals. Words are delimited by ASCII whitespace.

    ``text_length`` and ``word_chars`` count the code points in the text and in its ``n_words`` words. ``n_symbols``
    counts markup characters, and ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any ``repeat_window``-word n-gram that occurs more than once.
    """
    text = text_or_empty(text_col)
    non_blank_lines = F.filter(
        split_lines(text_col), lambda line: strip_whitespace(line) != ""
    )

    def build_signals(words: Column) -> Column:
        signals = {
            "text_length": F.length(text),
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(non_blank_lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words, repeat_window),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in signals.items())
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_signals)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by repeated n-grams of ``width`` words.

    A cheap hash check rules out most texts. For the rest, the n-grams are sorted and compared exactly.
    """
    starts = F.sequence(F.lit(1), F.size(words) - width + 1)
    hashes = F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, width)))

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(" ", F.slice(words, start, width))
        return F.struct(ngram.alias("window"), start.alias("start"))

    def find_repeat_starts(ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(ngrams, i - 1)["window"], F.get(ngrams, i + 1)["window"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        increments = F.transform(
            repeat_starts,
            lambda start, i: F.least(start - F.get(repeat_starts, i - 1), F.lit(width)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, n: acc + n)

    exact_count = let(
        let(F.sort_array(F.transform(starts, build_ngram)), find_repeat_starts),
        count_covered_words,
    )
    return (
        F.when(F.size(words) <= width, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(exact_count)
    )


def _boilerplate(
    documents: DataFrame, rules: QualityRules, id_col: str, text_col: str, host_col: str
) -> DataFrame:
    """Return the ``document``, ``position`` and ``length`` of each boilerplate line. Shuffles hashes, not text."""
    line_key = F.translate(
        strip_whitespace(F.col("line")),
        string.ascii_uppercase + "123456789",
        string.ascii_lowercase + "0" * 9,
    )
    exploded = explode_lines(
        documents, id_col, text_col, F.xxhash64(host_col).alias("host")
    )
    hashed = exploded.withColumns(
        {"hash": line_hash(line_key), "length": F.length("line")}
    )
    lines = materialize(
        hashed.where(strip_whitespace(F.col("line")) != "").drop("line")
    )

    n_texts = F.count_distinct("document.fingerprint")
    line_counts = lines.groupBy("host", "hash").agg(n_texts.alias("n_holders"))
    host_counts, n_hosts = materialize_with_count(
        lines.groupBy("host")
        .agg(n_texts.alias("n_hosted"))
        .where(F.col("n_hosted") > rules.max_line_documents)
    )
    frequent_lines = line_counts.where(F.col("n_holders") > rules.max_line_documents)
    candidates = join_lookup(
        frequent_lines, host_counts, "host", n_hosts, spread="hash"
    )
    boilerplate = candidates.where(
        100 * F.col("n_holders") > rules.max_line_percent * F.col("n_hosted")
    )
    boilerplate, n_boilerplate = materialize_with_count(
        boilerplate.select("host", "hash")
    )
    return join_lookup(
        lines, boilerplate, ["host", "hash"], n_boilerplate, spread="document"
    ).drop("host", "hash")
