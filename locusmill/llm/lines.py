"""Helpers for splitting texts into numbered lines and rebuilding them with selected lines removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusmill.llm.columns import let, text_or_empty, unique_column_name
from locusmill.runtime.joins import NARROW_ROW_BYTES, join_lookup
from locusmill.runtime.scratch import materialize_with_metrics

# Estimated bytes that each marked line adds to its document's row in a broadcast.
MARK_BYTES = 32


def split_lines(text: str) -> Column:
    """Split the text on line feeds. A null or empty text yields one empty line."""
    return F.split(text_or_empty(text), "\n")


def explode_lines(
    documents: DataFrame, doc_id: str, text: str, *extra_cols: Column
) -> DataFrame:
    """Return one row per ``line``, with its 0-based ``position`` and ``document`` struct (``id``, ``fingerprint``)."""
    doc_lines = documents.select(
        _document_key(doc_id, text).alias("document"),
        *extra_cols,
        split_lines(text).alias("lines"),
    )
    # Exploding a one-element array makes Spark hash each text once instead of once per line.
    evaluated = doc_lines.select(F.inline(F.array(F.struct(*doc_lines.columns))))
    return evaluated.select(
        *doc_lines.columns[:-1], F.posexplode("lines").alias("position", "line")
    )


def line_hash(key: Column) -> Column:
    """Return a 128-bit hash, wide enough to make collisions negligible even across trillions of lines."""
    return F.unhex(F.md5(key))


def with_marked_lines(
    documents: DataFrame,
    marked_lines: DataFrame,
    doc_id: str,
    text: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, an array of each document's ``marked_lines`` as structs of all columns but ``document``."""
    join_key = unique_column_name(documents, "document")
    line_struct = F.struct(
        *(column for column in marked_lines.columns if column != "document")
    )
    marks_by_doc = marked_lines.groupBy(F.col("document").alias(join_key)).agg(
        F.collect_set(line_struct).alias(output_col)
    )
    marks_by_doc, (n_rows, avg_marks) = materialize_with_metrics(
        marks_by_doc, "count(1)", f"avg(size({output_col}))"
    )
    keyed = documents.withColumn(join_key, _document_key(doc_id, text))
    row_bytes = NARROW_ROW_BYTES + MARK_BYTES * (avg_marks or 0)
    joined = join_lookup(
        keyed, marks_by_doc, join_key, n_rows, how="left", row_bytes=row_bytes
    )
    return joined.withColumn(output_col, F.coalesce(output_col, F.array())).drop(
        join_key
    )


def remove_lines_at(text: str, positions: Column) -> Column:
    """Remove the lines at ``positions``. If ``positions`` is empty, the text is returned unchanged, even if null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
        return F.array_join(
            F.transform(remaining, lambda position: lines[position]), "\n"
        )

    return F.when(F.size(positions) == 0, F.col(text)).otherwise(
        let(split_lines(text), join_remaining_lines)
    )


def _document_key(doc_id: str, text: str) -> Column:
    """Build a join key from the id and a text hash, to distinguish different texts with null or duplicate ids."""
    return F.struct(
        F.col(doc_id).alias("id"), F.xxhash64(text_or_empty(text)).alias("fingerprint")
    )
