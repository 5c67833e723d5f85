"""Line-level deduplication of long lines shared by many documents, such as licences and navigation text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusmill.llm.columns import ascii_lower, strip_whitespace, unique_column_name
from locusmill.llm.lines import (
    line_hash,
    split_lines,
    explode_lines,
    with_marked_lines,
    remove_lines_at,
)
from locusmill.runtime.joins import join_lookup
from locusmill.runtime.scratch import materialize, materialize_with_count


def drop_repeated_lines(
    documents: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate lines across documents, adding ``n_lines``, ``n_dropped`` and the resulting ``clean_text``.

    Lines are compared after trimming whitespace and lowercasing A-Z. A line of at least ``min_length`` code points
    that occurs under at least ``min_documents`` distinct ids is kept only in the document with the highest id.

    The shuffle carries line hashes and positions rather than line text. Two-stage aggregation and salting of
    frequent lines prevent skew.

    A null or empty text counts as one empty line and is left unchanged; texts are never truncated. Rows sharing an
    id count as one document, and all are returned. Rows with a null id are not counted and lose all their repeated
    lines. Empty input produces empty output, and result columns overwrite input columns with the same name.
    """
    trimmed_line = strip_whitespace(F.col("line"))
    long_lines = explode_lines(documents, doc_id, text).where(
        F.length(trimmed_line) >= min_length
    )
    lines = materialize(
        long_lines.select(
            "document", "position", line_hash(ascii_lower(trimmed_line)).alias("hash")
        )
    )

    docs_by_hash = lines.select("hash", "document.id").distinct().groupBy("hash")
    line_stats = docs_by_hash.agg(
        F.count("id").alias("n_documents"), F.max("id").alias("keeper")
    )
    repeated, n_repeated = materialize_with_count(
        line_stats.where(F.col("n_documents") >= min_documents)
    )
    occurrences = join_lookup(lines, repeated, "hash", n_repeated, spread="document")
    lines_to_drop = occurrences.where(
        ~F.col("document.id").eqNullSafe(F.col("keeper"))
    ).select("document", "position")

    dropped_col = unique_column_name(documents, "dropped")
    result_cols = {
        "n_lines": F.size(split_lines(text)).cast("long"),
        "n_dropped": F.size(dropped_col).cast("long"),
        "clean_text": remove_lines_at(text, F.col(dropped_col)["position"]),
    }
    return (
        with_marked_lines(documents, lines_to_drop, doc_id, text, dropped_col)
        .withColumns(result_cols)
        .drop(dropped_col)
    )
