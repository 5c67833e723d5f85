"""Column expressions for splitting and quoting text fields and parsing numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str

# A decimal number with optional sign, point and exponent. Spark's own cast also accepts nan, inf and padding.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# Unsigned integers that always fit in 32 and 64 bits, respectively.
COORDINATE_PATTERN = "[0-9]{1,9}"
COUNT_PATTERN = "[0-9]{1,18}"


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that Spark cannot inline an expensive expression into downstream filters."""
    return F.explode(F.array(value))


def parse_strict(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast ``text`` to ``data_type`` if it fully matches ``pattern``; otherwise return null."""
    text = as_column(text)
    return F.when(text.rlike(rf"^{pattern}\z"), text.try_cast(data_type))


def split_on_whitespace(line: ColumnOrName) -> Column:
    """Split a line on spaces and tabs, ignoring padding and repeated delimiters."""
    return F.array_remove(F.split(F.translate(line, "\t", " "), " "), "")


def quote_field(field: ColumnOrName) -> Column:
    """Double-quote a field for a whitespace-delimited file if it is empty or contains a space, tab or double quote."""
    field = as_column(field).cast("string")
    quoted = F.concat(F.lit('"'), F.regexp_replace(field, '"', '""'), F.lit('"'))
    return F.when(field.rlike(r'^[^ \t"]++\z'), field).otherwise(quoted)


def split_quoted_fields(line: ColumnOrName) -> Column:
    """Split a whitespace-delimited line into fields, unquoting any quoted by :func:`quote_field`."""
    line = as_column(line)
    tokens = F.regexp_extract_all(line, F.lit(r'(?:"[^"]*")+|[^ \t]+'), 0)
    unquoted = F.transform(
        tokens, lambda token: F.regexp_replace(token, r'^"|"\z|"(")', "$1")
    )
    return F.when(line.contains('"'), unquoted).otherwise(split_on_whitespace(line))
