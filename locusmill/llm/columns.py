"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def strip_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, where Spark would otherwise re-evaluate it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unit_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic value in [0, 1), so that a retried task samples the same rows."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Evaluate ``value`` once per row, and add the columns that ``derive`` builds from it."""
    temp_col = unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(derive(F.col(temp_col)))
        .drop(temp_col)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    field_names = df.select(struct).schema[0].dataType.names
    return with_derived_columns(
        df, struct, lambda fields: {name: fields[name] for name in field_names}
    )
