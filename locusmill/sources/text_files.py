"""Read and write line-oriented text files, plain or gzip-compressed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locusmill.functions.text import ColumnOrName, as_column
from locusmill.runtime.files import published, published_as_one
from locusmill.runtime.scratch import materialize, materialize_with_count
from locusmill.runtime.sizing import broadcast_if_small, create_literal_df

type Paths = str | list[str]

# CSV options for tab-separated text with quoting disabled.
_PLAIN_TSV_OPTIONS = {"sep": "\t", "quote": ""}


def read_whole_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a small config file, such as a manifest, as a single row with a ``content`` column."""
    return spark.read.text(path, wholetext=True).toDF("content")


def read_numbered_lines(
    spark: SparkSession, paths: Paths, predicate: Column | None = None, **options: str
) -> DataFrame:
    """Read the lines matching ``predicate`` as ``file_path``, ``line_no`` (1-based per file) and ``line``.

    Spark reads each split in order, so a line number is the position within the split plus the line counts of
    preceding splits, after filtering. Lines are neither sorted nor shuffled. They are materialized first,
    because a second scan could split the files differently if the cluster has been resized.
    """
    text_df = spark.read.options(**options).text(paths)
    lines = text_df.selectExpr(
        "value AS line",
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split_start",
    )
    filtered_df = lines if predicate is None else lines.where(predicate)
    indexed_df = materialize(
        filtered_df.withColumn("place", F.monotonically_increasing_id())
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("uri").orderBy("split_start")
    )
    splits = (
        indexed_df.groupBy("uri", "split_start")
        .agg(F.count("*").alias("n_lines"), F.max("place").alias("last_place"))
        .withColumns(
            {
                "shift": cumulative_lines - F.col("last_place"),
                "file_path": url_decode_path("uri"),
            }
        )
    )
    joined_df = indexed_df.join(prepare_file_metadata(splits), ["uri", "split_start"])
    return joined_df.selectExpr("file_path", "place + shift AS line_no", "line")


def prepare_file_metadata(metadata_df: DataFrame) -> DataFrame:
    """Materialize per-file or per-split metadata and broadcast it if small, so joins avoid shuffling the lines."""
    materialized_df, n_rows = materialize_with_count(metadata_df)
    return broadcast_if_small(materialized_df, 1024 * n_rows)


def url_decode_path(path: ColumnOrName) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_tsv(
    spark: SparkSession, paths: Paths, schema: str, skip_comments: bool = False
) -> DataFrame:
    """Read a headerless TSV. Fields that are missing or cannot be cast to their type become null."""
    return spark.read.csv(
        paths,
        schema=schema,
        comment="#" if skip_comments else None,
        **_PLAIN_TSV_OPTIONS,
    )


def read_named_columns(
    spark: SparkSession, path: str, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Read selected TSV columns as strings. ``column_mapping`` maps header names to output names."""
    df = spark.read.csv(path, header=True, **_PLAIN_TSV_OPTIONS)
    if missing_cols := [name for name in column_mapping if name not in df.columns]:
        raise ValueError(f"{path} lacks the columns {missing_cols}")
    return df.select(
        *(df[f"`{header}`"].alias(name) for header, name in column_mapping.items())
    )


def write_lines(
    df: DataFrame, path: str, fields: Sequence[ColumnOrName], separator: str = "\t"
) -> None:
    """Write ``fields`` to a single text file, preserving row order. Use gzip if ``path`` ends in ``.gz``.

    Tasks sort, format and compress the part files in parallel, and the resulting bytes are then concatenated.
    """
    line = F.concat_ws(
        separator, *(as_column(field).cast("string") for field in fields)
    )
    with published_as_one(df.sparkSession, path) as parts_dir:
        df.select(line).write.text(
            parts_dir.location, compression="gzip" if path.endswith(".gz") else "none"
        )


def write_lines_with_header(
    df: DataFrame,
    path: str,
    header: Sequence[str],
    fields: Sequence[ColumnOrName],
    order: Sequence[str],
) -> None:
    """Write a space-delimited file with a header line, sorted by ``order``, with NA for null."""
    line = F.concat_ws(
        " ",
        *(F.coalesce(as_column(field).cast("string"), F.lit("NA")) for field in fields),
    )
    header_df = create_literal_df(
        df.sparkSession, [(0, " ".join(header))], "part int, line string"
    )
    lines = df.select(F.lit(1).alias("part"), line.alias("line"), *order).unionByName(
        header_df, allowMissingColumns=True
    )
    write_lines(lines.orderBy("part", *order), path, ["line"])


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet atomically and return a DataFrame that reads the written table."""
    with published(df.sparkSession, path) as staging_dir:
        df.write.parquet(staging_dir.location)
    return df.sparkSession.read.schema(df.schema).parquet(path)
