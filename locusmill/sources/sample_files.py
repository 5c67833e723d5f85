"""Read and write sample sheets, and phenotype and covariate files keyed by FID and IID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusmill.functions.text import split_on_whitespace, evaluate_once
from locusmill.operators.cohort import SheetLayout, repair_sample_sheet
from locusmill.sources.text_files import (
    Paths,
    read_numbered_lines,
    write_lines_with_header,
)

SAMPLE_SHEET_HEADER = ("#FID", "IID", "SEX")


def read_sample_sheet(
    spark: SparkSession, path: Paths, layout: SheetLayout = "headerless"
) -> DataFrame:
    """Read and repair a sample sheet. ``sample_idx`` is 0-based and in file order, matching the genotypes."""
    n_header_lines = int(layout == "headered")
    lines = read_numbered_lines(spark, path).where(F.col("line_no") > n_header_lines)
    return repair_sample_sheet(
        lines.selectExpr(
            f"line_no - {n_header_lines + 1} AS sample_idx", "line AS psam_line"
        ),
        layout,
    )


def write_sample_sheet(sheet: DataFrame, path: str) -> None:
    write_lines_with_header(
        sheet, path, SAMPLE_SHEET_HEADER, ["fid", "iid", "sex"], order=["sample_idx"]
    )


def read_sample_attributes(spark: SparkSession, path: str) -> DataFrame:
    """Read phenotypes or covariates from a whitespace-delimited file with a header.

    Return ``fid``, ``iid`` and the remaining columns as strings, with NA as null. Models parse the numeric values.
    """
    df = spark.read.text(path).select(
        evaluate_once(split_on_whitespace("value")).alias("fields")
    )
    df = df.where(F.size("fields") > 0)
    header = next((row.fields for row in df.take(1)), [])
    if [name.lstrip("#").upper() for name in header[:2]] != ["FID", "IID"]:
        raise ValueError(f"the header of {path} must start with FID and IID")
    value_exprs = (f"nullif(get(fields, {idx}), 'NA')" for idx in range(2, len(header)))
    samples = df.where(F.col("fields") != F.lit(header)).selectExpr(
        "fields[0]", "get(fields, 1)", *value_exprs
    )
    return samples.toDF("fid", "iid", *header[2:])


def write_principal_components(
    scores: DataFrame, sheet: DataFrame, n_components: int, path: str
) -> None:
    """Write principal components as a covariate file, in sample order."""
    components = list(range(1, n_components + 1))
    pc_cols = [f"PC{component}" for component in components]
    pivoted_df = (
        scores.groupBy("sample_idx")
        .pivot("component", components)
        .sum("score")
        .toDF("sample_idx", *pc_cols)
    )
    joined_df = sheet.join(pivoted_df, "sample_idx")
    write_lines_with_header(
        joined_df,
        path,
        ["FID", "IID", *pc_cols],
        ["fid", "iid", *pc_cols],
        order=["sample_idx"],
    )
