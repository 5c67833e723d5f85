"""Streaming queries that process all available input and return the stored result.

When rerun with the same ``out_dir``, each query resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locusmill.operators.results import GENE, MERGED_COLUMNS
from locusmill.plans.merge import ResultStore
from locusmill.queries.annotation import load_intervals_and_chromosomes
from locusmill.runtime.scratch import resolve_output_folder
from locusmill.sources.tables import StudyTables
from locusmill.streaming.genotypes import AlleleCounts, RegulatoryAnnotations
from locusmill.streaming.results import RunProgress, start_results_stream


def stream_allele_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update allele counts incrementally from genotype calls, and flag variants frequent enough to test."""
    tables = StudyTables(spark, data_dir)
    counts = AlleleCounts(
        spark,
        resolve_output_folder(spark, out_dir),
        tables["seq_variants"],
        tables["cohort_samples"],
    )
    counts.follow(tables.stream("genotype_calls")).awaitTermination()
    return counts.current()


def stream_regulatory_annotation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Annotate incoming variant records with enhancers, and return each gene's regulatory sets."""
    tables = StudyTables(spark, data_dir)
    store = RegulatoryAnnotations(spark, resolve_output_folder(spark, out_dir))
    store.follow(
        tables.stream("seq_variants"), *load_intervals_and_chromosomes(tables)
    ).awaitTermination()
    return store.sets()


def stream_result_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming gene result files. A newer delivery replaces all stored lines for its file."""
    out_dir = resolve_output_folder(spark, out_dir)
    start_results_stream(
        StudyTables(spark, data_dir).stream("run_files"), [GENE], out_dir
    ).awaitTermination()
    return (
        ResultStore(spark, out_dir)
        .lines()
        .select("file_path", "line_no", *MERGED_COLUMNS[GENE])
    )


def stream_run_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the delivered result files, lines and significant results per six-hour tumbling window."""
    progress = RunProgress(spark, resolve_output_folder(spark, out_dir))
    progress.follow(StudyTables(spark, data_dir).stream("run_files")).awaitTermination()
    return progress.current()
