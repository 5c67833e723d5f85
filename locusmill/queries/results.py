"""Queries that merge, audit and analyse delivered summary statistics files."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusmill.operators import findings, results
from locusmill.operators.loci import clump_hits
from locusmill.plans.merge import ResultStore, merge_results
from locusmill.queries.annotation import get_capped_intervals
from locusmill.runtime.scratch import materialize, resolve_output_folder
from locusmill.sources.tables import StudyTables
from locusmill.sources.text_files import write_table

SECOND_LOAD_START = datetime(2025, 3, 9, tzinfo=UTC)


def _merge(
    spark: SparkSession, data_dir: str, kind: str, out_dir: str | None
) -> DataFrame:
    slices = results.get_latest_slices(
        StudyTables(spark, data_dir)["run_files"], [kind]
    )
    return merge_results(slices, kind, resolve_output_folder(spark, out_dir)).table


def _load_variant_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.get_latest_results(
        StudyTables(spark, data_dir)["run_files"], results.VARIANT_KINDS
    )


def merge_quantitative_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest per-chunk result files for quantitative traits into one Parquet table."""
    return _merge(spark, data_dir, results.QUANTITATIVE, out_dir)


def merge_binary_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest per-chunk result files for case/control traits into one Parquet table."""
    return _merge(spark, data_dir, results.BINARY, out_dir)


def merge_gene_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest per-chromosome gene test files, whose schemas differ, into one Parquet table."""
    return _merge(spark, data_dir, results.GENE, out_dir)


def result_store_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_load_from: datetime = SECOND_LOAD_START,
) -> DataFrame:
    """Load the initial variant results into a store, upsert later deliveries and return each file's results."""
    deliveries = results.get_result_deliveries(
        StudyTables(spark, data_dir)["run_files"], results.VARIANT_KINDS
    )
    store = ResultStore(spark, resolve_output_folder(spark, out_dir))
    is_initial_load = F.col("landed_at") < F.lit(second_load_from)
    store.merge(deliveries.where(is_initial_load))
    store.merge(deliveries.where(~is_initial_load))
    return store.last_line_per_id(
        "kind", "phenotype", "landed_at", "n", "beta", "se", "log10p"
    )


def result_file_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return line counts per result file, and quarantine rejected lines with their location and reason."""
    run_files = StudyTables(spark, data_dir)["run_files"]
    rejected = results.rejected_lines(
        results.parse_slices(results.get_latest_slices(run_files))
    )
    write_table(rejected, f"{resolve_output_folder(spark, out_dir)}/rejected_lines")
    return results.audit_files(run_files)


def missing_result_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chunks and traits that must be rerun because their file is missing, empty or truncated."""
    return results.find_incomplete_chunks(StudyTables(spark, data_dir)["run_files"])


def top_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 100 variants per trait, with the number of other traits in which each is significant."""
    return findings.get_top_associations(_load_variant_results(spark, data_dir))


def genomic_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trait's genomic inflation factor, overall and for rare and common variants."""
    return findings.compute_inflation_factors(_load_variant_results(spark, data_dir))


def approx_qq_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each trait's p-values for a Q-Q plot."""
    return findings.compute_qq_quantiles(_load_variant_results(spark, data_dir))


def lead_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clump each trait's genome-wide significant variants into loci, each identified by its lead variant."""
    return clump_hits(
        findings.get_significant_hits(_load_variant_results(spark, data_dir))
    )


def hit_target_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the genes and cell types whose enhancers overlap a trait's genome-wide significant variants."""
    intervals = materialize(get_capped_intervals(StudyTables(spark, data_dir)))
    return findings.summarise_target_genes(
        findings.get_significant_hits(_load_variant_results(spark, data_dir)), intervals
    )


def gene_discoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each trait's genes by omnibus p-value and correct for the number of genes tested."""
    return findings.rank_genes(
        results.get_latest_results(
            StudyTables(spark, data_dir)["run_files"], [results.GENE]
        )
    )
