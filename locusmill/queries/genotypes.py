"""Queries that catalogue, decode, count and filter sequence and array genotypes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from locusmill.operators.ancestry import DEFAULT_COMPONENTS, principal_components
from locusmill.operators.array_matrix import ArrayMatrix
from locusmill.operators.association import case_control_counts
from locusmill.operators.cohort import repair_sample_sheet
from locusmill.operators.linkage import prune_markers
from locusmill.operators.marker_qc import CODE_COUNTS, screen_markers
from locusmill.operators.markers import MarkerPanel
from locusmill.operators.variant_qc import (
    RARE_VARIANT_FILTER,
    SINGLE_VARIANT_FILTER,
    compute_allele_statistics,
    assign_chunks,
    filter_to_regions,
)
from locusmill.plans.fileset_gwas import audit_filesets
from locusmill.plans.genotype_store import ingest_array, store_filtered_variants
from locusmill.queries.cohort import DESIGN, assemble_cohort
from locusmill.runtime.parallel import run_concurrently
from locusmill.runtime.reports import warn_if_any, write_report
from locusmill.runtime.scratch import materialize, resolve_output_folder
from locusmill.sources.filesets import Filesets
from locusmill.sources.manifests import FILE_KINDS, build_fileset_catalog, write_catalog
from locusmill.sources.sample_files import write_principal_components
from locusmill.sources.tables import StudyTables
from locusmill.sources.text_files import write_lines


def _load_array_matrix(tables: StudyTables) -> ArrayMatrix:
    return ArrayMatrix.of_all_samples(
        tables["array_genotypes"], tables["cohort_samples"]
    )


def _write_marker_list(markers: DataFrame, path: str) -> None:
    write_lines(markers.orderBy("chrom", "pos", "marker_id"), path, ["marker_id"])


def fileset_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the three storage listings into complete filesets and write them as a manifest."""
    tables = StudyTables(spark, data_dir)
    catalog = materialize(
        build_fileset_catalog(
            *(tables.delivered_text(f"listings/{kind}.tsv") for kind in FILE_KINDS)
        )
    )
    write_catalog(catalog, f"{resolve_output_folder(spark, out_dir)}/filesets.tsv")
    return catalog


def fileset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each genotype fileset is complete and consistent, and reconcile its sample sheet with the cohort."""
    tables = StudyTables(spark, data_dir)
    filesets, cohort = run_concurrently(
        spark,
        lambda: Filesets.from_table(tables["genotype_files"]),
        lambda: assemble_cohort(tables),
    )
    return audit_filesets(filesets, tables["cohort_samples"], cohort)


def chunk_assignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each sequenced variant to the manifest regions that contain it, and report the unassigned count."""
    tables = StudyTables(spark, data_dir)
    manifest = tables.chunk_manifest()
    variants = tables["seq_variants"]
    assigned = assign_chunks(variants, manifest.table(spark))
    n_variants, n_assigned = run_concurrently(
        spark, variants.count, assigned.select("variant_idx").distinct().count
    )
    warn_if_any(
        len(manifest.malformed),
        f"lines of the chunk manifest are malformed: {manifest.malformed}",
    )
    warn_if_any(n_variants - n_assigned, "variants lie outside every region")
    metrics = {
        "malformed_lines": manifest.malformed,
        "variants_outside": n_variants - n_assigned,
    }
    write_report(spark, resolve_output_folder(spark, out_dir), "chunks", **metrics)
    return assigned.select(
        "variant_idx", "chunk_id", "chrom", "pos", "start_pos", "end_pos"
    )


def variant_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sequenced variant's allele counts, frequencies and missing-call rate across all samples."""
    allele_stats = compute_allele_statistics(StudyTables(spark, data_dir).genotypes())
    return allele_stats.select(
        "variant_idx", "n_called", "ac", "aaf", "mac", "maf", "missing_rate"
    )


def variant_qc_gwas(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the genotypes that pass single-variant QC, flagging variants that also pass the strict filter."""
    tables = StudyTables(spark, data_dir)
    genotypes = tables.genotypes()
    manifest, allele_stats = run_concurrently(
        spark, tables.chunk_manifest, lambda: compute_allele_statistics(genotypes)
    )
    passing_variants = filter_to_regions(
        allele_stats.where(SINGLE_VARIANT_FILTER.holds()), manifest.table(spark)
    )
    flagged_variants = passing_variants.withColumn(
        "passes_strict", SINGLE_VARIANT_FILTER.strict().holds()
    )
    stored_variants = store_filtered_variants(
        genotypes, flagged_variants, resolve_output_folder(spark, out_dir)
    ).table
    return stored_variants.select(
        "variant_idx", "chrom", "pos", "mac", "missing_rate", "passes_strict"
    )


def variant_qc_gene(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the rare-variant genotypes for gene tests, flagging variants that also pass quantitative-trait QC."""
    tables = StudyTables(spark, data_dir)
    genotypes = tables.genotypes()
    passing_variants = compute_allele_statistics(
        genotypes.on_chromosomes(tables.chromosomes())
    ).where(RARE_VARIANT_FILTER.holds())
    flagged_variants = passing_variants.withColumn(
        "passes_quantitative", RARE_VARIANT_FILTER.with_call_quality().holds()
    )
    stored_variants = store_filtered_variants(
        genotypes, flagged_variants, resolve_output_folder(spark, out_dir)
    ).table
    return stored_variants.select(
        "variant_idx",
        "chrom",
        "pos",
        "mac",
        "maf",
        "missing_rate",
        "passes_quantitative",
    )


def case_control_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case and control allele frequencies and sample counts per variant and binary trait."""
    tables = StudyTables(spark, data_dir)
    return case_control_counts(
        tables.genotypes(), assemble_cohort(tables), DESIGN.binary
    )


def genotype_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the packed array genotypes, write them as a sparse call table and return call counts per sample."""
    tables = StudyTables(spark, data_dir)
    return ingest_array(
        tables["array_genotypes"],
        tables["cohort_samples"],
        resolve_output_folder(spark, out_dir),
    ).table


def marker_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each chromosome's array markers, ordered by position, into blocks for the whole-genome model."""
    panel = MarkerPanel.of(StudyTables(spark, data_dir)["array_genotypes"])
    return panel.table.select("marker_id", "chrom", "pos", "block_id", "block_offset")


def array_marker_qc(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run allele frequency, missingness and heterozygosity QC on the array markers and write the passing IDs."""
    qc_results = materialize(
        screen_markers(_load_array_matrix(StudyTables(spark, data_dir)))
    )
    _write_marker_list(
        qc_results.where("passes"),
        f"{resolve_output_folder(spark, out_dir)}/passing_markers.txt",
    )
    return qc_results.select("marker_id", *CODE_COUNTS, "maf", "het_ratio", "passes")


def ld_pruning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Prune the array markers that pass QC by linkage disequilibrium (LD) and write the retained IDs."""
    tables = StudyTables(spark, data_dir)
    markers = materialize(
        prune_markers(tables["array_genotypes"], tables["cohort_samples"])
    )
    _write_marker_list(
        markers.where("kept"),
        f"{resolve_output_folder(spark, out_dir)}/kept_markers.txt",
    )
    return markers


def ancestry_components(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute ten genetic principal components from the array genotypes and write them as a covariate file."""
    tables = StudyTables(spark, data_dir)
    pc_scores = principal_components(_load_array_matrix(tables))
    sample_sheet = repair_sample_sheet(tables["cohort_samples"])
    write_principal_components(
        pc_scores,
        sample_sheet,
        DEFAULT_COMPONENTS,
        f"{resolve_output_folder(spark, out_dir)}/components.txt",
    )
    return pc_scores
