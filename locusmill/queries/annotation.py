"""Queries that build and summarise the annotations, gene sets and masks used in gene-based studies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusmill.operators import links, masks, scores
from locusmill.operators.gene_maps import GeneMap, start_sites, extract_transcript_genes
from locusmill.operators.masks import INTERVAL_DIALECT, SCORE_DIALECT
from locusmill.operators.variant_qc import on_chromosomes
from locusmill.plans.bundle_check import check_bundle
from locusmill.plans.regulatory_masks import build_interval_masks, build_intervals
from locusmill.plans.score_masks import build_score_masks
from locusmill.runtime.files import StoredPath
from locusmill.runtime.parallel import run_concurrently
from locusmill.runtime.reports import warn_if_any, write_report
from locusmill.runtime.scratch import (
    materialize,
    materialize_with_count,
    resolve_output_folder,
)
from locusmill.sources.annotation_files import write_intervals, write_transcript_map
from locusmill.sources.mask_files import (
    BundleFiles,
    mask_table,
    write_bundle,
    write_gene_sets,
    write_masks,
)
from locusmill.sources.tables import StudyTables

SCORE_MASKS = scores.build_threshold_masks(
    scores.DEFAULT_THRESHOLDS, with_loss_of_function=True
)


def protein_map(tables: StudyTables) -> GeneMap:
    return GeneMap.by_protein(tables["protein_genes"])


def transcript_map(tables: StudyTables) -> GeneMap:
    return GeneMap.by_transcript(extract_transcript_genes(tables["gene_models"]))


def build_score_annotations(tables: StudyTables) -> DataFrame:
    """Build coding annotations using the default thresholds, the protein map and the loss-of-function list."""
    annotated = scores.annotate_scores(
        tables["missense_scores"],
        protein_map(tables),
        loss_of_function=tables["plof_variants"],
    )
    return annotated.drop("max_score")


def get_capped_intervals(tables: StudyTables) -> DataFrame:
    """Return high-confidence enhancer links, excluding genes with any link beyond the default distance cap."""
    return links.cap_distance(
        links.passing_links(tables["enhancer_links"]),
        start_sites(tables["gene_models"]),
    )


def load_intervals_and_chromosomes(tables: StudyTables) -> tuple[DataFrame, list[str]]:
    return tuple(
        run_concurrently(
            tables.spark,
            lambda: materialize(get_capped_intervals(tables)),
            tables.chromosomes,
        )
    )


def build_interval_annotations(tables: StudyTables) -> DataFrame:
    """Build regulatory annotations for the sequenced variants on the listed chromosomes."""
    intervals, chromosomes = load_intervals_and_chromosomes(tables)
    overlaps = links.interval_hits(
        on_chromosomes(tables["seq_variants"], chromosomes), intervals
    )
    return overlaps.select("variant_id", "gene", "category")


def score_bundle_files(tables: StudyTables, out_dir: str) -> BundleFiles:
    """Return the coding bundle's paths in ``<out_dir>/bundle``, writing the bundle if that folder does not exist."""
    bundle_dir = f"{out_dir}/bundle"
    if not StoredPath(tables.spark, bundle_dir).exists():
        write_bundle(
            materialize(build_score_annotations(tables)),
            SCORE_MASKS,
            bundle_dir,
            SCORE_DIALECT,
        )
    return BundleFiles.inside(bundle_dir)


def _union_families(score_df: DataFrame, interval_df: DataFrame) -> DataFrame:
    score_df, interval_df = (
        df.select(F.lit(dialect.family).alias("family"), "*")
        for df, dialect in ((score_df, SCORE_DIALECT), (interval_df, INTERVAL_DIALECT))
    )
    return score_df.unionByName(interval_df)


def transcript_gene_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the distinct (transcript, gene) pairs from the gene models and write them as a TSV."""
    transcripts = materialize(
        extract_transcript_genes(StudyTables(spark, data_dir)["gene_models"])
    )
    write_transcript_map(
        transcripts, f"{resolve_output_folder(spark, out_dir)}/transcript_genes.tsv"
    )
    return transcripts


def score_mask_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a mask bundle from the missense scores, the protein map and the loss-of-function list."""
    tables = StudyTables(spark, data_dir)
    result = build_score_masks(
        tables["missense_scores"],
        resolve_output_folder(spark, out_dir),
        protein_map(tables),
        tables["plof_variants"],
    )
    return result.table.drop("max_score")


def score_masks_by_transcript(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a mask bundle from the missense scores only, mapping them to genes by transcript ID."""
    tables = StudyTables(spark, data_dir)
    return build_score_masks(
        tables["missense_scores"],
        resolve_output_folder(spark, out_dir),
        transcript_map(tables),
    ).table


def score_masks_by_accession(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    thresholds: tuple[float, ...] = (0.34, 0.564, 0.7),
) -> DataFrame:
    """Build a mask bundle at the given thresholds, using protein accessions as gene identifiers."""
    missense_scores = StudyTables(spark, data_dir)["missense_scores"]
    return build_score_masks(
        missense_scores, resolve_output_folder(spark, out_dir), thresholds=thresholds
    ).table


def score_gene_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each autosomal gene's annotated coding variants and write them as a set file."""
    out_dir = resolve_output_folder(spark, out_dir)
    annotations = materialize(build_score_annotations(StudyTables(spark, data_dir)))
    gene_sets, n_skipped = run_concurrently(
        spark,
        lambda: materialize(masks.build_gene_sets(annotations, SCORE_DIALECT)),
        masks.find_non_autosomal_sets(annotations).count,
    )
    write_gene_sets(gene_sets, BundleFiles.inside(out_dir).sets, SCORE_DIALECT)
    warn_if_any(n_skipped, "gene sets lie outside the autosomes and were skipped")
    write_report(spark, out_dir, "gene_sets", skipped_sets=n_skipped)
    return gene_sets


def unmapped_score_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored accessions and transcripts that map to no gene, and warn with their counts."""
    tables = StudyTables(spark, data_dir)

    def find_unmapped_keys(gene_map: GeneMap) -> DataFrame:
        unmapped_keys, n_unmapped = materialize_with_count(
            gene_map.unmapped(tables["missense_scores"])
        )
        warn_if_any(n_unmapped, f"{gene_map.route} keys have no gene")
        return unmapped_keys

    unmapped_proteins, unmapped_transcripts = run_concurrently(
        spark,
        lambda: find_unmapped_keys(protein_map(tables)),
        lambda: find_unmapped_keys(transcript_map(tables)),
    )
    return unmapped_proteins.unionByName(unmapped_transcripts)


def score_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how much of the score file the protein, transcript and accession gene maps cover."""
    tables = StudyTables(spark, data_dir)
    gene_maps = [protein_map(tables), transcript_map(tables), GeneMap.by_accession()]
    return scores.summarise_gene_maps(tables["missense_scores"], gene_maps)


def approx_gene_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate variant counts and score quantiles per gene to help choose thresholds."""
    tables = StudyTables(spark, data_dir)
    return scores.profile_scores(tables["missense_scores"], protein_map(tables))


def regulatory_interval_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the high-confidence links from all cell types to one interval file, applying the TSS distance cap."""
    tables = StudyTables(spark, data_dir)
    tss_df = start_sites(tables["gene_models"])
    return build_intervals(
        tables["enhancer_links"], resolve_output_folder(spark, out_dir), tss_df
    ).table


def tss_cap_per_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the TSS distance cap per link; ``rescued`` flags links that the per-gene cap would drop."""
    tables = StudyTables(spark, data_dir)
    passing_links = links.passing_links(tables["enhancer_links"])
    link_distances = links.measure_distances(
        passing_links, start_sites(tables["gene_models"])
    )
    return (
        link_distances.where("NOT link_too_far")
        .drop("link_too_far")
        .withColumnRenamed("gene_too_far", "rescued")
    )


def link_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links and genes that pass each filter, per cell type and overall."""
    tables = StudyTables(spark, data_dir)
    return links.summarise_links(
        links.screen_links(tables["enhancer_links"]), get_capped_intervals(tables)
    )


def interval_width_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, minimum and maximum width of the final intervals."""
    return links.summarise_widths(get_capped_intervals(StudyTables(spark, data_dir)))


def regulatory_mask_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the interval file if it is missing, annotate the sequenced variants from it and write a mask bundle."""
    tables = StudyTables(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    interval_file = f"{out_dir}/intervals.bed"

    def ensure_interval_file() -> None:
        if not StoredPath(spark, interval_file).exists():
            write_intervals(materialize(get_capped_intervals(tables)), interval_file)

    chromosomes, _ = run_concurrently(spark, tables.chromosomes, ensure_interval_file)
    return build_interval_masks(
        tables["seq_variants"], chromosomes, interval_file, out_dir
    ).table


def regulatory_gene_sets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the sequenced variants in each gene's enhancers and write them as a set file."""
    gene_sets = materialize(
        masks.build_gene_sets(
            build_interval_annotations(StudyTables(spark, data_dir)), INTERVAL_DIALECT
        )
    )
    write_gene_sets(
        gene_sets,
        BundleFiles.inside(resolve_output_folder(spark, out_dir)).sets,
        INTERVAL_DIALECT,
    )
    return gene_sets


def regulatory_bed_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which regulatory annotations depend on whether interval bounds are read as BED coordinates."""
    tables = StudyTables(spark, data_dir)
    intervals, chromosomes = load_intervals_and_chromosomes(tables)
    return links.compare_coordinates(
        on_chromosomes(tables["seq_variants"], chromosomes), intervals
    )


def mask_definitions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the coding and regulatory mask definitions and write a mask file for each family."""
    out_dir = resolve_output_folder(spark, out_dir)
    interval_masks, _ = run_concurrently(
        spark,
        lambda: masks.build_category_masks(
            build_interval_annotations(StudyTables(spark, data_dir))
        ),
        lambda: write_masks(
            spark, SCORE_MASKS, f"{out_dir}/score_masks.tsv", SCORE_DIALECT
        ),
    )
    write_masks(
        spark, interval_masks, f"{out_dir}/interval_masks.tsv", INTERVAL_DIALECT
    )
    return _union_families(
        mask_table(spark, SCORE_MASKS), mask_table(spark, interval_masks)
    )


def annotation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count annotations, variants and genes per category and overall, for both annotation families."""
    tables = StudyTables(spark, data_dir)
    annotation_dfs = build_score_annotations(tables), build_interval_annotations(tables)
    return _union_families(*map(masks.summarise_annotations, annotation_dfs))


def mask_bundle_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write both bundles, read them back and count the listed and sequenced variant IDs in each mask."""
    tables, out_dir = StudyTables(spark, data_dir), resolve_output_folder(
        spark, out_dir
    )

    def check_score_bundle() -> DataFrame:
        files = score_bundle_files(tables, f"{out_dir}/score")
        return check_bundle(files, tables["seq_variants"], f"{out_dir}/score").table

    def check_interval_bundle() -> DataFrame:
        annotations = materialize(build_interval_annotations(tables))
        interval_masks = masks.build_category_masks(annotations)
        files = write_bundle(
            annotations, interval_masks, f"{out_dir}/interval/bundle", INTERVAL_DIALECT
        )
        return check_bundle(files, tables["seq_variants"], f"{out_dir}/interval").table

    return _union_families(
        *run_concurrently(spark, check_score_bundle, check_interval_bundle)
    )
