"""Maps each query that can be expressed in SQL to its equivalent SQL statement."""

from locusmill.queries import (
    annotation,
    annotation_sql,
    cohort,
    cohort_sql,
    gene_tests,
    gene_tests_sql,
    genotypes,
    genotypes_sql,
    results,
    results_sql,
    streams,
    streams_sql,
)

SQL_BY_QUERY = {
    gene_tests.mask_members: gene_tests_sql.MASK_MEMBERS,
    gene_tests.burden_genotypes: gene_tests_sql.BURDEN_GENOTYPES,
    annotation.transcript_gene_map: annotation_sql.TRANSCRIPT_GENES,
    annotation.score_mask_build: annotation_sql.CODING_ANNOTATIONS,
    annotation.score_masks_by_transcript: annotation_sql.TRANSCRIPT_ANNOTATIONS,
    annotation.score_masks_by_accession: annotation_sql.ACCESSION_ANNOTATIONS,
    annotation.score_gene_sets: annotation_sql.CODING_SETS,
    annotation.unmapped_score_keys: annotation_sql.UNMAPPED_KEYS,
    annotation.score_load_summary: annotation_sql.GENE_MAP_SUMMARY,
    annotation.regulatory_interval_build: annotation_sql.INTERVALS,
    annotation.tss_cap_per_link: annotation_sql.LINKS_WITHIN_CAP,
    annotation.link_summary: annotation_sql.LINK_COUNTS,
    annotation.interval_width_summary: annotation_sql.INTERVAL_WIDTHS,
    annotation.regulatory_mask_build: annotation_sql.REGULATORY_ANNOTATIONS,
    annotation.regulatory_gene_sets: annotation_sql.REGULATORY_SETS,
    annotation.regulatory_bed_boundaries: annotation_sql.ANNOTATIONS_BY_EDGE_RULE,
    annotation.mask_definitions: annotation_sql.MASKS,
    annotation.annotation_summary: annotation_sql.ANNOTATION_COUNTS,
    annotation.mask_bundle_check: annotation_sql.SEQUENCED_PER_MASK,
    genotypes.fileset_catalog: genotypes_sql.COMPLETE_FILESETS,
    genotypes.chunk_assignment: genotypes_sql.VARIANTS_BY_CHUNK,
    genotypes.variant_stats: genotypes_sql.ALLELE_STATISTICS,
    genotypes.variant_qc_gwas: genotypes_sql.SINGLE_TEST_VARIANTS,
    genotypes.variant_qc_gene: genotypes_sql.RARE_VARIANTS,
    genotypes.case_control_frequencies: genotypes_sql.CASE_CONTROL_FREQUENCIES,
    genotypes.genotype_ingest: genotypes_sql.CALLS_PER_SAMPLE,
    genotypes.marker_blocks: genotypes_sql.MARKER_BLOCKS,
    genotypes.array_marker_qc: genotypes_sql.MARKER_SCREEN,
    cohort.sample_sheet_repair: cohort_sql.REPAIRED_SAMPLE_SHEET,
    cohort.analysis_cohort: cohort_sql.CLEANED_TRAITS,
    cohort.trait_validation: cohort_sql.TRAIT_CHECKS,
    cohort.design_matrix: cohort_sql.DESIGN_TERMS,
    results.merge_quantitative_results: results_sql.QUANTITATIVE_RESULTS,
    results.merge_binary_results: results_sql.BINARY_RESULTS,
    results.merge_gene_results: results_sql.GENE_RESULTS,
    results.result_store_upsert: results_sql.STORED_RESULTS,
    results.result_file_audit: results_sql.FILE_AUDIT,
    results.missing_result_chunks: results_sql.INCOMPLETE_CHUNKS,
    results.top_associations: results_sql.TOP_ASSOCIATIONS,
    results.genomic_inflation: results_sql.INFLATION_FACTORS,
    results.hit_target_genes: results_sql.TARGET_GENES,
    results.gene_discoveries: results_sql.RANKED_GENES,
    streams.stream_allele_counts: streams_sql.ALLELE_COUNTS,
    streams.stream_regulatory_annotation: streams_sql.REGULATORY_SPANS,
    streams.stream_result_merge: streams_sql.GENE_RESULT_LINES,
    streams.stream_run_progress: streams_sql.PROGRESS_BY_WINDOW,
}
