"""Gene-based rare-variant association queries. Only the full studies and their follow-up use polygenic offsets."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from locusmill.operators import burden
from locusmill.operators.burden import MASK_BIN_KEY, SET_KEY, MaskRules
from locusmill.operators.cohort import Cohort
from locusmill.operators.firth import with_firth_refit
from locusmill.operators.gene_tests import (
    KERNEL_NOT_CONVERGED,
    SBAT_NOT_CONVERGED,
    GeneScores,
    KernelSets,
    explode_by_rho,
    combine_burdens,
    omnibus_tests,
    materialize_and_warn_unconverged,
)
from locusmill.operators.leave_one_out import leave_one_out
from locusmill.operators.masks import SCORE_DIALECT, MaskBundle
from locusmill.operators.null_models import NullModels
from locusmill.operators.results import (
    BINARY,
    CASE_CONTROL_COUNTS,
    QUANTITATIVE,
    STATISTICS,
)
from locusmill.operators.variant_qc import RARE_VARIANT_FILTER, Genotypes
from locusmill.plans.gene_study import GeneStudyOptions, gene_columns, run_gene_study
from locusmill.plans.study import polygenic_null, get_traits_of_kind
from locusmill.queries.annotation import (
    SCORE_MASKS,
    regulatory_mask_build,
    build_score_annotations,
    score_bundle_files,
)
from locusmill.queries.cohort import DESIGN, assemble_cohort
from locusmill.queries.variant_tests import study_inputs
from locusmill.runtime.parallel import run_concurrently
from locusmill.runtime.scratch import materialize, resolve_output_folder
from locusmill.sources.mask_files import BundleFiles
from locusmill.sources.tables import StudyTables

_GENE_KEY = ("phenotype", *SET_KEY)
_MASK_KEY = (*_GENE_KEY, "mask_name")
_BURDEN_COLUMNS = ("phenotype", *MASK_BIN_KEY, "n_variants")
_DEFAULT_RULES = MaskRules()
ADDITIVE_STUDY = GeneStudyOptions(
    rules=MaskRules(
        replace(RARE_VARIANT_FILTER, max_maf=0.05),
        aaf_bins=(0.005, 0.05),
        collapse="sum",
    ),
    tests=("ADD-BURDEN-ACAT", "ADD-SKATO", "ADD-ACATV"),
)


def _coding_masks(tables: StudyTables) -> tuple[Genotypes, Cohort, MaskBundle]:
    cohort, annotations, chromosomes = run_concurrently(
        tables.spark,
        lambda: assemble_cohort(tables),
        lambda: materialize(build_score_annotations(tables)),
        tables.chromosomes,
    )
    bundle = MaskBundle.from_annotations(annotations, SCORE_MASKS, SCORE_DIALECT)
    return tables.genotypes().on_chromosomes(chromosomes), cohort, bundle


def _compute_gene_scores(
    spark: SparkSession,
    data_dir: str,
    kind: str = QUANTITATIVE,
    for_kernels: bool = False,
    firth: bool = False,
    rules: MaskRules = _DEFAULT_RULES,
    loadings: bool = True,
    for_burdens: bool = True,
) -> GeneScores:
    genotypes, cohort, bundle = _coding_masks(StudyTables(spark, data_dir))
    columns, null_models = run_concurrently(
        spark,
        lambda: gene_columns(
            genotypes, cohort, bundle, kind, rules, for_kernels, for_burdens
        ),
        lambda: NullModels.fit(cohort, get_traits_of_kind(DESIGN, kind), firth=firth),
    )
    return GeneScores.compute(columns, null_models, loadings)


def _build_kernel_sets(
    spark: SparkSession, data_dir: str, kind: str = QUANTITATIVE, loadings: bool = True
) -> KernelSets:
    return KernelSets.of(
        _compute_gene_scores(
            spark,
            data_dir,
            kind,
            for_kernels=True,
            loadings=loadings,
            for_burdens=False,
        )
    )


def mask_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rare sequenced variants in each gene's coding masks and frequency bins."""
    return burden.mask_members(
        *_coding_masks(StudyTables(spark, data_dir)), _DEFAULT_RULES
    )


def burden_genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each mask's variants that pass call-quality QC into a maximum and a summed dosage per sample."""
    genotypes, cohort, bundle = _coding_masks(StudyTables(spark, data_dir))
    members = burden.mask_members(genotypes, cohort, bundle, _DEFAULT_RULES).where(
        "passes_quantitative"
    )
    return burden.burden_dosages(genotypes.calls, members, cohort)


def approx_mask_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate carrier counts per gene and mask, to assess statistical power before running a study."""
    tables = StudyTables(spark, data_dir)
    return burden.estimate_carriers(
        tables.genotypes(), build_score_annotations(tables), SCORE_MASKS
    )


def burden_test_quantitative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run burden tests on the quantitative traits, collapsing each mask by maximum dosage."""
    return (
        _compute_gene_scores(spark, data_dir)
        .burden_tests()
        .select(*_BURDEN_COLUMNS, "n", "a1freq", *STATISTICS)
    )


def burden_test_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run additive burden tests on the quantitative traits, collapsing each mask by summed dosage."""
    scores = _compute_gene_scores(spark, data_dir, rules=MaskRules(collapse="sum"))
    return scores.burden_tests().select(*_BURDEN_COLUMNS, "n", "a1freq", *STATISTICS)


def burden_test_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run burden tests on the binary traits, refitting candidate associations with Firth regression."""
    scores = _compute_gene_scores(spark, data_dir, BINARY, firth=True)
    results = with_firth_refit(
        scores.burden_tests(), scores.columns.genotypes.calls, scores.null
    )
    return results.select(
        *_BURDEN_COLUMNS, *CASE_CONTROL_COUNTS, *STATISTICS, "refitted"
    )


def burden_cauchy_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each gene's burden p-values across all masks and bins with the Cauchy combination test."""
    combined = combine_burdens(_compute_gene_scores(spark, data_dir).burden_tests())
    return combined.selectExpr(
        *_GENE_KEY, "n_tests", "best_log10p", "burden_log10p AS log10p"
    )


def same_sign_burden_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run SBAT, a joint test of each gene's burdens with all effects constrained to the same sign."""
    results = materialize_and_warn_unconverged(
        _compute_gene_scores(spark, data_dir).same_sign_tests(), SBAT_NOT_CONVERGED
    )
    return results.selectExpr(
        *_GENE_KEY, "n_masks", "stat_up", "stat_down", "sbat_log10p AS log10p"
    )


def set_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SKAT and weighted burden statistics per gene mask for the quantitative traits."""
    kernel_sets = _build_kernel_sets(spark, data_dir, loadings=False).sets
    return kernel_sets.select(
        *_MASK_KEY, "n_variants", "n_columns", "q_skat", "q_burden"
    )


def set_scores_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SKAT and weighted burden statistics per gene mask for the binary traits."""
    kernel_sets = _build_kernel_sets(spark, data_dir, BINARY, loadings=False).sets
    return kernel_sets.select(
        *_MASK_KEY, "n_variants", "n_columns", "q_skat", "q_burden"
    )


def set_kernel_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each gene mask at every rho value: SKAT, weighted burden and six mixtures of the two."""
    results = materialize_and_warn_unconverged(
        _build_kernel_sets(spark, data_dir).kernel_tests(), KERNEL_NOT_CONVERGED
    )
    return explode_by_rho(results).select(*_MASK_KEY, "rho", "q_rho", "log10p")


def skato_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run SKAT-O on each gene mask, selecting the optimal SKAT/burden mixture and correcting for that selection."""
    results = materialize_and_warn_unconverged(
        _build_kernel_sets(spark, data_dir).kernel_tests(), KERNEL_NOT_CONVERGED
    )
    return results.selectExpr(
        *_MASK_KEY,
        "n_columns",
        "array_max(kernel_log10p) AS best_log10p",
        "skato_log10p AS log10p",
    )


def acatv_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ACAT-V, combining each gene mask's single-variant p-values to detect signals driven by a few variants."""
    results = _build_kernel_sets(spark, data_dir, loadings=False).acatv_tests()
    return results.selectExpr(*_MASK_KEY, "n_columns", "acatv_log10p AS log10p")


def acato_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ACAT-O, combining each gene mask's ACAT-V p-value with those of all SKAT/burden mixtures."""
    results = materialize_and_warn_unconverged(
        _build_kernel_sets(spark, data_dir).all_tests(), KERNEL_NOT_CONVERGED
    )
    return results.selectExpr(
        *_MASK_KEY, "acatv_log10p", "kernel_log10p", "acato_log10p AS log10p"
    )


def gene_omnibus_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one omnibus p-value per gene and quantitative trait, across all masks and test types."""
    scores = _compute_gene_scores(spark, data_dir, for_kernels=True)
    sbat_results, mask_results = run_concurrently(
        spark,
        lambda: materialize_and_warn_unconverged(
            scores.same_sign_tests(), SBAT_NOT_CONVERGED
        ),
        lambda: materialize_and_warn_unconverged(
            KernelSets.of(scores).all_tests(), KERNEL_NOT_CONVERGED
        ),
    )
    results = omnibus_tests(scores.burden_tests(), sbat_results, mask_results)
    return results.select(
        *_GENE_KEY,
        "burden_log10p",
        "sbat_log10p",
        "acatv_log10p",
        "skato_log10p",
        "log10p",
    )


def _run_study(
    tables: StudyTables,
    kind: str,
    build_bundle: Callable[[StudyTables, str], object],
    out_dir: str | None,
    options: GeneStudyOptions | None,
) -> DataFrame:
    out_dir = resolve_output_folder(tables.spark, out_dir)
    inputs, chromosomes = run_concurrently(
        tables.spark, lambda: study_inputs(tables), tables.chromosomes
    )
    files = BundleFiles.inside(f"{out_dir}/bundle")
    build_files = partial(build_bundle, tables, out_dir)
    return run_gene_study(
        inputs, DESIGN, kind, files, chromosomes, out_dir, options, build_files
    ).table


def _build_regulatory_bundle(tables: StudyTables, out_dir: str) -> None:
    regulatory_mask_build(tables.spark, tables.folder, out_dir)


def gene_study_quantitative(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: GeneStudyOptions | None = None,
) -> DataFrame:
    """Run a full gene-based study of rare deleterious variants for the quantitative traits."""
    return _run_study(
        StudyTables(spark, data_dir), QUANTITATIVE, score_bundle_files, out_dir, options
    )


def gene_study_binary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: GeneStudyOptions | None = None,
) -> DataFrame:
    """Run a full gene-based study of rare deleterious variants for the binary traits."""
    return _run_study(
        StudyTables(spark, data_dir), BINARY, score_bundle_files, out_dir, options
    )


def gene_study_additive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the binary-trait study with summed burdens up to 5% MAF, plus burden ACAT, SKAT-O and ACAT-V."""
    return gene_study_binary(spark, data_dir, out_dir, ADDITIVE_STUDY)


def burden_drivers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the variants driving the quantitative study's candidate burden signals with leave-one-variant-out tests."""
    tables, out_dir = StudyTables(spark, data_dir), resolve_output_folder(
        spark, out_dir
    )
    genotypes, cohort, bundle = _coding_masks(tables)
    columns, null_models = run_concurrently(
        spark,
        lambda: gene_columns(
            genotypes, cohort, bundle, QUANTITATIVE, _DEFAULT_RULES, for_kernels=False
        ),
        lambda: polygenic_null(
            cohort, study_inputs(tables), QUANTITATIVE, out_dir, GeneStudyOptions()
        ),
    )
    results = leave_one_out(GeneScores.compute(columns, null_models), genotypes.calls)
    detail_columns = ("variant_idx", "n_variants", "full_log10p", "mac", "n", "a1freq")
    return results.select("phenotype", *MASK_BIN_KEY, *detail_columns, *STATISTICS)


def regulatory_gene_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: GeneStudyOptions | None = None,
) -> DataFrame:
    """Build per-cell-type masks from raw enhancer links and run a gene-based study for the quantitative traits."""
    return _run_study(
        StudyTables(spark, data_dir),
        QUANTITATIVE,
        _build_regulatory_bundle,
        out_dir,
        options,
    )


def regulatory_gene_study_binary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: GeneStudyOptions | None = None,
) -> DataFrame:
    """Run the same study as :func:`regulatory_gene_study` for the binary traits."""
    return _run_study(
        StudyTables(spark, data_dir), BINARY, _build_regulatory_bundle, out_dir, options
    )
