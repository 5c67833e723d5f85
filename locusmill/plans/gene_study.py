"""Gene-based association study: test each gene's rare-variant masks against every trait of one kind."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from locusmill.functions.identifiers import add_chr
from locusmill.operators.association import count_scoring_passes
from locusmill.operators.burden import (
    SET_KEY,
    GeneColumns,
    MaskRules,
    bin_label,
    members_and_calls,
)
from locusmill.operators.cohort import Cohort, StudyDesign
from locusmill.operators.firth import with_firth_refit
from locusmill.operators.gene_tests import (
    GENE_KEY,
    KERNEL_NOT_CONVERGED,
    SBAT_NOT_CONVERGED,
    GeneScores,
    KernelSets,
    combine_burdens,
    omnibus_tests,
)
from locusmill.operators.masks import MaskBundle
from locusmill.operators.results import (
    BINARY,
    CASE_CONTROL_COUNTS,
    GENE,
    MERGED_COLUMNS,
    STATISTICS,
)
from locusmill.operators.variant_qc import Genotypes
from locusmill.plans.study import (
    StudyInputs,
    StudyOptions,
    polygenic_null,
    write_merged,
)
from locusmill.runtime.commits import Commit, ResumableOutput
from locusmill.runtime.parallel import run_concurrently_if
from locusmill.runtime.reports import JobResult, warn_if_any, write_report
from locusmill.runtime.scratch import materialize, eager_shuffle_cleanup
from locusmill.runtime.sizing import STEP_CALLS, num_chunks
from locusmill.sources.mask_files import BundleFiles, read_bundle
from locusmill.sources.result_files import write_statistics

# Tests other than the burden test "ADD", mapping each name in the results to its log10p expression.
MASK_TESTS = {
    "ADD-SKAT": "kernel_log10p[0]",
    "ADD-SKATO": "skato_log10p",
    "ADD-ACATV": "acatv_log10p",
    "ADD-ACATO": "acato_log10p",
}
GENE_TESTS = {
    "ADD-BURDEN-ACAT": "burden_log10p",
    "ADD-BURDEN-SBAT": "sbat_log10p",
    "GENE_P": "log10p",
}
# For tests whose p-value is refined numerically: the non-convergence flag in ``extra`` and the condition that sets it.
P_VALUE_NOT_CONVERGED = "P_VALUE_NOT_SETTLED"
_NOT_CONVERGED_BY_TEST = {
    "ADD-SKAT": KERNEL_NOT_CONVERGED,
    "ADD-SKATO": KERNEL_NOT_CONVERGED,
    "ADD-ACATO": KERNEL_NOT_CONVERGED,
    "ADD-BURDEN-SBAT": SBAT_NOT_CONVERGED,
}

_RESULT_SCHEMA = (
    "chrom string, pos bigint, id string, allele0 string, allele1 string, a1freq double, a1freq_cases double, "
    "a1freq_controls double, n bigint, n_cases bigint, n_controls bigint, test string, beta double, se double, "
    "chisq double, log10p double, extra string, phenotype string"
)


@dataclass(frozen=True, kw_only=True)
class GeneStudyOptions(StudyOptions):
    """``rules`` defines the frequency bins and the collapsing rule. Burden tests run regardless of ``tests``."""

    rules: MaskRules = field(default_factory=MaskRules)
    tests: tuple[str, ...] = (*MASK_TESTS, *GENE_TESTS)

    def __post_init__(self) -> None:
        if unknown := set(self.tests) - {"ADD", *MASK_TESTS, *GENE_TESTS}:
            raise ValueError(
                f"unknown tests {sorted(unknown)}; choose from {[*MASK_TESTS, *GENE_TESTS]}"
            )

    def needs(self, *tests: str) -> bool:
        """Return whether any of ``tests`` must be computed. The omnibus test depends on all the others."""
        return not {*tests, "GENE_P"}.isdisjoint(self.tests)


def run_gene_study(
    inputs: StudyInputs,
    design: StudyDesign,
    kind: str,
    bundle_files: BundleFiles,
    chromosomes: Sequence[str],
    out_dir: str,
    options: GeneStudyOptions | None = None,
    build_bundle: Callable[[], object] | None = None,
) -> JobResult:
    """Test the design's quantitative (``kind='qt'``) or binary (``'bt'``) traits on the gene sets of ``chromosomes``.

    Quantitative traits use only well-called, unfiltered, biallelic members. Predictions are saved under
    ``<out_dir>/loco`` and gzip statistics per chromosome and trait under ``<out_dir>/chromosomes/statistics``.
    A rerun reuses the predictions and tests only pending chromosomes; it fails if the cohort, the predictions or
    the options have changed. If the bundle files don't exist yet, pass ``build_bundle`` to write them while the
    first stage is fitted.
    """
    spark, options = inputs.phenotypes.sparkSession, options or GeneStudyOptions()
    skipped_chroms = [chrom for chrom in chromosomes if not inputs.predicts(chrom)]
    warn_if_any(
        len(skipped_chroms),
        f"chromosomes have no predictions and are not tested: {skipped_chroms}",
    )
    with eager_shuffle_cleanup(spark):
        cohort, fingerprints = inputs.fingerprinted_cohort(design, kind)
    settings = options.settings(design, kind) | fingerprints | {"bundle": bundle_files}
    output = ResumableOutput(spark, f"{out_dir}/chromosomes", settings)
    pending = output.pending(list(filter(inputs.predicts, chromosomes)))

    if pending:

        def collapse_masks() -> tuple[DataFrame, GeneColumns]:
            if build_bundle:
                build_bundle()
            bundle = read_bundle(spark, bundle_files)
            genotypes = inputs.genotypes.on_chromosomes(pending)
            return bundle.sets, gene_columns(
                genotypes,
                cohort,
                bundle,
                kind,
                options.rules,
                options.needs(*MASK_TESTS),
            )

        fit_null_models = partial(
            polygenic_null, cohort, inputs, kind, out_dir, options
        )
        with eager_shuffle_cleanup(spark):
            calls = inputs.genotypes.calls
            null_models, (sets, columns) = run_concurrently_if(
                calls.count() <= STEP_CALLS.of(calls),
                spark,
                fit_null_models,
                collapse_masks,
            )

        def test_chromosomes(batch: Sequence[str], commit: Commit) -> None:
            n_passes = num_chunks(
                count_scoring_passes(columns.genotypes, null_models) * len(batch),
                len(pending),
            )
            scores = GeneScores.compute(
                columns.on_chromosomes(batch), null_models, waves=n_passes
            )
            _format_results(
                _run_tests(scores, kind, options), sets, scores
            ).write.parquet(commit.path("results"))
            batch_results = spark.read.schema(_RESULT_SCHEMA).parquet(
                commit.path("results")
            )
            with_chromosome = batch_results.withColumn("chromosome", F.col("chrom"))
            write_statistics(
                with_chromosome,
                commit.path("statistics"),
                "chromosome",
                kind,
                batch_results.count(),
            )

        with eager_shuffle_cleanup(spark):
            output.complete(
                pending,
                test_chromosomes,
                options.commit_size(len(pending), columns.genotypes.calls),
            )

    results = output.read("results", _RESULT_SCHEMA).select(*MERGED_COLUMNS[GENE])
    if options.merge:
        write_merged(results, output.version(), f"{out_dir}/gene_results.parquet")
    progress = {
        "tested_chromosomes": pending,
        "chromosomes_without_predictions": skipped_chroms,
    }
    return JobResult(results, write_report(spark, out_dir, "gene_study", **progress))


def gene_columns(
    genotypes: Genotypes,
    cohort: Cohort,
    bundle: MaskBundle,
    kind: str,
    rules: MaskRules,
    for_kernels: bool,
    for_burdens: bool = True,
) -> GeneColumns:
    """Select the mask members eligible for the given trait kind and collapse them.

    Kernel tests use only their own frequency bin, so the other bins are collapsed only if ``for_burdens`` is set.
    """
    members, calls = members_and_calls(
        genotypes, cohort, bundle, rules.with_kernel_bin() if for_kernels else rules
    )
    members = members if kind == BINARY else members.where("passes_quantitative")
    members = (
        members
        if for_burdens
        else members.where(F.col("aaf_bin") == bin_label(rules.kernel_max_aaf))
    )
    return GeneColumns.collapse(calls, members, rules, for_kernels)


def _run_tests(scores: GeneScores, kind: str, options: GeneStudyOptions) -> DataFrame:
    """Run the configured tests and return one row per test. The ``mask`` label is null for gene-level tests."""

    def unpivot_tests(
        results: DataFrame, tests: dict[str, str], *columns: str
    ) -> list[DataFrame]:
        flag_exprs = {
            name: f"if({_NOT_CONVERGED_BY_TEST.get(name, 'false')}, '{P_VALUE_NOT_CONVERGED}', NULL)"
            for name in options.tests
        }
        struct_exprs = [
            f"struct('{name}' AS test, {log10p_expr} AS log10p, {flag_exprs[name]} AS extra)"
            for name, log10p_expr in tests.items()
            if name in options.tests
        ]
        return (
            [
                results.selectExpr(
                    *GENE_KEY, *columns, f"inline(array({', '.join(struct_exprs)}))"
                )
            ]
            if struct_exprs
            else []
        )

    def run_burden_tests() -> DataFrame:
        if kind != BINARY:
            return scores.burden_tests().withColumn("extra", F.lit(None).cast("string"))
        return with_firth_refit(
            scores.burden_tests(),
            scores.columns.genotypes.calls,
            scores.null,
            options.refit_below,
        )

    burdens, sbat, by_mask = run_concurrently_if(
        scores.columns.genotypes.n_calls <= STEP_CALLS.of(scores.table),
        scores.table.sparkSession,
        run_burden_tests,
        lambda: (
            materialize(scores.same_sign_tests())
            if options.needs("ADD-BURDEN-SBAT")
            else None
        ),
        lambda: (
            materialize(KernelSets.of(scores).all_tests())
            if options.needs(*MASK_TESTS)
            else None
        ),
    )
    if options.needs("GENE_P"):
        by_gene = omnibus_tests(burdens, sbat, by_mask)
    else:
        by_gene = (
            combine_burdens(burdens)
            if sbat is None
            else combine_burdens(burdens).join(sbat, GENE_KEY)
        )

    label_exprs = ("concat(mask_name, '.', aaf_bin) AS mask", "'ADD' AS test")
    result_dfs = [
        burdens.selectExpr(
            *GENE_KEY, *label_exprs, *CASE_CONTROL_COUNTS, *STATISTICS, "extra"
        ),
        *unpivot_tests(
            by_mask,
            MASK_TESTS,
            f"concat(mask_name, '.{bin_label(options.rules.kernel_max_aaf)}') AS mask",
        ),
        *unpivot_tests(by_gene, GENE_TESTS),
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        result_dfs,
    )


def _format_results(tests: DataFrame, sets: DataFrame, scores: GeneScores) -> DataFrame:
    derived_columns = {
        "chrom": add_chr("chrom"),
        "pos": F.col("start_pos"),
        "id": F.concat_ws(".", "gene", "mask"),
        "allele0": F.expr("if(mask IS NULL, NULL, 'ref')"),
        "allele1": F.col("mask"),
        "n": F.coalesce("n", scores.null.n_samples()),
    }
    return (
        tests.join(sets, list(SET_KEY))
        .withColumns(derived_columns)
        .select(StructType.fromDDL(_RESULT_SCHEMA).names)
    )
