"""Gene-based rare-variant tests: burden tests, per-mask kernel tests, and per-gene combined tests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusmill.functions.probability import (
    cauchy_combination,
    cauchy_log10p,
    cauchy_term,
)
from locusmill.numerics.cones import STANDARD_ERROR, independent_scores, same_sign_test
from locusmill.numerics.kernel import (
    RHO_GRID,
    exact_spectrum,
    kernel_tails,
    sketched_spectrum,
)
from locusmill.numerics.normal import LN10
from locusmill.operators.association import (
    SparseColumns,
    score_columns,
    with_score_test,
)
from locusmill.operators.burden import BURDEN, SET_KEY, GeneColumns, bin_label
from locusmill.operators.covariance import (
    FAMILY_KEY,
    NARROW_FAMILY_WIDTH,
    map_covariances,
    assign_dedicated_slots,
    assign_sketch_slots,
)
from locusmill.operators.null_models import NullModels
from locusmill.runtime.arrow import to_matrix, empty_array, to_vector
from locusmill.runtime.joins import join_lookup
from locusmill.runtime.reports import warn_if_any
from locusmill.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from locusmill.runtime.sizing import KERNEL_SLOTS

GENE_KEY = ["phenotype", "trait", *SET_KEY]
MASK_KEY = [*GENE_KEY, "mask_name"]
# A column's weight is the Beta(1, 25) density at its minor allele frequency.
WEIGHT_SHAPE = 25
# Refine a kernel test until it converges to this tolerance or its covariance matrix would exceed 128 MiB.
KERNEL_TOLERANCE, MOST_SLOTS = 0.01, 4096
# SQL predicates matching results whose p-value did not reach the required precision.
KERNEL_NOT_CONVERGED = f"kernel_error > {KERNEL_TOLERANCE}"
SBAT_NOT_CONVERGED = (
    f"sbat_error > {STANDARD_ERROR[0]} + {STANDARD_ERROR[1]} * sbat_log10p"
)
# Fields of a weighted genotype column that are needed to compute covariances.
_SLOT_COLUMNS = (
    *("trait", "column_id", "role", "member", "stratum", "set_alleles", "n", "a1freq"),
    *("score", "dispersion", "coefficient", "variance", "loadings"),
)


@dataclass(frozen=True)
class GeneScores:
    """Score statistics for every gene column and trait, materialized once and shared by all tests."""

    table: DataFrame
    columns: GeneColumns
    null: NullModels

    @classmethod
    def compute(
        cls,
        columns: GeneColumns,
        null_models: NullModels,
        keep_loadings: bool = True,
        waves: int = 1,
    ) -> GeneScores:
        """Score every gene column against every trait.

        Loadings dominate the row size, so ``keep_loadings`` can be disabled for tests that only need marginal scores.
        Columns are processed in ``waves`` batches, each scored and materialized before the next is shuffled.
        """

        def score_batch(batch: SparseColumns) -> DataFrame:
            scored = with_score_test(score_columns(batch, null_models))
            scored = scored if keep_loadings else scored.drop("loadings")
            return materialize(
                join_lookup(
                    scored, columns.index, "column_id", batch.n_columns, row_bytes=192
                )
            )

        return cls(
            reduce(DataFrame.union, map(score_batch, columns.genotypes.split(waves))),
            columns,
            null_models,
        )

    def burden_tests(self, bins: Sequence[str] | None = None) -> DataFrame:
        """Return the score test of each burden that meets the minimum allele count in a trait's samples."""
        rules = self.columns.rules
        count_col = "ac" if rules.collapse == "sum" else "mac"
        in_bins = self.table.where(F.col("aaf_bin").isin(*bins or rules.bin_labels))
        return in_bins.where(f"role = '{BURDEN}' AND {count_col} >= {rules.test_mac}")

    def same_sign_tests(self) -> DataFrame:
        """Run SBAT per trait and gene: a joint test of its burdens with all effects constrained to the same sign."""
        gene_window = Window.partitionBy(GENE_KEY)
        slot_columns = {
            "family": F.xxhash64(*SET_KEY),
            "width": F.count("*").over(gene_window).cast("int"),
            "slot": F.row_number().over(gene_window.orderBy("mask_name", "aaf_bin"))
            - 1,
            "coefficient": F.lit(1.0),
            "variance": F.col("information"),
        }
        # Deduplicate identical burdens, which add nothing to the joint test.
        duplicate_rank = F.row_number().over(
            Window.partitionBy(*GENE_KEY, "column_id").orderBy("mask_name", "aaf_bin")
        )
        burdens = (
            self.burden_tests()
            .where("log10p IS NOT NULL")
            .repartition(*GENE_KEY)
            .withColumn("copy", duplicate_rank)
        )
        slots = materialize(burdens.where("copy = 1").withColumns(slot_columns))
        families = slots.where("slot = 0").select(*GENE_KEY, "family", "width")
        output_schema = "n_masks int, stat_up double, stat_down double, sbat_log10p double, sbat_error double"
        return map_covariances(
            families, slots, self.columns.genotypes, self.null, _run_sbat, output_schema
        )


def combine_burdens(burdens: DataFrame) -> DataFrame:
    """Compute the Cauchy combination of the burden tests (one per mask and bin) for each trait and gene."""
    return (
        burdens.where("log10p IS NOT NULL")
        .groupBy(GENE_KEY)
        .agg(F.sort_array(F.collect_list("log10p")).alias("tests"))
        .select(
            *GENE_KEY,
            F.size("tests").alias("n_tests"),
            F.array_max("tests").alias("best_log10p"),
            cauchy_combination("tests").alias("burden_log10p"),
        )
    )


def _run_sbat(_: pa.RecordBatch, scores: np.ndarray, covariance: np.ndarray) -> dict:
    is_independent = independent_scores(covariance)
    n_masks = is_independent.sum(axis=1)
    statistics, (log10p, error) = np.zeros((len(scores), 2)), np.zeros((2, len(scores)))
    for size in np.unique(n_masks):
        genes = np.flatnonzero(n_masks == size)
        mask_idx = np.nonzero(is_independent[genes])[1].reshape(-1, size)
        reduced_cov = covariance[
            genes[:, None, None], mask_idx[:, :, None], mask_idx[:, None, :]
        ]
        statistics[genes], log10p[genes], error[genes] = same_sign_test(
            scores[genes[:, None], mask_idx], reduced_cov
        )
    stat_up, stat_down = statistics.T
    return {
        "n_masks": n_masks,
        "stat_up": stat_up,
        "stat_down": stat_down,
        "sbat_log10p": log10p,
        "sbat_error": error,
    }


@dataclass(frozen=True)
class KernelSets:
    """The masks whose burden was tested in the kernel's frequency bin, and their weighted columns.

    ``sets`` holds ``n_variants``, ``n_columns`` and the exact ``q_skat`` and ``q_burden`` statistics for each mask.
    """

    sets: DataFrame
    n_sets: int
    weighted: DataFrame
    widest: int
    scores: GeneScores

    @classmethod
    def of(cls, scores: GeneScores) -> KernelSets:
        weighted = scores.table.where(
            f"role != '{BURDEN}' AND information IS NOT NULL"
        ).selectExpr(
            "* EXCEPT (n_variants)",
            "least(a1freq, 1 - a1freq) AS maf",
            f"{WEIGHT_SHAPE} * pow(1 - maf, {WEIGHT_SHAPE - 1}) AS coefficient",
            "coefficient * coefficient * information AS variance",
        )
        totals = weighted.groupBy(MASK_KEY).agg(
            _mask_family_key(),
            F.expr("int(count(*)) AS n_columns"),
            F.expr("sum(pow(coefficient * score, 2) / dispersion) AS q_skat"),
            F.expr("pow(sum(coefficient * score / sqrt(dispersion)), 2) AS q_burden"),
            F.expr("sum(variance) AS trace"),
            F.expr("sum(variance * variance) AS squares"),
            F.expr("sum(ac) AS n_alleles"),
            F.expr("max(log10p) AS strongest"),
        )
        burden_results = scores.burden_tests(
            [bin_label(scores.columns.rules.kernel_max_aaf)]
        )
        sets = totals.join(burden_results.select(*MASK_KEY, "n_variants"), MASK_KEY)
        sets, (n_sets, max_columns) = materialize_with_metrics(
            sets, "count(1)", "max(n_columns)"
        )
        return cls(sets, n_sets, weighted, max_columns or 0, scores)

    def acatv_tests(self) -> DataFrame:
        """Return the sets with ``acatv_log10p``, the Cauchy combination of per-column tests (Liu et al. 2019)."""
        weight = F.expr("coefficient * coefficient * maf * (1 - maf)")
        mean_term = F.sum(weight * cauchy_term("log10p", "strongest")) / F.sum(weight)
        means = (
            self.weighted.join(self.sets, MASK_KEY)
            .groupBy(FAMILY_KEY)
            .agg(mean_term.alias("mean_term"))
        )
        combined = F.least("strongest", cauchy_log10p("mean_term", "strongest"))
        return (
            self.sets.join(means, FAMILY_KEY)
            .withColumn("acatv_log10p", combined)
            .drop("mean_term")
        )

    def kernel_tests(self) -> DataFrame:
        """Return the sets with ``kernel_log10p`` (an array over the rho grid), ``skato_log10p`` and ``kernel_error``.

        A set's columns are mapped to a limited number of slots, whose covariance gives the null distribution. The
        slot count doubles until ``kernel_error``, the largest change in log10p relative to 1 + log10p, is within
        ``KERNEL_TOLERANCE``. The error is 0 once every column has a dedicated slot.
        """
        return self._with_kernel_tails(self.sets)

    def all_tests(self) -> DataFrame:
        """Run ACAT-V and the kernel tests, then combine ACAT-V with the test at every rho as ``acato_log10p``."""
        all_log10p = F.array_append("kernel_log10p", F.col("acatv_log10p"))
        return self._with_kernel_tails(self.acatv_tests()).withColumn(
            "acato_log10p", cauchy_combination(all_log10p)
        )

    def _with_kernel_tails(self, sets: DataFrame) -> DataFrame:
        n_slots = max(KERNEL_SLOTS.of(sets), NARROW_FAMILY_WIDTH)
        converged = []
        results = self._tails_from_slots(
            sets.withColumn("earlier", empty_array()), self.sets, self.n_sets, n_slots
        )
        while n_slots < min(self.widest, MOST_SLOTS):
            results, (n_unconverged,) = materialize_with_metrics(
                results, f"count_if({KERNEL_NOT_CONVERGED})"
            )
            if not n_unconverged:
                break
            converged.append(results.where(f"NOT {KERNEL_NOT_CONVERGED}"))
            prev_log10p = F.expr("array_append(kernel_log10p, skato_log10p) AS earlier")
            unconverged = results.where(KERNEL_NOT_CONVERGED).select(
                *sets.columns, prev_log10p
            )
            n_slots = 2 * n_slots
            results = self._tails_from_slots(
                unconverged,
                unconverged.select(self.sets.columns),
                n_unconverged,
                n_slots,
            )
        return reduce(DataFrame.union, converged, results)

    def _tails_from_slots(
        self, sets: DataFrame, base_sets: DataFrame, n_sets: int, n_slots: int
    ) -> DataFrame:
        """Test ``sets`` with ``n_slots`` slots each. ``base_sets`` has the same sets, in the ``self.sets`` schema."""
        columns = self.scores.columns
        null_models = self.scores.null
        width = F.least("n_columns", F.lit(n_slots + 1))

        def run_tests(
            batch: pa.RecordBatch, _: np.ndarray, covariance: np.ndarray
        ) -> dict:
            is_sketched = covariance.shape[1] > n_slots
            totals = to_vector(batch["trace"]), to_vector(batch["squares"])
            spectrum = (
                sketched_spectrum(covariance, *totals)
                if is_sketched
                else exact_spectrum(covariance)
            )
            tails = kernel_tails(
                spectrum, to_vector(batch["q_skat"]), to_vector(batch["q_burden"])
            )
            log10p = np.abs(np.column_stack(tails)) / LN10
            prev_log10p = to_matrix(batch["earlier"])
            relative_change = (
                (np.abs(log10p - prev_log10p) / (1 + log10p)).max(axis=1)
                if prev_log10p.size
                else np.inf
            )
            error = relative_change if is_sketched else 0.0
            return {
                "kernel_log10p": log10p[:, :-1],
                "skato_log10p": log10p[:, -1],
                "kernel_error": error,
            }

        slots = self._slots(
            base_sets.select(*FAMILY_KEY, "n_alleles", width.alias("width")),
            n_sets,
            n_slots,
        )
        output_schema = (
            "kernel_log10p array<double>, skato_log10p double, kernel_error double"
        )
        results = map_covariances(
            sets.withColumn("width", width),
            slots,
            columns.genotypes,
            null_models,
            run_tests,
            output_schema,
        )
        return results.drop("earlier")

    def _slots(self, sets: DataFrame, n_sets: int, n_slots: int) -> list[DataFrame]:
        """Assign dedicated slots to sets that fit in ``n_slots`` and sketch slots to any wider sets.

        Columns are joined to their sets on the same key used to rank them, so one shuffle serves both steps. The few
        wide sets are split off before that shuffle, so no single task receives all the columns of a wide set.
        """
        columns = self.weighted.select(_mask_family_key(), *_SLOT_COLUMNS)
        is_wide = F.col("width") > n_slots
        sketch_slots = []
        if self.widest > n_slots:
            wide_sets, n_wide = materialize_with_count(sets.where(is_wide))
            wide_columns, n_columns = materialize_with_count(
                join_lookup(columns, wide_sets, FAMILY_KEY, n_wide)
            )
            sketch_slots.append(
                materialize(
                    assign_sketch_slots(
                        wide_columns,
                        n_columns,
                        self.scores.columns.genotypes.calls,
                        n_slots,
                    )
                )
            )
            columns = join_lookup(
                columns, wide_sets, FAMILY_KEY, n_wide, how="left_anti"
            )
        return [
            assign_dedicated_slots(
                join_lookup(columns, sets.where(~is_wide), FAMILY_KEY, n_sets), n_slots
            ),
            *sketch_slots,
        ]


def _mask_family_key() -> Column:
    return F.xxhash64(*SET_KEY, "mask_name").alias("family")


def materialize_and_warn_unconverged(
    results: DataFrame, unconverged_condition: str
) -> DataFrame:
    """Materialize the test results and warn if any still match ``unconverged_condition`` after refinement."""
    materialized, (n_unconverged,) = materialize_with_metrics(
        results, f"count_if({unconverged_condition})"
    )
    warn_if_any(
        n_unconverged,
        "set tests have a p-value that did not settle within its tolerance",
    )
    return materialized


def explode_by_rho(kernel_results: DataFrame) -> DataFrame:
    """Return one row per set and ``rho``, with the mixed statistic ``q_rho`` and its ``log10p``."""
    return (
        kernel_results.withColumns(
            {"rho": F.lit(list(RHO_GRID)), "log10p": F.col("kernel_log10p")}
        )
        .selectExpr(*MASK_KEY, "q_skat", "q_burden", "inline(arrays_zip(rho, log10p))")
        .selectExpr(
            *MASK_KEY, "rho", "(1 - rho) * q_skat + rho * q_burden AS q_rho", "log10p"
        )
    )


def omnibus_tests(
    burdens: DataFrame, sbat_results: DataFrame, mask_results: DataFrame
) -> DataFrame:
    """Combine the burden tests, SBAT, and per-mask ACAT-V and SKAT-O into one ``log10p`` per trait and gene."""
    log10p_cols = ("acatv_log10p", "skato_log10p")
    combined = (
        mask_results.groupBy(GENE_KEY)
        .agg(*(F.sort_array(F.collect_list(name)).alias(name) for name in log10p_cols))
        .withColumns({name: cauchy_combination(name) for name in log10p_cols})
    )
    return (
        combine_burdens(burdens)
        .join(sbat_results, GENE_KEY)
        .join(combined, GENE_KEY, "left")
        .withColumn(
            "components",
            F.array_compact(F.array("burden_log10p", "sbat_log10p", *log10p_cols)),
        )
        .withColumn("log10p", cauchy_combination("components"))
    )
