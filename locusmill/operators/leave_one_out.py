"""Leave-one-variant-out (LOVO) tests, which identify the variants that drive a burden signal.

Excluding a variant changes a sample's maximum dosage only if that variant alone has the maximum or is the only one
called. Each sample therefore affects at most one retest, and each retest is the full burden plus a small delta. The
cost scales with the number of calls in a mask rather than with calls times variants.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusmill.operators.association import (
    SparseColumns,
    score_combinations,
    with_score_test,
)
from locusmill.operators.burden import MASK_BIN_KEY
from locusmill.operators.gene_tests import GeneScores
from locusmill.operators.results import STATISTICS
from locusmill.runtime.joins import join_lookup, join_variants
from locusmill.runtime.scratch import materialize_with_count

DEFAULT_RETEST_P_THRESHOLD = 0.05


def leave_one_out(
    scores: GeneScores,
    calls: DataFrame,
    p_threshold: float = DEFAULT_RETEST_P_THRESHOLD,
) -> DataFrame:
    """Retest each multi-variant burden with p below ``p_threshold``, excluding one variant at a time.

    Returns one row per burden test and excluded ``variant_idx``. Statistics are null where too few alleles remain.
    Burdens must have been collapsed by maximum dosage.
    """
    columns = scores.columns
    if columns.rules.collapse != "max":
        raise ValueError(
            "members can be left out only of burdens that take the highest dosage"
        )
    candidates = scores.burden_tests().where(
        (F.col("log10p") > -math.log10(p_threshold)) & (F.col("n_variants") > 1)
    )
    candidates, n_candidates = materialize_with_count(
        candidates.selectExpr(
            "trait", "column_id", *MASK_BIN_KEY, "n_variants", "log10p AS full_log10p"
        )
    )

    def filter_to_candidates(df: DataFrame, spread_col: str) -> DataFrame:
        return join_lookup(
            df,
            candidates.select("column_id"),
            "column_id",
            n_candidates,
            spread_col,
            "left_semi",
        )

    members = filter_to_candidates(columns.membership, "variant_idx").select(
        "column_id", "chrom", "n_variants", "variant_idx"
    )
    retest_id = F.xxhash64("column_id", "variant_idx")
    retests, n_retests = materialize_with_count(
        members.distinct().withColumn("combination", retest_id)
    )
    call_deltas = _build_call_deltas(calls, retests, n_retests)
    term_calls = filter_to_candidates(
        columns.genotypes.calls.drop("cluster"), "sample_idx"
    ).unionByName(call_deltas)
    terms = retests.selectExpr(
        "combination",
        "stack(3, column_id, 1, xxhash64(combination, 'out'), -1, xxhash64(combination, 'in'), 1) AS (column_id, sign)",
    )
    term_columns = SparseColumns(
        *materialize_with_count(term_calls), n_candidates + 2 * n_retests
    )
    results = with_score_test(
        score_combinations(term_columns, terms, 3 * n_retests, scores.null)
    )

    stat_exprs = (
        f"if(mac >= {columns.rules.test_mac}, {name}, NULL) AS {name}"
        for name in STATISTICS
    )
    results = results.selectExpr(
        "phenotype",
        "trait",
        "column_id AS combination",
        "mac",
        "n",
        "a1freq",
        *stat_exprs,
    )
    variant_results = join_lookup(
        results, retests.drop("chrom", "n_variants"), "combination", n_retests
    )
    return join_lookup(
        variant_results,
        candidates,
        ["trait", "column_id"],
        n_candidates,
        "variant_idx",
        row_bytes=192,
    )


def _build_call_deltas(
    calls: DataFrame, retests: DataFrame, n_retests: int
) -> DataFrame:
    """Build two sparse columns per retest: the burden calls to remove and the calls that replace them."""
    retest_id_xor = retests.groupBy("column_id").agg(
        F.bit_xor("combination").alias("all_trials")
    )
    affected_samples = (
        join_variants(calls, retests, n_retests, row_bytes=96)
        .groupBy("column_id", "chrom", "n_variants", "sample_idx")
        .agg(
            F.expr("zeroifnull(max(dosage)) AS highest"),
            F.expr("max_by(combination, dosage) AS of_highest"),
            F.expr("count_if(dosage = 1) AS n_het"),
            F.expr("count_if(dosage = 2) AS n_hom"),
            F.expr("count_if(dosage IS NULL) = n_variants - 1 AS one_is_called"),
            F.expr("bit_xor(if(dosage IS NULL, combination, 0)) AS missing_trials"),
        )
        .where("one_is_called OR if(highest = 2, n_hom, n_het) = 1")
    )
    # The only called variant has no row if its dosage is 0, so recover its id by XORing all ids with the missing ones.
    return (
        join_lookup(
            affected_samples, retest_id_xor, "column_id", n_retests, "sample_idx"
        )
        .withColumn(
            "trial",
            F.expr("if(one_is_called, all_trials ^ missing_trials, of_highest)"),
        )
        .withColumn(
            "remaining",
            F.expr("if(one_is_called, NULL, int(highest = 2 AND n_het > 0))"),
        )
        .selectExpr(
            "chrom",
            "sample_idx",
            "stack(2, xxhash64(trial, 'out'), highest, xxhash64(trial, 'in'), remaining) AS (column_id, dosage)",
        )
        .where("dosage IS DISTINCT FROM 0")
    )
