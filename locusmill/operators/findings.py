"""Summaries of merged results: top hits, their target genes, calibration and gene-level discoveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusmill.functions.probability import GENOME_WIDE_LOG10P
from locusmill.operators.intervals import join_coverage
from locusmill.operators.links import inclusive_bounds
from locusmill.operators.ordering import (
    compute_order_statistics,
    running_maximum,
    running_total,
)
from locusmill.runtime.scratch import materialize, materialize_with_count

TRAIT_KEY = ("kind", "phenotype")
# Median of the chi-squared distribution with one degree of freedom.
NULL_MEDIAN_CHISQ = 0.4549364231
QQ_LEVELS = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.999)


def get_best_result_per_variant(results: DataFrame) -> DataFrame:
    """Return the highest ``log10p`` per trait and variant, dropping rows with no position or p-value."""
    valid_results = results.dropna(subset=["chrom", "pos", "log10p"])
    return valid_results.groupBy(*TRAIT_KEY, "chrom", "pos", "id").agg(
        F.max("log10p").alias("log10p")
    )


def get_significant_hits(
    results: DataFrame, threshold: float = GENOME_WIDE_LOG10P
) -> DataFrame:
    return get_best_result_per_variant(results.where(F.col("log10p") > threshold))


def get_top_associations(
    results: DataFrame, top_n: int = 100, threshold: float = GENOME_WIDE_LOG10P
) -> DataFrame:
    """Rank each trait's ``top_n`` variants and count the other traits in which each is significant."""
    best_results = materialize(
        get_best_result_per_variant(results).select(*TRAIT_KEY, "id", "log10p")
    )
    is_significant = F.col("log10p") > threshold
    # Spark also applies the rank limit before the shuffle, so no task receives all of a trait's rows.
    rank = F.row_number().over(
        Window.partitionBy(*TRAIT_KEY).orderBy(F.desc("log10p"), "id")
    )
    return (
        best_results.withColumns({"place": rank, "significant": is_significant})
        .where(F.col("place") <= top_n)
        .join(best_results.where(is_significant).groupBy("id").count(), "id", "left")
        .withColumn(
            "n_other_traits", F.expr("int(zeroifnull(count) - int(significant))")
        )
        .select(*TRAIT_KEY, "place", "id", "log10p", "significant", "n_other_traits")
    )


def summarise_target_genes(hits: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the number of enhancer hits and the top hit per trait, gene and category."""
    points = hits.withColumn("chrom", F.expr("if(chrom = 'chr23', 'chrX', chrom)"))
    return (
        join_coverage(points, inclusive_bounds(intervals), ["gene", "category"])
        .groupBy(*TRAIT_KEY, "gene", "category")
        .agg(
            F.count("*").alias("n_hits"),
            F.expr("min(struct(-log10p, id)).id AS best_id"),
            F.max("log10p").alias("best_log10p"),
        )
    )


def compute_inflation_factors(
    results: DataFrame, maf_threshold: float = 0.01
) -> DataFrame:
    """Compute each trait's genomic inflation (exact median chi-squared / null median) for rare, common and all variants."""
    frequency = F.col("a1freq")
    band = F.when(
        (frequency < maf_threshold) | (frequency > 1 - maf_threshold), "rare"
    ).otherwise("common")
    banded = results.dropna(subset=["chisq", "a1freq"]).withColumn(
        "band", F.explode(F.array(band, F.lit("all")))
    )
    return compute_order_statistics(banded, [*TRAIT_KEY, "band"], "chisq").selectExpr(
        *TRAIT_KEY,
        "band",
        "n AS n_tests",
        "median AS median_chisq",
        f"median / {NULL_MEDIAN_CHISQ}D AS inflation",
    )


def compute_qq_quantiles(
    results: DataFrame, levels: Sequence[float] = QQ_LEVELS, accuracy: int = 40_000
) -> DataFrame:
    """Compute observed and expected -log10 p at each quantile level, using a sketch with rank error 1/``accuracy``."""
    return (
        results.where("log10p IS NOT NULL")
        .groupBy(*TRAIT_KEY)
        .agg(
            F.count("*").alias("n_tests"),
            F.lit(list(levels)).alias("level"),
            F.percentile_approx("log10p", list(levels), accuracy).alias("observed"),
        )
        .selectExpr(*TRAIT_KEY, "n_tests", "inline(arrays_zip(level, observed))")
        .selectExpr(
            *TRAIT_KEY, "level", "n_tests", "-log10(1 - level) AS expected", "observed"
        )
    )


def rank_genes(gene_results: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Rank each trait's genes by omnibus p-value, with Benjamini-Hochberg and Bonferroni corrections."""
    omnibus = gene_results.where("test = 'GENE_P'").dropna(
        subset=["chrom", "id", "log10p"]
    )
    genes, n_rows = materialize_with_count(
        omnibus.groupBy("phenotype", "chrom", F.col("id").alias("gene")).agg(
            F.max("log10p").alias("log10p")
        )
    )
    ranked = running_total(
        genes, ["phenotype"], [F.desc("log10p"), "gene", "chrom"], n_rows
    ).selectExpr(*genes.columns, "overall AS n_genes", "running AS place")
    corrected_log10p = F.expr("log10p - log10(n_genes / place)")
    adjusted = running_maximum(
        ranked, ["phenotype"], [F.desc("place")], n_rows, corrected_log10p
    )
    return adjusted.selectExpr(
        *ranked.columns,
        "greatest(running, 0D) AS log10q",
        f"log10p > log10(n_genes / {float(alpha)!r}D) AS bonferroni",
    )
