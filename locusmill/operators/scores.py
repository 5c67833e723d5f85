"""Annotate coding variants using missense scores and a loss-of-function list."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusmill.functions.identifiers import DEFAULT_ID_PREFIX, is_variant_id, variant_id
from locusmill.operators.gene_maps import GeneMap
from locusmill.operators.masks import Masks
from locusmill.runtime.scratch import materialize_with_metrics

# Lower bounds of the score classes "ambiguous" and "likely pathogenic".
DEFAULT_THRESHOLDS = (0.34, 0.564)
LOSS_OF_FUNCTION = "pLoF"


def build_threshold_categories(thresholds: Iterable[float]) -> dict[str, float]:
    """Map category labels such as ``AM_0p564`` to the distinct thresholds, ordered from least to most strict."""
    sorted_thresholds = sorted(set(thresholds))
    if not sorted_thresholds or not all(
        0 < threshold < 1 for threshold in sorted_thresholds
    ):
        raise ValueError(
            f"thresholds must lie strictly between 0 and 1, got {sorted_thresholds}"
        )
    categories = {
        f"AM_{threshold:g}".replace(".", "p"): threshold
        for threshold in sorted_thresholds
    }
    if len(categories) < len(sorted_thresholds):
        raise ValueError(
            f"thresholds {sorted_thresholds} are so close that their labels collide"
        )
    return categories


def build_threshold_masks(
    thresholds: Iterable[float], with_loss_of_function: bool
) -> Masks:
    """Build one mask per threshold, containing its category and all stricter categories.

    If ``with_loss_of_function`` is set, also add a pLoF-only mask and a copy of each mask that includes pLoF.
    """
    categories = build_threshold_categories(thresholds)
    masks = {
        name: tuple(label for label, bound in categories.items() if bound >= threshold)
        for name, threshold in categories.items()
    }
    if with_loss_of_function:
        lof_masks = {
            f"{LOSS_OF_FUNCTION}_{name}": (LOSS_OF_FUNCTION, *labels)
            for name, labels in masks.items()
        }
        masks = {LOSS_OF_FUNCTION: (LOSS_OF_FUNCTION,)} | lof_masks | masks
    return {f"M_{name}": labels for name, labels in masks.items()}


def is_valid_loss_of_function() -> Column:
    """Return whether a loss-of-function row has a gene and a variant ID that encodes a position. Never null."""
    return F.coalesce(is_variant_id("variant_id") & (F.col("gene") != ""), F.lit(False))


def annotate_scores(
    scores_df: DataFrame,
    gene_map: GeneMap,
    thresholds: Iterable[float] = DEFAULT_THRESHOLDS,
    loss_of_function: DataFrame | None = None,
    id_prefix: str = DEFAULT_ID_PREFIX,
) -> DataFrame:
    """Return the ``category`` and the ``max_score`` across transcripts for each (``variant_id``, ``gene``) pair.

    Valid pairs in the loss-of-function list are categorised as pLoF; other pairs get the strictest threshold that
    their score meets. Thresholds are cast to 32-bit floats to match the scores. Both sources are combined in a
    single aggregation, and scores below the lowest threshold are filtered out at the scan.
    """
    bounds = {
        name: F.lit(value).cast("float")
        for name, value in build_threshold_categories(thresholds).items()
    }
    score = F.col("am_pathogenicity")
    evidence_df = gene_map.assign(
        scores_df.where((score >= next(iter(bounds.values()))) & ~F.isnan(score))
    ).select(
        variant_id(id_prefix, "chrom", "pos", "ref", "alt").alias("variant_id"),
        "gene",
        score.alias("score"),
        F.lit(False).alias("listed"),
    )
    if loss_of_function is not None:
        lof_df = loss_of_function.where(is_valid_loss_of_function()).selectExpr(
            "variant_id", "gene", "true AS listed"
        )
        evidence_df = evidence_df.unionByName(lof_df, allowMissingColumns=True)

    category = F.when(F.col("listed"), LOSS_OF_FUNCTION)
    for name, bound in reversed(bounds.items()):
        category = category.when(F.col("max_score") >= bound, name)
    return (
        evidence_df.groupBy("variant_id", "gene")
        .agg(F.max("score").alias("max_score"), F.max("listed").alias("listed"))
        .select("variant_id", "gene", "max_score", category.alias("category"))
    )


def summarise_gene_maps(
    scores_df: DataFrame, gene_maps: Sequence[GeneMap]
) -> DataFrame:
    """Count the score rows, map keys, (variant, gene) pairs, variants and genes for each gene map.

    Variants scored on the same accessions and transcripts always map to the same genes. Variant counts are
    pre-aggregated by that combination in one pass, so each map is applied only to the small aggregated result.
    """
    key_counts_df, (n_score_rows,) = materialize_with_metrics(
        scores_df.groupBy("chrom", "pos", "ref", "alt")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(uniprot_id, transcript_id))) AS keys"
            ),
            F.count("*").alias("n_rows"),
        )
        .groupBy("keys")
        .agg(F.count("*").alias("size"), F.sum("n_rows").alias("n_rows")),
        "zeroifnull(sum(n_rows))",
    )
    exploded_df = key_counts_df.selectExpr("keys", "size", "inline(keys)")

    def summarise(gene_map: GeneMap) -> DataFrame:
        n_map_keys = (
            None
            if gene_map.entries is None
            else gene_map.entries.select("map_key").distinct().count()
        )
        pairs_df = (
            gene_map.assign(exploded_df).select("keys", "size", "gene").distinct()
        )
        return pairs_df.withColumn(
            "gene_no", F.expr("row_number() OVER (PARTITION BY keys ORDER BY gene)")
        ).agg(
            F.lit(gene_map.route).alias("route"),
            F.lit(n_score_rows).cast("bigint").alias("n_score_rows"),
            F.lit(n_map_keys).cast("bigint").alias("n_map_keys"),
            F.expr("zeroifnull(sum(size)) AS n_pairs"),
            F.expr("zeroifnull(sum(size) FILTER (WHERE gene_no = 1)) AS n_variants"),
            F.count_distinct("gene").alias("n_genes"),
        )

    return reduce(DataFrame.union, map(summarise, gene_maps))


def profile_scores(scores_df: DataFrame, gene_map: GeneMap) -> DataFrame:
    """Return the score count, approximate distinct variant count and three approximate score quantiles per gene."""
    return (
        gene_map.assign(
            scores_df.where(
                "NOT isnan(am_pathogenicity) AND am_pathogenicity IS NOT NULL"
            )
        )
        .groupBy("gene")
        .agg(
            F.count("*").alias("n_scores"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(F.xxhash64("chrom", "pos", "ref", "alt"), 13)
            ).alias("n_variants"),
            F.percentile_approx("am_pathogenicity", [0.1, 0.5, 0.9], 1000).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS q10",
            "quantiles[1] AS q50",
            "quantiles[2] AS q90",
        )
    )
