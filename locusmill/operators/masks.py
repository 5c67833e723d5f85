"""Gene sets and masks: which annotated variants of a gene are tested together."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusmill.functions.identifiers import (
    chrom_from_id,
    id_pos,
    is_autosome,
    strip_chr,
)
from locusmill.functions.text import evaluate_once
from locusmill.runtime.scratch import materialize
from locusmill.runtime.sizing import (
    SORTED_ROWS,
    collect_with_limit,
    get_default_parallelism,
    num_chunks,
)

# Maps each mask name, in file order, to its annotation categories.
type Masks = dict[str, tuple[str, ...]]

MAX_MASKS = 1000
ALL = "ALL"


@dataclass(frozen=True)
class Dialect:
    """File format and chromosome naming conventions of an annotation family."""

    family: str
    separator: str
    autosomal: bool


# Score sets cover chromosomes "1" to "22"; interval sets cover all chromosomes and keep the "chr" prefix.
SCORE_DIALECT = Dialect("score", "\t", autosomal=True)
INTERVAL_DIALECT = Dialect("interval", " ", autosomal=False)


@dataclass(frozen=True)
class MaskBundle:
    """The annotations, sets and masks of a gene study. Chromosome names have no ``chr`` prefix.

    ``sets`` has ``gene``, ``chrom`` and ``start_pos``. ``listed`` has one row per set, ``variant_id`` and
    ``category`` (null for unannotated ids), and may contain duplicates. No row holds a full variant list.
    """

    sets: DataFrame
    listed: DataFrame
    masks: Masks

    @classmethod
    def from_annotations(
        cls, annotations: DataFrame, masks: Masks, dialect: Dialect
    ) -> MaskBundle:
        listed = with_variant_positions(annotations, dialect).withColumn(
            "chrom", strip_chr("chrom")
        )
        sets = listed.groupBy("gene", "chrom").agg(F.min("pos").alias("start_pos"))
        return cls(
            sets, listed.select("gene", "chrom", "variant_id", "category"), masks
        )

    def stored(self) -> MaskBundle:
        """Return a copy of the bundle with ``listed`` materialized for reuse."""
        return replace(self, listed=materialize(self.listed))


def with_variant_positions(annotations: DataFrame, dialect: Dialect) -> DataFrame:
    """Parse ``chrom`` and ``pos`` from each variant id, keeping only the chromosomes that the dialect covers."""
    chrom = (
        strip_chr(chrom_from_id("variant_id"))
        if dialect.autosomal
        else chrom_from_id("variant_id")
    )
    parsed = annotations.select(
        "*", evaluate_once(chrom).alias("chrom"), id_pos("variant_id").alias("pos")
    )
    return parsed.where(is_autosome("chrom")) if dialect.autosomal else parsed


def build_gene_sets(annotations: DataFrame, dialect: Dialect) -> DataFrame:
    """Return the minimum position and sorted, comma-separated distinct variant ids per (``gene``, ``chrom``).

    Ids that share a prefix up to the leading digits of their position are lexicographically adjacent. Each prefix
    group is sorted and concatenated in parallel, so even for a very large gene the final step only merges groups.
    """
    id_prefix = F.expr(
        "left(variant_id, length(substring_index(variant_id, ':', 2)) + 6)"
    ).alias("run")
    return (
        with_variant_positions(annotations, dialect)
        .groupBy("gene", "chrom", id_prefix)
        .agg(
            F.min("pos").alias("pos"),
            F.expr("array_join(sort_array(collect_set(variant_id)), ',') AS ids"),
        )
        .groupBy("gene", "chrom")
        .agg(
            F.min("pos").alias("start_pos"),
            F.expr(
                "array_join(sort_array(collect_list(struct(run, ids))).ids, ',') AS variant_list"
            ),
        )
    )


def find_non_autosomal_sets(annotations: DataFrame) -> DataFrame:
    """Return the non-autosomal (``gene``, ``chrom``) pairs, which the score dialect excludes."""
    sets = annotations.select(
        "gene", strip_chr(chrom_from_id("variant_id")).alias("chrom")
    )
    return sets.where(~is_autosome("chrom")).distinct()


def build_category_masks(annotations: DataFrame) -> Masks:
    """Build one mask per distinct category, in code point order."""
    categories = collect_with_limit(
        annotations.select("category").distinct(), MAX_MASKS, "annotation categories"
    )
    return {f"M_{category}": (category,) for (category,) in sorted(categories)}


def with_mask_names(annotated: DataFrame, masks: Masks) -> DataFrame:
    """Replace ``category`` with ``mask_name``, producing one row per mask that includes the category."""
    masks_by_category: dict[str, list[str]] = {}
    for name, categories in masks.items():
        for category in dict.fromkeys(categories):
            masks_by_category.setdefault(category, []).append(name)
    entries = (F.lit(part) for entry in masks_by_category.items() for part in entry)
    lookup = F.create_map(*entries).cast("map<string, array<string>>")
    return annotated.withColumn(
        "mask_name", F.explode(F.try_element_at(lookup, "category"))
    ).drop("category")


def count_sequenced(bundle: MaskBundle, variants: DataFrame) -> DataFrame:
    """Count the listed variant ids per set and mask, and how many of them match a sequenced variant."""
    # Size partitions by rows, not bytes: ids are small in the shuffle but large once exploded per mask in a task.
    n_rows = with_mask_names(bundle.listed, bundle.masks).count() + variants.count()
    n_partitions = max(
        get_default_parallelism(variants), num_chunks(n_rows, SORTED_ROWS.of(variants))
    )
    listed, ids = (
        df.repartition(n_partitions, "variant_id")
        for df in (bundle.listed, variants.select("variant_id"))
    )
    sequenced = ids.distinct().withColumn("sequenced", F.lit(True))
    return (
        with_mask_names(
            listed.join(sequenced.hint("shuffle_hash"), "variant_id", "left"),
            bundle.masks,
        )
        .distinct()
        .groupBy("gene", "chrom", "mask_name")
        .agg(F.count("*").alias("n_listed"), F.count("sequenced").alias("n_sequenced"))
    )


def with_overall_group(df: DataFrame) -> DataFrame:
    """Duplicate each row under the ``ALL`` category, adding a null row so that ``ALL`` exists even for empty input."""
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(ALL).alias("category")
    )
    exploded = df.withColumn("category", F.explode(F.array("category", F.lit(ALL))))
    return exploded.unionByName(placeholder, allowMissingColumns=True)


def summarise_annotations(annotations: DataFrame) -> DataFrame:
    """Return exact counts of annotations, variants and genes, per category and overall (``ALL``)."""
    return (
        with_overall_group(annotations)
        .groupBy("category")
        .agg(
            F.count("variant_id").alias("n_annotations"),
            F.count_distinct("variant_id").alias("n_variants"),
            F.count_distinct("gene").alias("n_genes"),
        )
    )
