"""Select the variants in each gene's masks and collapse them into genotype columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusmill.operators.association import DEFAULT_TEST_MAC, SparseColumns
from locusmill.operators.cohort import Cohort
from locusmill.operators.masks import MaskBundle, Masks, with_mask_names
from locusmill.operators.variant_qc import (
    RARE_VARIANT_FILTER,
    Genotypes,
    VariantFilter,
    on_chromosomes,
    with_frequencies,
)
from locusmill.runtime.joins import (
    VARIANT_ROW_BYTES,
    join_lookup,
    join_samples,
    join_variants,
)
from locusmill.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from locusmill.runtime.sizing import (
    BROADCAST_BYTES,
    CELL_CALLS,
    get_default_parallelism,
    num_chunks,
)

SET_KEY = ("gene", "chrom")
MASK_BIN_KEY = (*SET_KEY, "mask_name", "aaf_bin")
SINGLETON = "singleton"
# Column roles: a mask's burden or, for kernel tests, a single variant or the pooled ultra-rare variants.
BURDEN = "burden"
SINGLE = "single"
POOLED = "pooled"
# A variant set's columns are scored together, in one cluster per this many alleles across its masks and bins.
CLUSTER_ALLELES = 50_000
_ROW_AND_CALL_COUNT_EXPRS = ("count(1)", "zeroifnull(sum(n_calls))")


@dataclass(frozen=True)
class MaskRules:
    """Settings for selecting, binning and collapsing a mask's variants.

    Burden tests run for each of ``aaf_bins`` and for singletons. Kernel tests use variants with a frequency up to
    ``kernel_max_aaf``, and pool those with at most ``pool_mac`` minor alleles.
    """

    variant_filter: VariantFilter = RARE_VARIANT_FILTER
    aaf_bins: tuple[float, ...] = (0.001, 0.01)
    collapse: Literal["max", "sum"] = "max"
    test_mac: int = DEFAULT_TEST_MAC
    kernel_max_aaf: float = 0.01
    pool_mac: int = 10

    def __post_init__(self) -> None:
        if self.collapse not in ("max", "sum"):
            raise ValueError(f"collapse must be 'max' or 'sum', got {self.collapse!r}")
        if not all(0 < bound <= 1 for bound in (*self.aaf_bins, self.kernel_max_aaf)):
            raise ValueError("allele frequency bins must lie above 0 and at most at 1")

    @property
    def bin_labels(self) -> list[str]:
        return [SINGLETON, *map(bin_label, self.aaf_bins)]

    def with_kernel_bin(self) -> MaskRules:
        """Return a copy that also includes the frequency bin needed for kernel tests."""
        return replace(self, aaf_bins=(*self.aaf_bins, self.kernel_max_aaf))


def bin_label(bound: float) -> str:
    return repr(float(bound))


def mask_members(
    genotypes: Genotypes, cohort: Cohort, bundle: MaskBundle, rules: MaskRules
) -> DataFrame:
    """Return one row per set, mask, bin and variant, with its ``aaf`` and ``mac`` among the analysed samples.

    The variant filter is evaluated over all samples. ``passes_quantitative`` also applies the call-quality rules.
    """
    return members_and_calls(genotypes, cohort, bundle, rules)[0].drop("n_calls")


def members_and_calls(
    genotypes: Genotypes, cohort: Cohort, bundle: MaskBundle, rules: MaskRules
) -> tuple[DataFrame, DataFrame]:
    """Return :func:`mask_members` with stored call counts (``n_calls``), and the calls of the annotated variants.

    A single pass over those calls aggregates both all samples and the analysed samples. If selecting them requires
    shuffling the full calls table, they are materialized so that later steps do not repeat the shuffle.
    """
    in_any_mask = F.col("category").isin(
        list(
            {
                category
                for categories in bundle.masks.values()
                for category in categories
            }
        )
    )
    annotated, n_annotated = materialize_with_count(
        genotypes.variants.join(
            bundle.listed.where(in_any_mask), ["chrom", "variant_id"]
        )
    )
    calls = genotypes.only(annotated, n_annotated).calls
    if n_annotated * VARIANT_ROW_BYTES > BROADCAST_BYTES.of(calls):
        calls = materialize(calls)
    analysed = cohort.table.selectExpr("sample_idx", "true AS analysed")
    samples = join_lookup(
        genotypes.samples.select("sample_idx"),
        analysed,
        "sample_idx",
        cohort.size,
        how="left",
    )
    n_samples = cohort.size + sum(cohort.excluded.values())
    variant_counts = (
        join_samples(calls, samples, n_samples)
        .groupBy("variant_idx")
        .agg(
            F.expr("count(*) AS n_calls"),
            F.expr("zeroifnull(sum(dosage)) AS ac"),
            F.expr("count_if(dosage IS NULL) AS n_missing"),
            F.expr("zeroifnull(sum(dosage) FILTER (WHERE analysed)) AS analysed_ac"),
            F.expr("count_if(analysed AND dosage IS NULL) AS analysed_missing"),
        )
    )
    passing_variants = (
        with_frequencies(
            join_lookup(annotated, variant_counts, "variant_idx", n_annotated),
            n_samples,
        )
        .where(rules.variant_filter.holds())
        .withColumn(
            "passes_quantitative", rules.variant_filter.with_call_quality().holds()
        )
        .withColumns(
            {"ac": F.col("analysed_ac"), "n_missing": F.col("analysed_missing")}
        )
    )
    bin_exprs = [
        f"if(aaf <= {bin_label(bound)}D, '{bin_label(bound)}', NULL)"
        for bound in sorted({*rules.aaf_bins})
    ]
    bin_exprs.append(f"if(mac = 1, '{SINGLETON}', NULL)")
    member_cols = ("variant_idx", "aaf", "mac", "passes_quantitative", "n_calls")
    polymorphic_variants = with_frequencies(passing_variants, cohort.size).where(
        "mac > 0"
    )
    members = (
        with_mask_names(
            polymorphic_variants.select(*SET_KEY, "category", *member_cols),
            bundle.masks,
        )
        .distinct()
        .withColumn("aaf_bin", F.expr(f"explode(array({', '.join(bin_exprs)}))"))
        .where("aaf_bin IS NOT NULL")
        .select(*MASK_BIN_KEY, *member_cols)
    )
    return members, calls


def _n_calls_sql(members: DataFrame) -> str:
    """Return SQL for a variant's stored call count, including missing calls. Falls back to ``mac`` if unavailable."""
    return "n_calls" if "n_calls" in members.columns else "mac AS n_calls"


def collapse_calls(
    calls: DataFrame,
    membership: DataFrame,
    n_memberships: int,
    n_calls: int,
    keys: Sequence[str],
) -> DataFrame:
    """Compute ``max_dosage`` and ``sum_dosage`` per set, ``keys`` and sample over each group's ``n_variants`` members.

    Both are null only if every member's call is missing. Zero dosages are omitted. Each call is shuffled once per
    set, partitioned by set and sample, and only then exploded to the set's groups. Spark would size the partitions
    before that fan-out, so the partition count is derived from ``n_calls``, the total calls across all memberships.
    """
    groups = F.collect_set(F.struct(*keys, "n_variants")).alias("groups")
    variant_groups = membership.groupBy(*SET_KEY, "variant_idx").agg(groups)
    return (
        join_variants(calls, variant_groups, n_memberships, row_bytes=96)
        .repartition(
            max(
                get_default_parallelism(calls),
                num_chunks(n_calls, CELL_CALLS.of(calls)),
            ),
            *SET_KEY,
            "sample_idx",
        )
        .select(*SET_KEY, "sample_idx", "dosage", F.inline("groups"))
        .groupBy(*SET_KEY, *keys, "n_variants", "sample_idx")
        .agg(
            F.max("dosage").alias("max_dosage"),
            F.sum("dosage").alias("sum_dosage"),
            F.count("*").alias("n_calls"),
        )
        .where("coalesce(max_dosage > 0, n_calls = n_variants)")
        .select(*SET_KEY, *keys, "sample_idx", "max_dosage", "sum_dosage")
    )


def burden_dosages(calls: DataFrame, members: DataFrame, cohort: Cohort) -> DataFrame:
    """Compute each analysed sample's burden genotype for every set, mask and bin."""
    members = members.selectExpr(*MASK_BIN_KEY, "variant_idx", _n_calls_sql(members))
    members, (n_members, n_calls) = materialize_with_metrics(
        members, *_ROW_AND_CALL_COUNT_EXPRS
    )
    bin_sizes = members.groupBy(*MASK_BIN_KEY).agg(F.count("*").alias("n_variants"))
    analysed_calls = join_samples(
        calls, cohort.table.select("sample_idx"), cohort.size, "left_semi"
    )
    members_with_sizes = join_lookup(
        members, bin_sizes, MASK_BIN_KEY, n_members, "variant_idx"
    )
    return collapse_calls(
        analysed_calls, members_with_sizes, n_members, n_calls, ["mask_name", "aaf_bin"]
    )


@dataclass(frozen=True)
class GeneColumns:
    """Collapsed genotypes, materialized once and reused for all traits.

    ``index`` maps each mask, bin and role to a ``column_id``, and ``membership`` does the same for each of their
    variants. Within a set, entries with the same variants are deduplicated to one column.
    """

    index: DataFrame
    membership: DataFrame
    genotypes: SparseColumns
    rules: MaskRules

    @classmethod
    def collapse(
        cls, calls: DataFrame, members: DataFrame, rules: MaskRules, for_kernels: bool
    ) -> GeneColumns:
        """Collapse calls into genotype columns. For kernel tests, ``members`` must include the kernel bin."""
        role_exprs = [f"struct('{BURDEN}' AS role, 0L AS member)"]
        if for_kernels:
            single_expr = f"struct('{SINGLE}' AS role, variant_idx AS member)"
            role_exprs.append(
                f"if(mac > {rules.pool_mac}, {single_expr}, struct('{POOLED}' AS role, 0L AS member))"
            )
        member_cols = ("variant_idx", "mac", _n_calls_sql(members))
        membership = members.selectExpr(
            *MASK_BIN_KEY, *member_cols, f"inline(array({', '.join(role_exprs)}))"
        ).where(f"role = '{BURDEN}' OR aaf_bin = '{bin_label(rules.kernel_max_aaf)}'")
        membership, (n_memberships, n_calls) = materialize_with_metrics(
            membership, *_ROW_AND_CALL_COUNT_EXPRS
        )
        entry_key = [*MASK_BIN_KEY, "role", "member"]
        entries = membership.groupBy(entry_key).agg(
            F.expr("count(*) AS n_variants"),
            F.expr("bit_xor(xxhash64(variant_idx)) AS signature"),
            F.expr(
                f"role = '{BURDEN}' AND {rules.collapse == 'sum'} AND count(*) > 1 AS summed"
            ),
        )
        allele_counts = membership.groupBy(*SET_KEY).agg(
            F.sum("mac").alias("set_alleles")
        )
        dedup_window = Window.partitionBy(*SET_KEY, "n_variants", "signature", "summed")
        index, n_entries = materialize_with_count(
            join_lookup(entries, allele_counts, SET_KEY, n_memberships, "member")
            .withColumn("column_id", F.min(F.xxhash64(*entry_key)).over(dedup_window))
            .drop("signature")
        )

        indexed_members = join_lookup(
            membership.drop("n_calls"),
            index,
            entry_key,
            n_entries,
            "variant_idx",
            row_bytes=192,
        )
        cluster = F.expr(
            f"hash({', '.join(SET_KEY)}, pmod(column_id, 1 + set_alleles div {CLUSTER_ALLELES}))"
        )
        clustered_members = indexed_members.withColumn("cluster", cluster)
        keys = ["column_id", "cluster", "summed"]
        dosages = collapse_calls(
            calls, clustered_members, n_memberships, n_calls, keys
        ).selectExpr(
            "column_id",
            "chrom",
            "sample_idx",
            "if(summed, int(sum_dosage), max_dosage) AS dosage",
            "cluster",
        )
        return cls(
            index,
            indexed_members,
            SparseColumns(*materialize_with_count(dosages), n_entries),
            rules,
        )

    def on_chromosomes(self, chromosomes: Sequence[str]) -> GeneColumns:
        calls = replace(
            self.genotypes, calls=on_chromosomes(self.genotypes.calls, chromosomes)
        )
        return replace(
            self, index=on_chromosomes(self.index, chromosomes), genotypes=calls
        )


def estimate_carriers(
    genotypes: Genotypes, annotations: DataFrame, masks: Masks
) -> DataFrame:
    """Return the exact ``n_alleles`` and a HyperLogLog estimate of the distinct ``n_carriers`` per gene and mask.

    One sketch is built per gene and combination of masks, and only the sketches are replicated to each mask.
    """
    in_masks = with_mask_names(
        annotations.join(genotypes.variants, "variant_id"), masks
    )
    members = in_masks.groupBy("variant_idx", "gene").agg(
        F.sort_array(F.collect_set("mask_name")).alias("masks")
    )
    return (
        genotypes.calls_of_samples()
        .where("dosage > 0")
        .join(members, "variant_idx")
        .groupBy("gene", "masks")
        .agg(
            F.sum("dosage").alias("n_alleles"),
            F.hll_sketch_agg("sample_idx", 13).alias("carriers"),
        )
        .withColumn("mask_name", F.explode("masks"))
        .groupBy("gene", "mask_name")
        .agg(
            F.sum("n_alleles").alias("n_alleles"),
            F.hll_sketch_estimate(F.hll_union_agg("carriers")).alias("n_carriers"),
        )
    )
