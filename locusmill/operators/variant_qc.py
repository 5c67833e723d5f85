"""Allele counts for sequenced variants, and the QC filters that select variants for testing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusmill.operators.intervals import join_coverage, join_intervals
from locusmill.runtime.joins import join_samples, join_variants

CALL_COLUMNS = ("variant_idx", "sample_idx", "dosage")


@dataclass(frozen=True)
class Genotypes:
    """A sparse matrix of ``variants`` by ``samples``.

    ``stored_calls`` has ``CALL_COLUMNS``. An absent row means dosage 0 and a null dosage means a missing call. Calls
    with no match in ``variants`` or ``samples`` are ignored. If the calls also have ``chrom`` and ``pos`` columns,
    as they do in a genotype store, chromosome and region filters are pushed down to prune files.
    """

    variants: DataFrame
    samples: DataFrame
    stored_calls: DataFrame

    @property
    def calls(self) -> DataFrame:
        return self.stored_calls.select(*CALL_COLUMNS)

    @cached_property
    def n_samples(self) -> int:
        return self.samples.count()

    def where(self, condition: Column) -> Genotypes:
        """Filter variants by a condition on ``chrom`` and ``pos``."""
        has_locus_columns = {"chrom", "pos"} <= set(self.stored_calls.columns)
        calls = (
            self.stored_calls.where(condition)
            if has_locus_columns
            else self.stored_calls
        )
        return Genotypes(self.variants.where(condition), self.samples, calls)

    def on_chromosomes(self, chromosomes: Sequence[str]) -> Genotypes:
        return self.where(F.col("chrom").isin(list(chromosomes)))

    def only(self, variants: DataFrame, n_variants: int) -> Genotypes:
        """Restrict to ``variants`` (``n_variants`` rows), filtering calls with a semi-join before any aggregation."""
        calls = join_variants(
            self.stored_calls, variants.select("variant_idx"), n_variants, "left_semi"
        )
        return Genotypes(variants, self.samples, calls)

    def calls_of_samples(self) -> DataFrame:
        return join_samples(
            self.calls, self.samples.select("sample_idx"), self.n_samples, "left_semi"
        )


@dataclass(frozen=True)
class VariantFilter:
    """Filter criteria on a variant's record and on the output of :func:`compute_allele_statistics`."""

    min_mac: int = 0
    max_maf: float | None = None
    max_missing_rate: float | None = None
    passing_only: bool = False
    biallelic_only: bool = False
    snps_only: bool = False

    def holds(self) -> Column:
        """Return a non-null boolean column that is true for variants that meet all criteria."""
        rules = {
            f"mac >= {self.min_mac}": True,
            f"maf <= {self.max_maf}D": self.max_maf is not None,
            f"missing_rate <= {self.max_missing_rate}D": self.max_missing_rate
            is not None,
            "coalesce(filter_status, '.') IN ('.', 'PASS')": self.passing_only,
            "alt != '.' AND NOT contains(alt, ',')": self.biallelic_only,
            "length(ref) = 1 AND alt NOT RLIKE '[^,]{2}'": self.snps_only,
        }
        return F.expr(
            f"({' AND '.join(rule for rule, enabled in rules.items() if enabled)}) IS TRUE"
        )

    def with_call_quality(self) -> VariantFilter:
        """Return a copy that also requires a low missing rate, a passing filter status and a biallelic site."""
        return replace(
            self, max_missing_rate=0.05, passing_only=True, biallelic_only=True
        )

    def strict(self) -> VariantFilter:
        return replace(self.with_call_quality(), snps_only=True)


SINGLE_VARIANT_FILTER = VariantFilter(min_mac=10)
RARE_VARIANT_FILTER = VariantFilter(min_mac=2, max_maf=0.01)


def on_chromosomes(variants: DataFrame, chromosomes: Sequence[str]) -> DataFrame:
    return variants.where(F.col("chrom").isin(list(chromosomes)))


def in_region(chrom: str, start_pos: int, end_pos: int) -> Column:
    """Return a predicate for rows within the inclusive bounds. It can be pushed down to prune files."""
    return (F.col("chrom") == chrom) & F.col("pos").between(start_pos, end_pos)


def assign_chunks(variants: DataFrame, regions: DataFrame) -> DataFrame:
    """Join each variant to every region that contains it. Regions have inclusive bounds and may overlap."""
    return join_intervals(
        variants, regions.selectExpr("*", "start_pos AS first", "end_pos AS last")
    )


def assign_chunks_by_fileset(records: DataFrame, regions: DataFrame) -> DataFrame:
    """Like :func:`assign_chunks`, with ``fileset`` as an additional join key."""
    keyed_dfs = (
        df.withColumn("chrom", F.struct("fileset", "chrom")).drop("fileset")
        for df in (records, regions)
    )
    return assign_chunks(*keyed_dfs).withColumns(
        {name: F.col("chrom")[name] for name in ("fileset", "chrom")}
    )


def filter_to_regions(variants: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the variants that fall in at least one region, without duplicating them where regions overlap."""
    return join_coverage(
        variants,
        regions.selectExpr("chrom", "start_pos AS first", "end_pos AS last"),
        [],
    )


def count_dosages(calls: DataFrame, key: str) -> DataFrame:
    """Count the calls per ``key`` with dosage 1 (``n_het``), 2 (``n_hom_alt``) and null (``n_missing``)."""
    return calls.groupBy(key).agg(
        F.expr("count_if(dosage = 1) AS n_het"),
        F.expr("count_if(dosage = 2) AS n_hom_alt"),
        F.expr("count_if(dosage IS NULL) AS n_missing"),
    )


def compute_allele_statistics(genotypes: Genotypes) -> DataFrame:
    """Compute ``n_called``, ``ac``, ``aaf``, ``mac``, ``maf`` and ``missing_rate`` for every variant.

    Variants with no carriers are included.
    """
    counts = (
        genotypes.calls_of_samples()
        .groupBy("variant_idx")
        .agg(
            F.sum("dosage").alias("ac"), F.expr("count_if(dosage IS NULL) AS n_missing")
        )
    )
    variants_with_counts = genotypes.variants.join(
        counts, "variant_idx", "left"
    ).fillna(0, ["ac", "n_missing"])
    return with_frequencies(variants_with_counts, genotypes.n_samples)


def with_frequencies(counts: DataFrame, n_samples: int) -> DataFrame:
    """Add the statistics derived from each variant's ``ac`` and ``n_missing`` among ``n_samples`` diploid samples."""
    n_called_expr = f"({n_samples}L - n_missing)"
    mac_expr = f"least(ac, 2 * {n_called_expr} - ac)"
    derived_columns = {
        "n_called": n_called_expr,
        "aaf": f"try_divide(ac, 2 * {n_called_expr})",
        "mac": mac_expr,
        "maf": f"try_divide({mac_expr}, 2 * {n_called_expr})",
        "missing_rate": f"try_divide(n_missing, {n_samples}L)",
    }
    return counts.withColumns(
        {name: F.expr(expr) for name, expr in derived_columns.items()}
    )
