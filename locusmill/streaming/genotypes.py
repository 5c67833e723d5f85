"""Streaming tables that are updated as a cohort is sequenced."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from locusmill.functions.identifiers import DEFAULT_ID_PREFIX
from locusmill.operators.links import HIT_TABLE, interval_hits
from locusmill.operators.variant_qc import (
    SINGLE_VARIANT_FILTER,
    VariantFilter,
    count_dosages,
    on_chromosomes,
    with_frequencies,
)
from locusmill.runtime.joins import join_samples
from locusmill.streaming.live_table import StreamingUpsertTable, start

# Before writing, each chromosome's annotations are repartitioned by position ranges of this many bases.
WRITE_RANGE_SIZE = 1 << 22


class AlleleCounts:
    """Streaming call counts by variant and dosage. State is three counters per variant, regardless of call volume."""

    def __init__(
        self, spark: SparkSession, folder: str, variants: DataFrame, samples: DataFrame
    ):
        schema = "variant_idx bigint, n_het bigint, n_hom_alt bigint, n_missing bigint"
        self._table = StreamingUpsertTable(spark, folder, schema, ["variant_idx"])
        self._variants, self._samples = variants, samples

    def follow(
        self, calls: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        cohort_calls = join_samples(
            calls,
            self._samples.select("sample_idx"),
            self._samples.count(),
            "left_semi",
        )
        return self._table.follow(
            count_dosages(cohort_calls, "variant_idx"), trigger_interval
        )

    def current(
        self, variant_filter: VariantFilter = SINGLE_VARIANT_FILTER
    ) -> DataFrame:
        """Return the current counts. The large variants table is joined on read, not in every micro-batch."""
        counts = self._table.rows()
        allele_counts = counts.join(self._variants, "variant_idx").withColumn(
            "ac", F.expr("n_het + 2 * n_hom_alt")
        )
        variant_stats = with_frequencies(allele_counts, self._samples.count())
        return variant_stats.select(
            *counts.columns, "ac", "mac", variant_filter.holds().alias("testable")
        )


class RegulatoryAnnotations:
    """Enhancer annotations for incoming variants, written exactly once to Parquet partitioned by chromosome."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def follow(
        self,
        variants: DataFrame,
        intervals: DataFrame,
        chromosomes: Sequence[str],
        id_prefix: str = DEFAULT_ID_PREFIX,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        hits = interval_hits(
            on_chromosomes(variants, chromosomes), intervals, id_prefix
        )
        hits = hits.repartition("chrom", F.expr(f"pos div {WRITE_RANGE_SIZE}"))
        writer = (
            hits.writeStream.format("parquet")
            .partitionBy("chrom")
            .option("path", f"{self._folder}/annotations")
        )
        return start(writer, self._folder, trigger_interval)

    def annotations(self) -> DataFrame:
        return self._spark.read.schema(HIT_TABLE).parquet(f"{self._folder}/annotations")

    def sets(self) -> DataFrame:
        """Return the current variant count and position range per gene, chromosome and category."""
        return (
            self.annotations()
            .groupBy("gene", "chrom", "category")
            .agg(
                F.count("*").alias("n_variants"),
                F.min("pos").alias("first_pos"),
                F.max("pos").alias("last_pos"),
            )
        )
