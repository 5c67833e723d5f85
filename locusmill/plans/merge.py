"""Merge summary statistics files into one table, in a single batch or incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from locusmill.operators.results import (
    IS_ACCEPTED,
    IS_REJECTED,
    MERGED_COLUMNS,
    parse_slices,
    slice_deliveries,
)
from locusmill.runtime.commits import CommittedFolder
from locusmill.runtime.files import published
from locusmill.runtime.parallel import run_concurrently
from locusmill.runtime.reports import JobResult, warn_if_any, write_report
from locusmill.runtime.scratch import materialized_briefly

# Each trait's slices are salted across this many tasks. Large partitions are split further.
PARSERS_PER_TRAIT = 16

_DELIVERY_KEY = ["file_path", "landed_at"]
_DELIVERY_SCHEMA = "file_path string, landed_at timestamp"
_LINE_SCHEMA = (
    f"{_DELIVERY_SCHEMA}, line_no bigint, kind string, chrom string, pos bigint, id string, allele0 string, "
    "allele1 string, a1freq double, a1freq_cases double, a1freq_controls double, n bigint, n_cases bigint, "
    "n_controls bigint, test string, beta double, se double, chisq double, log10p double, extra string, "
    "phenotype string"
)


def merge_results(slices: DataFrame, kind: str, out_dir: str) -> JobResult:
    """Write the accepted lines of one result kind to ``<out_dir>/results.parquet``, partitioned by phenotype.

    ``slices`` come from a table of deliveries or from a directory of gzip files.
    """
    spark = slices.sparkSession
    path = f"{out_dir}/results.parquet"
    accepted, metrics = _parse_with_metrics(slices)
    merged = accepted.select(*MERGED_COLUMNS[kind])
    with published(spark, path) as staging:
        merged.write.parquet(staging.location, partitionBy="phenotype")
    return JobResult(
        spark.read.schema(merged.schema).parquet(path), _report(spark, out_dir, metrics)
    )


class ResultStore:
    """A persistent table of the accepted lines from each result file's latest delivery.

    A merge writes only new deliveries, in one atomic commit, so its cost does not grow with the number of stored
    lines and an interrupted merge leaves the previous state intact. Readers skip superseded deliveries.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._folder = CommittedFolder(spark, root)

    def merge(self, deliveries: DataFrame) -> dict[str, int]:
        """Upsert result file deliveries, which may arrive out of order. Stale and duplicate deliveries are ignored."""
        incoming = deliveries.groupBy("file_path").agg(
            F.max("landed_at").alias("landed_at")
        )
        existing = self._current().withColumnRenamed("landed_at", "held")
        newer = (
            incoming.join(existing, "file_path", "left")
            .where("held IS NULL OR landed_at > held")
            .select(_DELIVERY_KEY)
        )
        with materialized_briefly(newer) as new_keys:
            if new_keys.isEmpty():
                return {"accepted_lines": 0, "rejected_lines": 0}
            accepted, metrics = _parse_with_metrics(
                slice_deliveries(deliveries.join(new_keys, _DELIVERY_KEY, "left_semi"))
            )
            self._commit(new_keys, accepted, replaces_all=False)
        return _report(self._folder.spark, self._folder.root, metrics)

    def lines(self) -> DataFrame:
        """Return one row per accepted line, with its file, delivery time and line number."""
        return (
            self._folder.read("lines", _LINE_SCHEMA)
            .drop("commit")
            .join(self._current(), _DELIVERY_KEY, "left_semi")
        )

    def last_line_per_id(self, *columns: str) -> DataFrame:
        """Deduplicate by (``file_path``, ``id``), keeping ``columns`` from the last line for each key."""
        last_line = F.max_by(F.struct(*columns), "line_no").alias("last")
        return (
            self.lines()
            .groupBy("file_path", "id")
            .agg(last_line)
            .select("file_path", "id", "last.*")
        )

    def compact(self, beyond: int = 1) -> None:
        """Compact the current lines into a single commit if there are more than ``beyond`` commits."""
        if len(self._folder.commits()) > beyond:
            self._commit(
                self._current(),
                self.lines().hint("rebalance", "phenotype"),
                replaces_all=True,
            )
            self._folder.discard_superseded("deliveries", "lines")

    def _current(self) -> DataFrame:
        deliveries = self._folder.read("deliveries", _DELIVERY_SCHEMA)
        return deliveries.groupBy("file_path").agg(
            F.max("landed_at").alias("landed_at")
        )

    def _commit(
        self, deliveries: DataFrame, lines: DataFrame, replaces_all: bool
    ) -> None:
        lines = lines.select(StructType.fromDDL(_LINE_SCHEMA).names)
        with self._folder.commit(replaces_all) as commit:
            run_concurrently(
                self._folder.spark,
                lambda: deliveries.write.parquet(commit.path("deliveries")),
                lambda: lines.write.parquet(
                    commit.path("lines"), partitionBy="phenotype"
                ),
            )


def _parse_with_metrics(slices: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the accepted lines, clustered by phenotype for writing, and line count metrics populated by the write."""
    metrics = Observation()
    salted = slices.withColumn(
        "salt", F.expr(f"pmod(hash(file_path, first_no), {PARSERS_PER_TRAIT})")
    )
    parsed = parse_slices(salted.hint("rebalance", "phenotype", "salt")).observe(
        metrics,
        F.expr(f"count_if({IS_ACCEPTED}) AS accepted_lines"),
        F.expr(f"count_if({IS_REJECTED}) AS rejected_lines"),
    )
    return parsed.where(IS_ACCEPTED), metrics


def _report(spark: SparkSession, out_dir: str, metrics: Observation) -> dict[str, int]:
    warn_if_any(
        metrics.get["rejected_lines"], "result lines are damaged and were left out"
    )
    return write_report(spark, out_dir, "merge", **metrics.get)
