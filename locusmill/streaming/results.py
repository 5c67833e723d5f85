"""Streaming tables that are updated as a study's result files arrive.

Neither query uses a watermark: late deliveries must always be processed, so state cannot be evicted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from locusmill.functions.probability import GENOME_WIDE_LOG10P
from locusmill.operators.results import (
    IS_ACCEPTED,
    IS_REJECTED,
    parse_slices,
    get_result_deliveries,
    slice_deliveries,
)
from locusmill.plans.merge import ResultStore
from locusmill.streaming.live_table import COMPACT_AFTER, StreamingUpsertTable, start


def start_results_stream(
    run_files: DataFrame,
    kinds: Sequence[str],
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge result files into the :class:`ResultStore` in ``folder`` as they arrive.

    The store skips deliveries it has already processed, so replaying a micro-batch after a failure is idempotent.
    """
    store = ResultStore(run_files.sparkSession, folder)

    def merge_batch(deliveries: DataFrame, _: int) -> None:
        store.merge(deliveries)
        store.compact(beyond=COMPACT_AFTER)

    return start(
        get_result_deliveries(run_files, kinds).writeStream.foreachBatch(merge_batch),
        folder,
        trigger_interval,
    )


class RunProgress:
    """Counts of deliveries, lines and significant results per arrival-time window, kind and phenotype."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "window_start timestamp, kind string, phenotype string, "
            "n_deliveries bigint, n_accepted bigint, n_rejected bigint, n_significant bigint"
        )
        self._table = StreamingUpsertTable(
            spark, folder, schema, ["window_start", "kind", "phenotype"]
        )

    def follow(
        self,
        run_files: DataFrame,
        window: str = "6 hours",
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        counts = (
            parse_slices(slice_deliveries(get_result_deliveries(run_files)))
            .groupBy(
                F.window("landed_at", window)["start"].alias("window_start"),
                "kind",
                "phenotype",
            )
            .agg(
                F.expr("count_if(line_no = 1) AS n_deliveries"),
                F.expr(f"count_if({IS_ACCEPTED}) AS n_accepted"),
                F.expr(f"count_if({IS_REJECTED}) AS n_rejected"),
                F.expr(
                    f"count_if(log10p > {GENOME_WIDE_LOG10P}D AND {IS_ACCEPTED}) AS n_significant"
                ),
            )
        )
        return self._table.follow(counts, trigger_interval)

    def current(self) -> DataFrame:
        return self._table.rows()
