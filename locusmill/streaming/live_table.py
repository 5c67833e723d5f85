"""Start streaming queries and upsert their output into persistent tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from locusmill.runtime.commits import CommittedFolder

# Compact a table once it exceeds this many commits, to keep reads cheap.
COMPACT_AFTER = 32


def start(
    writer: DataStreamWriter, folder: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``folder`` and resumes from there on restart.

    With a ``trigger_interval`` such as ``'1 minute'``, run until stopped; otherwise process available data and stop.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


class StreamingUpsertTable:
    """A table of the latest row per key of a streaming aggregation. Each micro-batch writes only changed rows."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        self._stored = CommittedFolder(spark, folder)
        self._schema = schema
        self._keys = list(keys)
        self._values = [
            name for name in StructType.fromDDL(schema).names if name not in keys
        ]

    def follow(self, agg_df: DataFrame, trigger_interval: str | None) -> StreamingQuery:
        return start(
            agg_df.writeStream.outputMode("update").foreachBatch(self._update),
            self._stored.root,
            trigger_interval,
        )

    def rows(self) -> DataFrame:
        versions = self._stored.read("rows", self._schema)
        latest = F.max_by(F.struct(*self._values), "commit").alias("latest")
        return versions.groupBy(self._keys).agg(latest).select(*self._keys, "latest.*")

    def _update(self, batch_df: DataFrame, _: int) -> None:
        """Upsert a micro-batch. Rows hold totals, not increments, so replay after a failure is idempotent."""
        with self._stored.commit() as commit:
            batch_df.write.parquet(commit.path("rows"))
        if len(self._stored.commits()) > COMPACT_AFTER:
            with self._stored.commit(replaces_all=True) as commit:
                self.rows().write.parquet(commit.path("rows"))
            self._stored.discard_superseded("rows")
