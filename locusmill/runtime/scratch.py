"""Materialize intermediate results so that they survive executor loss.

All data is written to the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from locusmill.runtime.files import StoredPath, temporary_folder
from locusmill.runtime.session import setting_held

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. ``spark.checkpoint.dir`` is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or _create_local_folder())
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _create_local_folder() -> str:
    """Create a local temporary directory that is deleted on process exit."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="locusmill-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each query planned in this context as soon as the query finishes.

    Otherwise they remain until the next garbage collection, so a long job accumulates shuffle files from all
    its steps. The original session setting is restored when the last active context exits.
    """
    return setting_held(spark, SHUFFLE_CLEANUP_SETTING, "true")


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, for truncated lineage, column pruning and accurate size stats."""
    return _stored(frame)[0]


@contextmanager
def materialized_briefly(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit, so it is safe to use in every micro-batch."""
    materialized_df, path = _stored(frame)
    try:
        yield materialized_df
    finally:
        path.parent().discard()


def _stored(frame: DataFrame) -> tuple[DataFrame, StoredPath]:
    spark = frame.sparkSession
    temp_dir = temporary_folder(spark, get_shared_folder(spark))
    frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(temp_dir.location)
    return spark.read.schema(frame.schema).parquet(temp_dir.location), temp_dir


def materialize_with_metrics(
    frame: DataFrame, *aggregates: str
) -> tuple[DataFrame, tuple]:
    """Like :func:`materialize`, but also return the SQL ``aggregates`` observed during the write."""
    observation = Observation()
    df = materialize(
        frame.observe(
            observation,
            *(F.expr(aggregate).alias(aggregate) for aggregate in aggregates),
        )
    )
    return df, tuple(observation.get[aggregate] for aggregate in aggregates)


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, (n_rows,) = materialize_with_metrics(frame, "count(1)")
    return materialized_df, n_rows


def checkpointed(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame``, preserving its partitioning. Suitable for rows of packed matrices."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()
