"""Build a SparkSession with the recommended configuration. The library also works with any other session."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A study has a few hundred distinct stages, and repeats many of them.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if this adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# In local mode, inputs are small and files are cheap to open, so smaller partitions keep all cores busy.
LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Local tasks are short, so zeroing large memory pages, loopback TCP and checksum files would dominate runtime.
    "spark.buffer.pageSize": "2m",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}

# Per (session, setting): the reference count of :func:`setting_held` contexts across threads, and the original value.
_holders: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}
_holders_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave ``master`` unset under ``spark-submit``."""
    local_settings = LOCAL_SETTINGS if (master or "").startswith("local") else {}
    merged_settings = {**RECOMMENDED_SETTINGS, **local_settings, **(settings or {})}
    builder = SparkSession.builder.appName("locusmill").config(map=merged_settings)
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting_held(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring the original value when the last active context exits."""
    key = spark, name
    with _holders_lock:
        if key not in _holders:
            _original_settings[key] = spark.conf.get(name, None)
            spark.conf.set(name, value)
        _holders[key] += 1
    try:
        yield
    finally:
        with _holders_lock:
            _holders[key] -= 1
            if not _holders[key]:
                del _holders[key]
                if (original_value := _original_settings.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)
