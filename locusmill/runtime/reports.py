"""Reporting of job metrics and warnings."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from locusmill.runtime.files import StoredPath

LOG = logging.getLogger("locusmill")


@dataclass(frozen=True)
class JobResult:
    """A job's main output table and its reported metrics."""

    table: DataFrame
    report: dict[str, Any]


def write_report(
    spark: SparkSession, out_dir: str, report_name: str, **metrics: Any
) -> dict[str, Any]:
    """Log ``metrics`` and write them as timestamped JSON under ``<out_dir>/reports``, preserving earlier reports."""
    LOG.info("%s: %s", report_name, metrics)
    file_name = f"{report_name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}.json"
    StoredPath(spark, f"{out_dir}/reports/{file_name}").write_text(
        json.dumps(metrics, indent=2) + "\n"
    )
    return metrics


def warn_if_any(count: int, description: str) -> None:
    if count:
        LOG.warning("%d %s", count, description)
