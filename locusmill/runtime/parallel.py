"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENCY = 8


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run ``actions`` concurrently under the caller's job group and tags, and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENCY) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_concurrently_if(
    is_small: bool, spark: SparkSession, *actions: Callable[[], Any]
) -> list[Any]:
    """Run small actions concurrently. Large ones run sequentially, as each saturates the cluster and needs disk."""
    return (
        run_concurrently(spark, *actions)
        if is_small
        else [action() for action in actions]
    )
