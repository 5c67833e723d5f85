"""Helpers for running NumPy code on Arrow batches.

Executor-side functions yield plain dicts of columns. A scalar becomes a constant column and a matrix becomes
an array column. Matrices that are only read by tasks are serialized into a single binary column.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from locusmill.runtime.session import setting_held
from locusmill.runtime.sizing import get_default_parallelism, num_chunks

type Output = Iterable[dict[str, Any]]

# Maximum number of groups that one task processes sequentially.
GROUPS_PER_TASK = 16
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH_SIZE = "2m"


class Prepartitioned(NamedTuple):
    """A DataFrame that is already partitioned by its group key."""

    rows: DataFrame


def pack(value: Any) -> bytes:
    return pickle.dumps(value, protocol=5)


def unpacked(rows: pa.Table | pa.RecordBatch) -> Iterator[Any]:
    """Lazily deserialize the values in the ``packed`` column."""
    return (pickle.loads(cell.as_buffer()) for cell in rows["packed"])


def to_vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column to a NumPy vector. Numeric nulls become NaN."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return to_vector(pc.list_flatten(column)).reshape(len(column), width)


def empty_array() -> Column:
    """Return an empty array to use instead of null. Spark's Arrow writer is quadratic in consecutive null arrays."""
    return F.array().cast("array<double>")


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size within this context so that large rows reach Python one or two at a time.

    Spark defaults to 64 MB batches, and a worker holds several at once. An explicit session setting takes precedence.
    """
    return setting_held(
        spark,
        BATCH_BYTES_SETTING,
        spark.conf.get(BATCH_BYTES_SETTING, None) or SMALL_BATCH_SIZE,
    )


def iter_consecutive_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield one table per group of consecutive rows with the same ``key``, across batch boundaries."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            bounds = [
                0,
                *np.flatnonzero(np.diff(to_vector(batch[key]))) + 1,
                len(batch),
            ]
            yield from (
                batch.slice(start, end - start) for start, end in pairwise(bounds)
            )

    for _, group_slices in groupby(
        iter_slices(), lambda batch_slice: batch_slice[key][0].as_py()
    ):
        yield pa.Table.from_batches(group_slices)


def map_batches(
    frame: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Output], schema: str
) -> DataFrame:
    """Apply ``func`` to the batches of each partition."""
    arrow_schema = to_arrow_schema(spark_schema := StructType.fromDDL(schema))
    return frame.mapInArrow(
        lambda batches: _as_batches(func(batches), arrow_schema), spark_schema
    )


def map_groups(
    frame: DataFrame | Prepartitioned,
    key: str,
    groups: int,
    func: Callable[[int, pa.Table], Output],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group, distributing groups evenly across tasks. Keys must be in ``range(groups)``."""
    arrow_schema = to_arrow_schema(spark_schema := StructType.fromDDL(schema))

    def apply(group_key, rows):
        return pa.Table.from_batches(
            _as_batches(func(group_key[0].as_py(), rows), arrow_schema), arrow_schema
        )

    return _group_by_key(frame, key, groups).applyInArrow(apply, spark_schema)


def stream_groups(
    frame: DataFrame,
    key: str,
    groups: int,
    func: Callable[[int, Iterator[Any]], Output],
    schema: str,
    per_task: int = GROUPS_PER_TASK,
) -> DataFrame:
    """Like :func:`map_groups`, but ``func`` iterates over a group's ``packed`` values without materializing the group.

    A batch may span all the groups in its task, so use a low ``per_task`` for large groups.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Output:
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch[key].to_pylist(), unpacked(batch), strict=True)
        )
        for group_id, group_pairs in groupby(pairs, itemgetter(0)):
            yield from func(group_id, map(itemgetter(1), group_pairs))

    return map_batches(
        _repartition_by_group(frame, key, groups, per_task).sortWithinPartitions(key),
        process_partition,
        schema,
    )


def map_cogroups(
    left: DataFrame | Prepartitioned,
    right: DataFrame,
    key: str,
    groups: int,
    func: Callable[[int, pa.Table, pa.Table], Output],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two cogrouped DataFrames. Either side of a group may be empty."""
    arrow_schema = to_arrow_schema(spark_schema := StructType.fromDDL(schema))

    def apply(group_key, left_rows, right_rows):
        return pa.Table.from_batches(
            _as_batches(
                func(group_key[0].as_py(), left_rows, right_rows), arrow_schema
            ),
            arrow_schema,
        )

    return (
        _group_by_key(left, key, groups)
        .cogroup(_group_by_key(right, key, groups))
        .applyInArrow(apply, spark_schema)
    )


def choose_task_count(
    frame: DataFrame, groups: int, per_task: int = GROUPS_PER_TASK
) -> int:
    """Return a task count high enough to saturate the cluster and bound each task's input.

    The minimum is two, because Spark would reshuffle a single partition before a cogroup.
    """
    return max(
        2, min(groups, get_default_parallelism(frame)), num_chunks(groups, per_task)
    )


@contextmanager
def dealt_once(frame: DataFrame, key: str, groups: int) -> Iterator[Prepartitioned]:
    """Repartition by group key once and persist the result for reuse across several passes.

    Partitions are cached on executor disks. If an executor is lost, its partitions are recomputed from ``frame``.
    """
    partitioned = _repartition_by_group(frame, key, groups).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        partitioned.write.format("noop").mode("append").save()
        yield Prepartitioned(partitioned)
    finally:
        partitioned.unpersist()


def _group_by_key(
    frame: DataFrame | Prepartitioned, key: str, groups: int
) -> GroupedData:
    return (
        frame.rows
        if isinstance(frame, Prepartitioned)
        else _repartition_by_group(frame, key, groups)
    ).groupBy(key)


def _repartition_by_group(
    frame: DataFrame, key: str, groups: int, per_task: int = GROUPS_PER_TASK
) -> DataFrame:
    """Repartition by ``key``. A fixed count stops Spark from coalescing small but compute-heavy partitions."""
    aliased = frame.selectExpr(
        f"int({key}) AS {key}",
        *(f"{name} AS {name}" for name in frame.columns if name != key),
    )
    return aliased.repartitionById(choose_task_count(frame, groups, per_task), key)


def _as_batches(output: Output, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for columns in output:
        values = [columns[name] for name in schema.names]
        length = next((len(value) for value in values if not _is_scalar(value)), 1)
        arrays = [
            _as_array(value, field.type, length)
            for value, field in zip(values, schema, strict=True)
        ]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def _is_scalar(value: Any) -> bool:
    return value is None or np.isscalar(value)


def _as_array(value: Any, data_type: pa.DataType, length: int) -> pa.Array:
    if isinstance(value, bytes) and length == 1 and data_type == pa.binary():
        # A serialized matrix is megabytes in size, so pass Arrow a zero-copy view.
        buffers = (
            None,
            pa.py_buffer(np.array([0, len(value)], np.int32)),
            pa.py_buffer(value),
        )
        return pa.Array.from_buffers(data_type, 1, buffers)
    if _is_scalar(value):
        return pa.repeat(pa.scalar(value, data_type), length)
    if isinstance(value, np.ndarray) and value.ndim == 2:
        offsets = np.arange(length + 1, dtype=np.int32) * value.shape[1]
        return pa.ListArray.from_arrays(
            offsets, pa.array(value.ravel(), data_type.value_type), type=data_type
        )
    return (
        value.cast(data_type)
        if isinstance(value, pa.Array)
        else pa.array(value, data_type, from_pandas=True)
    )
