"""Exact ranks, running aggregates and medians within groups of any size.

A window function processes an entire group in one task. To avoid this, large inputs are range-partitioned by
the sort order. Each partition is aggregated independently, and only the partial aggregates are shared between them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusmill.functions.text import ColumnOrName
from locusmill.runtime.scratch import materialize, materialize_with_count
from locusmill.runtime.sizing import SORTED_ROWS, num_chunks


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n_rows: int,
    weight: str | None = None,
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``weight``, and ``overall``, the group total.

    If ``weight`` is omitted, rows are counted and ``running`` is a 1-based row number. ``n_rows`` is an upper
    bound on the group size. Keys must not be null.
    """
    value = F.lit(1) if weight is None else F.col(weight)
    return _running_aggregate(
        df,
        keys,
        order_by,
        n_rows,
        F.sum,
        value,
        lambda curr, prev: curr + F.zeroifnull(prev),
    )


def running_maximum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n_rows: int,
    value: Column,
) -> DataFrame:
    """Add the ``running`` and ``overall`` maximum of ``value`` per group. See :func:`running_total`."""
    return _running_aggregate(df, keys, order_by, n_rows, F.max, value, F.greatest)


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n_rows: int,
    agg_fn: Callable[[ColumnOrName], Column],
    value: Column,
    merge_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    def accumulate_over(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols or [F.lit(0)]).orderBy(*order_by)
        return agg_fn(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    group_window = Window.partitionBy(*keys or [F.lit(0)])
    max_rows_per_task = SORTED_ROWS.of(df)
    if n_rows <= max_rows_per_task:
        return df.withColumns(
            {
                "running": accumulate_over(*keys),
                "overall": agg_fn(value).over(group_window),
            }
        )

    df, n_rows = materialize_with_count(df)
    # Range boundaries are sampled, so materialize the result to give retried tasks the same partitions.
    partitioned_df = df.repartitionByRange(
        num_chunks(n_rows, max_rows_per_task), *keys, *order_by
    )
    partitioned_df = materialize(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_aggs_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(agg_fn(value).alias("_own"))
        .withColumns(
            {
                "_earlier": agg_fn("_own").over(preceding_window),
                "overall": agg_fn("_own").over(group_window),
            }
        )
    )
    return (
        partitioned_df.join(partition_aggs_df, [*keys, "_range"])
        .withColumn(
            "running", merge_fn(accumulate_over(*keys, "_range"), F.col("_earlier"))
        )
        .select(*df.columns, "running", "overall")
    )


def compute_order_statistics(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the count ``n`` and the exact ``lowest``, ``median`` and ``highest`` of a non-null column per group."""
    counts_df, n_rows = materialize_with_count(df.groupBy(*keys, value_col).count())
    ranked_df = running_total(counts_df, keys, [value_col], n_rows, weight="count")
    middle_value = F.when(
        F.expr("2 * running >= overall AND 2 * (running - count) <= overall"),
        F.col(value_col),
    )
    return ranked_df.groupBy(*keys).agg(
        F.zeroifnull(F.sum("count")).alias("n"),
        F.min(value_col).alias("lowest"),
        F.avg(middle_value).alias("median"),
        F.max(value_col).alias("highest"),
    )
