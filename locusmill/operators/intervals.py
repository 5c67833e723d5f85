"""Point-in-interval range joins, implemented as equi-joins on position bins.

The bin width scales with the interval length, so an interval of any length spans at most 65 bins.
Each point probes one bin per bin width in use, and there are usually only one or two widths.

Points have ``chrom`` and ``pos``. Intervals have ``chrom`` and the inclusive bounds ``first`` and ``last``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusmill.runtime.scratch import materialize

# Bins are 2^shift bases wide, with shift = 10, 16, 22 and so on.
_BIN_SHIFT = "int(10 + 6 * greatest(0, ceil((length(bin(last - first)) - 16) / 6)))"
_BIN_KEYS = ["chrom", "_shift", "_bin"]


def join_intervals(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each point to every interval that contains it, keeping the other columns of both sides."""
    return _join_binned_intervals(points, *_assign_bins(intervals))


def join_coverage(
    points: DataFrame, intervals: DataFrame, label_cols: Sequence[str]
) -> DataFrame:
    """Return the distinct combinations of a point and the ``label_cols`` of an interval that contains it.

    Intervals with the same labels in a bin are first trimmed to remove overlaps, so duplicate or nested
    intervals match a point at most once per bin width.
    """
    binned, shifts = _assign_bins(intervals)
    keys = [*_BIN_KEYS, *label_cols]
    by_start = binned.groupBy(
        *keys, F.expr("greatest(first, shiftleft(_bin, _shift))").alias("first")
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed = (
        by_start.agg(F.max("last").alias("last"))
        .withColumn(
            "first", F.greatest("first", F.max("last").over(preceding_window) + 1)
        )
        .where("first <= last AND shiftright(first, _shift) = _bin")
    )
    return _join_binned_intervals(
        points, materialize(trimmed) if points.isStreaming else trimmed, shifts
    ).distinct()


def _assign_bins(intervals: DataFrame) -> tuple[DataFrame, list[int]]:
    with_shift = intervals.where("first <= last").withColumn(
        "_shift", F.expr(_BIN_SHIFT)
    )
    # Safe to collect: 64-bit positions allow at most nine bin widths.
    shifts = with_shift.agg(F.collect_set("_shift")).first()[0]
    bins = F.expr("sequence(shiftright(first, _shift), shiftright(last, _shift))")
    return with_shift.withColumn("_bin", F.explode(bins)), sorted(shifts)


def _join_binned_intervals(
    points: DataFrame, binned: DataFrame, shifts: list[int]
) -> DataFrame:
    return (
        points.withColumn("_shift", F.explode(F.lit(shifts).cast("array<int>")))
        .withColumn("_bin", F.expr("shiftright(pos, _shift)"))
        .join(binned, _BIN_KEYS)
        .where("pos BETWEEN first AND last")
        .drop("_shift", "_bin", "first", "last")
    )
