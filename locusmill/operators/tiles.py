"""Partitioning of the cohort into tiles: sets of samples small enough for one task to hold as dense matrices.

Models only need one tile in memory at a time. Fitting runs a series of passes that sum small matrices over
tiles, and association testing shuffles each sparse call to the tile that contains its sample.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusmill.runtime.arrow import (
    Output,
    map_batches,
    pack,
    iter_consecutive_groups,
    use_small_batches,
    stream_groups,
    choose_task_count,
    unpacked,
)
from locusmill.runtime.sizing import (
    CELL_CALLS,
    MODEL_BYTES,
    get_default_parallelism,
    num_chunks,
)

# Maximum number of partial sums combined in one reduction step.
FAN_IN = 32
# Maximum number of partial sums left for the final step, which holds them all in memory.
MAX_FINAL_PARTIALS = 8
# Maximum number of cells that share one replica of their tile.
CELLS_PER_TASK = 32


def add_up(left: Any, right: Any) -> Any:
    """Recursively add two matching structures of dicts, tuples and arrays. Dict keys may be missing on either side."""
    if isinstance(left, dict):
        return (
            left
            | right
            | {key: add_up(left[key], right[key]) for key in left.keys() & right.keys()}
        )
    if isinstance(left, tuple):
        return tuple(map(add_up, left, right))
    return left + right


def locate_samples(
    sample_idx: np.ndarray, lookup_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up samples in a tile's sorted ``sample_idx``. Return a match mask and the row positions of the matches."""
    rows = np.minimum(np.searchsorted(sample_idx, lookup_idx), len(sample_idx) - 1)
    found = sample_idx[rows] == lookup_idx
    return found, rows[found]


def hashed_tile(count: int) -> Column:
    """Return a tile ID by hashing ``sample_idx``, so calls can be assigned to tiles without a join."""
    return F.expr(f"int(pmod(xxhash64(sample_idx), {count}))")


@dataclass(frozen=True)
class Tiles:
    """A DataFrame of at most ``count`` tiles, deserialised from ``packed`` unless a custom ``unpack`` is given."""

    table: DataFrame
    count: int
    unpack: Callable[[pa.RecordBatch], Iterator[Any]] = field(
        default=unpacked, kw_only=True
    )

    def through(self, transform: Callable[[Any], Any]) -> Tiles:
        """Lazily apply ``transform`` to each tile. The result is recomputed on every pass and never persisted."""
        unpack = self.unpack
        return Tiles(
            self.table, self.count, unpack=lambda batch: map(transform, unpack(batch))
        )

    def map(self, func: Callable[[Any], Output], schema: str) -> DataFrame:
        """Apply ``func`` to each tile and return the output rows as a DataFrame."""
        unpack = self.unpack

        def map_partition(batches: Iterator[pa.RecordBatch]) -> Output:
            for batch in batches:
                for tile in unpack(batch):
                    yield from func(tile)

        return map_batches(self.table, map_partition, schema)

    def fold(
        self,
        summarise: Callable[[Any], dict],
        bytes_each: int,
        combine: Callable = add_up,
    ) -> dict:
        """Tree-aggregate the per-tile summary dicts. The tree depth depends on their number and size."""

        def fold_partitions(
            df: DataFrame, unpack: Callable, func: Callable[[Any], dict]
        ) -> DataFrame:
            def fold_partition(batches: Iterator[pa.RecordBatch]) -> Output:
                summaries = (func(tile) for batch in batches for tile in unpack(batch))
                yield {"packed": pack(reduce(combine, summaries, {}))}

            return map_batches(df, fold_partition, "packed binary")

        partials, n_partitions = fold_partitions(
            self.table, self.unpack, summarise
        ), choose_task_count(self.table, self.count)
        while n_partitions > max(
            1, min(FAN_IN, MODEL_BYTES.of(self.table) // max(1, bytes_each))
        ):
            n_partitions = num_chunks(n_partitions, FAN_IN)
            partials = fold_partitions(
                partials.repartition(n_partitions), unpacked, dict
            )
        with use_small_batches(self.table.sparkSession):
            return reduce(
                combine, (pickle.loads(row.packed) for row in partials.collect()), {}
            )

    def sum_by_group(
        self, passes: Sequence[Callable[[Any], dict[int, Any]]], n_groups: int
    ) -> DataFrame:
        """Aggregate several passes like :meth:`fold`, without collecting to the driver.

        The result has a few ``packed`` partial sums per ``group``.
        """
        n_partitions = choose_task_count(self.table, self.count)
        unpack = self.unpack

        def sum_partition(
            summarise: Callable[[Any], dict], batches: Iterator[pa.RecordBatch]
        ) -> Output:
            sums = reduce(
                add_up,
                (summarise(tile) for batch in batches for tile in unpack(batch)),
                {},
            )
            partition = TaskContext.get().partitionId() % n_partitions
            return (
                {"unit": group * n_partitions + partition, "packed": pack(total)}
                for group, total in sums.items()
            )

        partials = (
            map_batches(
                self.table, partial(sum_partition, func), "unit int, packed binary"
            )
            for func in passes
        )
        return tree_reduce_units(
            reduce(DataFrame.union, partials), n_groups, n_partitions
        )

    def shards(self, n_rows: int) -> int:
        """Return a shard count for :meth:`meet` that bounds the cell size and uses the cluster's full parallelism."""
        return max(
            num_chunks(get_default_parallelism(self.table), self.count),
            num_chunks(n_rows, self.count * CELL_CALLS.of(self.table)),
        )

    def meet(
        self,
        rows: DataFrame,
        shard_key: Column,
        n_shards: int,
        func: Callable[[Any, pa.Table], Output],
        schema: str,
    ) -> DataFrame:
        """Cogroup ``rows`` with the tiles on ``tile``, and apply ``func`` to each tile and each shard of its rows.

        Rows are shuffled once, into (``tile``, ``shard``) cells. To avoid skew, a hot variant is spread across
        tiles and a hot sample across shards. Each task receives one replica of its tile, followed by several of
        its cells, and keeps one cell in memory at a time.
        """
        n_copies = min(
            n_shards,
            max(
                num_chunks(get_default_parallelism(rows), self.count),
                num_chunks(n_shards, CELLS_PER_TASK),
            ),
        )
        sharded_df = rows.withColumn(
            "shard", F.pmod(shard_key, F.lit(n_shards)).cast("int")
        )
        shuffled_df = (
            sharded_df.withColumn("copy", F.expr(f"shard % {n_copies}"))
            .unionByName(
                replicate_tiles(self.table, self.count, n_copies).withColumn(
                    "shard", F.lit(-1)
                ),
                True,
            )
            .repartitionById(
                n_copies * self.count, F.expr(f"copy * {self.count} + tile")
            )
            .drop("copy", "tile")
            .sortWithinPartitions("shard")
        )

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Output:
            cells = iter_consecutive_groups(batches, "shard")
            first_group = next(cells, None)
            if first_group is not None and first_group["packed"][0].is_valid:
                (tile,) = unpacked(first_group)
                # Drop references so these rows can be freed before the next cell is read.
                del first_group
                for cell in cells:
                    yield from func(tile, cell)
                    del cell

        return map_batches(shuffled_df, process_partition, schema)


def tree_reduce_units(partials: DataFrame, n_groups: int, units: int) -> DataFrame:
    """Tree-reduce ``packed`` partial sums, keyed by ``unit`` = group * units + part, down to a few per ``group``."""

    def merge_partials(unit: int, sums: Iterator[Any]) -> Output:
        yield {"unit": unit, "packed": pack(reduce(add_up, sums))}

    while units > MAX_FINAL_PARTIALS:
        next_units = num_chunks(units, FAN_IN)
        rekeyed_df = partials.selectExpr(
            f"unit div {units} * {next_units} + unit % {units} % {next_units} AS unit",
            "packed",
        )
        partials = stream_groups(
            rekeyed_df,
            "unit",
            n_groups * next_units,
            merge_partials,
            "unit int, packed binary",
        )
        units = next_units
    return partials.selectExpr(f"unit div {units} AS group", "packed")


def replicate_tiles(tiles: DataFrame, count: int, n_copies: int) -> DataFrame:
    """Replicate each tile once per ``copy``. Large fan-outs use two stages so no task writes every copy of a tile."""
    n_seeds = 1 if n_copies <= FAN_IN else math.isqrt(n_copies)
    seeded_df = tiles.selectExpr(
        "tile", "packed", f"explode(sequence(0, {n_seeds - 1})) AS seed"
    )
    if n_seeds > 1:
        seeded_df = seeded_df.repartitionById(
            n_seeds * count, F.expr(f"seed * {count} + tile")
        )
    return seeded_df.selectExpr(
        "tile", "packed", f"explode(sequence(seed, {n_copies - 1}, {n_seeds})) AS copy"
    )
