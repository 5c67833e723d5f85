"""Genotyping array markers, sorted in genome order and grouped into blocks."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusmill.operators.ordering import running_total
from locusmill.runtime.scratch import materialize
from locusmill.runtime.sizing import collect_with_limit, create_literal_df

DEFAULT_BLOCK_SIZE = 500
MAX_CHROMOSOMES = 10_000
MARKER_COLUMNS = ("marker_id", "chrom", "pos", "ref", "alt")


class Block(NamedTuple):
    """Consecutive markers on one chromosome. ``first`` is the ``marker_no`` of the block's first marker."""

    chrom: str
    block_id: int
    first: int
    size: int


# A group of whole blocks processed by a single task.
type Slab = tuple[Block, ...]


def get_block_slices(slab: Slab) -> list[tuple[Block, slice]]:
    """Return each block of a slab with its row slice in the slab's matrix."""
    block_slices, start = [], 0
    for block in slab:
        block_slices.append((block, slice(start, start + block.size)))
        start += block.size
    return block_slices


@dataclass(frozen=True)
class MarkerPanel:
    """Distinct markers with ``block_id``, ``block_offset`` and a global zero-based index, ``marker_no``."""

    table: DataFrame
    blocks: list[Block]

    @classmethod
    def of(
        cls, markers: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE
    ) -> MarkerPanel:
        """Number each chromosome's markers by position, then id, and split them into blocks."""
        if block_size < 1:
            raise ValueError(f"the block size must be positive, got {block_size}")
        distinct_markers = materialize(markers.select(*MARKER_COLUMNS).distinct())
        marker_counts = dict(
            sorted(
                collect_with_limit(
                    distinct_markers.groupBy("chrom").count(),
                    MAX_CHROMOSOMES,
                    "chromosomes",
                )
            )
        )

        blocks, chrom_offsets = [], {}
        for chrom, size in marker_counts.items():
            chrom_offsets[chrom] = first = (
                blocks[-1].first + blocks[-1].size if blocks else 0
            )
            starts = enumerate(range(0, size, block_size))
            blocks += [
                Block(chrom, block_id, first + start, min(block_size, size - start))
                for block_id, start in starts
            ]

        numbered = running_total(
            distinct_markers,
            ["chrom"],
            ["pos", "marker_id"],
            max(marker_counts.values(), default=0),
        )
        offsets = create_literal_df(
            markers.sparkSession, chrom_offsets.items(), "chrom string, before bigint"
        )
        table = numbered.join(offsets, "chrom").selectExpr(
            *MARKER_COLUMNS,
            f"int((running - 1) div {block_size}) AS block_id",
            f"int((running - 1) % {block_size}) AS block_offset",
            "before + running - 1 AS marker_no",
        )
        return cls(table, blocks)

    @property
    def size(self) -> int:
        return sum(block.size for block in self.blocks)

    def slabs(self, max_markers: int) -> list[Slab]:
        """Pack consecutive blocks into slabs of at most ``max_markers``. An oversized block gets its own slab."""
        slabs: list[Slab] = []
        for block in self.blocks:
            if slabs and block.first + block.size - slabs[-1][0].first <= max_markers:
                slabs[-1] += (block,)
            else:
                slabs.append((block,))
        return slabs

    def rows_in(self, slabs: list[Slab], markers: DataFrame) -> DataFrame:
        """Join panel rows to every ``slab`` containing their block, adding the index within it as ``marker_row``."""
        block_offsets = [
            (block.chrom, block.block_id, slab_idx, rows.start)
            for slab_idx, slab in enumerate(slabs)
            for block, rows in get_block_slices(slab)
        ]
        offsets = create_literal_df(
            self.table.sparkSession,
            block_offsets,
            "chrom string, block_id int, slab int, start int",
        )
        return markers.join(offsets, ["chrom", "block_id"]).withColumn(
            "marker_row", F.expr("start + block_offset")
        )
