"""Linkage disequilibrium (LD) pruning of array markers."""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusmill.operators.array_matrix import ArrayMatrix
from locusmill.operators.marker_qc import (
    get_passing_frequencies,
    screen_markers,
    standardise_genotypes,
)
from locusmill.operators.markers import MarkerPanel, Slab
from locusmill.runtime.arrow import Output, map_batches, unpacked, to_vector
from locusmill.runtime.scratch import materialize, materialize_with_metrics
from locusmill.runtime.sizing import SLAB_MARKERS, collect_with_limit

DEFAULT_WINDOW = 1_000_000
DEFAULT_MAX_R2 = 0.5
# Pruning states, where _OPEN is unresolved. A marker takes the highest state propagated by earlier linked markers.
_KEPT, _OPEN, _PRUNED = 0, 1, 2
_STATE_TRANSITIONS = np.array([_PRUNED, _OPEN, _KEPT])


def prune_markers(
    packed_rows: DataFrame,
    samples: DataFrame,
    window: int = DEFAULT_WINDOW,
    max_r2: float = DEFAULT_MAX_R2,
) -> DataFrame:
    """Keep each marker that passes QC, unless it is in LD with an earlier retained marker.

    For a pruned marker, ``pruned_by`` is the earliest such marker and ``r2`` is their squared correlation.
    """
    matrix = ArrayMatrix.of_all_samples(
        packed_rows, samples, lambda panel: _pair_neighbouring_blocks(panel, window)
    )
    qc_results = materialize(screen_markers(matrix))
    links = materialize(_links(matrix, qc_results, window, max_r2))
    pruned_by = (
        links.join(_find_pruned_markers(links).toDF("earlier"), "earlier", "left_anti")
        .groupBy(F.col("later").alias("marker_no"))
        .agg(F.expr("min(struct(earlier, earlier_id, r2)) AS cause"))
    )
    return (
        qc_results.where("passes")
        .join(pruned_by, "marker_no", "left")
        .selectExpr(
            "marker_id",
            "chrom",
            "pos",
            "cause IS NULL AS kept",
            "cause.earlier_id AS pruned_by",
            "cause.r2",
        )
    )


def _pair_neighbouring_blocks(panel: MarkerPanel, window: int) -> list[Slab]:
    """Return a slab for each block, plus one pairing it with each earlier block that ends within the window."""
    spans = panel.table.groupBy("chrom", "block_id").agg(
        F.min("pos").alias("start"), F.max("pos").alias("end")
    )
    spans = sorted(collect_with_limit(spans, len(panel.blocks), "blocks"))
    slabs: list[Slab] = []
    for block_idx, block in enumerate(panel.blocks):
        slabs.append((block,))
        for earlier_idx in reversed(range(block_idx - block.block_id, block_idx)):
            if spans[block_idx].start - spans[earlier_idx].end > window:
                break
            slabs.append((panel.blocks[earlier_idx], block))
    return slabs


def _links(
    matrix: ArrayMatrix, qc_results: DataFrame, window: int, max_r2: float
) -> DataFrame:
    """Return the marker pairs in LD, with their ``marker_no`` values in ``earlier`` and ``later``.

    Pairs at or below ``max_r2`` are filtered out before rows are created.
    """
    slabs = matrix.slabs

    def compute_cross_products(cell: SimpleNamespace, aaf: np.ndarray) -> tuple:
        z = standardise_genotypes(cell.codes, aaf)
        earlier = z[: cell.blocks[0].size]
        later = z[-cell.blocks[-1].size :]
        return earlier @ later.T, (earlier**2).sum(axis=1), (later**2).sum(axis=1)

    def filter_by_r2(sums: tuple, _: np.ndarray) -> tuple:
        r2 = sums[0] ** 2 / np.maximum(np.outer(sums[1], sums[2]), 1e-300)
        return *np.nonzero(r2 > max_r2), r2[r2 > max_r2]

    def unpack_pairs(batches: Iterator[pa.RecordBatch]) -> Output:
        for batch in batches:
            for slab, (earlier, later, r2) in zip(
                batch["slab"].to_pylist(), unpacked(batch), strict=True
            ):
                yield {
                    "earlier": slabs[slab][0].first + earlier,
                    "later": slabs[slab][-1].first + later,
                    "r2": r2,
                }

    packed_pairs = matrix.summarise(
        compute_cross_products,
        filter_by_r2,
        get_passing_frequencies(matrix, qc_results),
    )
    return (
        map_batches(
            packed_pairs, unpack_pairs, "earlier bigint, later bigint, r2 double"
        )
        .where("earlier < later")
        .join(
            qc_results.selectExpr(
                "marker_no AS earlier", "marker_id AS earlier_id", "pos AS earlier_pos"
            ),
            "earlier",
        )
        .join(qc_results.selectExpr("marker_no AS later", "pos"), "later")
        .where(f"pos - earlier_pos <= {int(window)}")
        .select("earlier", "later", "earlier_id", "r2")
    )


def _find_pruned_markers(links: DataFrame) -> DataFrame:
    """Return the markers removed by greedy LD pruning.

    Pruning is sequential along a chromosome, but chunks are resolved in parallel: a marker stays unresolved only
    while it depends on an unresolved marker in an earlier chunk. Each iteration drops the links of pruned markers
    and repeats on the remaining links.
    """
    chunk_size = SLAB_MARKERS.of(links)
    pruned = links.select("later").limit(0)
    while True:
        unresolved = links.selectExpr(
            "later AS earlier", "true AS unsettled"
        ).distinct()
        flagged_links = links.join(unresolved, "earlier", "left").selectExpr(
            "earlier",
            "later",
            "unsettled IS TRUE AS unsettled",
            f"later div {chunk_size} AS stretch",
        )
        states = flagged_links.groupBy("stretch").applyInArrow(
            _resolve_marker_states, "later bigint, state bigint"
        )
        states, (n_unresolved,) = materialize_with_metrics(
            states, f"count_if(state = {_OPEN})"
        )
        newly_pruned = states.where(f"state = {_PRUNED}").select("later")
        if not n_unresolved:
            return pruned.union(newly_pruned)
        remaining = links.join(newly_pruned, "later", "left_anti").join(
            newly_pruned.toDF("earlier"), "earlier", "left_anti"
        )
        pruned = materialize(pruned.union(newly_pruned))
        links = materialize(remaining)


def _resolve_marker_states(links: pa.Table) -> pa.Table:
    links = links.sort_by("later")
    markers, endpoints = np.unique(
        np.stack([to_vector(links["earlier"]), to_vector(links["later"])]),
        return_inverse=True,
    )
    earlier, later = endpoints.reshape(2, -1)
    state = np.full(len(markers), _KEPT)
    state[earlier[to_vector(links["unsettled"])]] = _OPEN
    targets, starts = np.unique(later, return_index=True)
    for marker, predecessors in zip(
        targets, np.split(earlier, starts[1:]), strict=True
    ):
        state[marker] = _STATE_TRANSITIONS[state[predecessors]].max()
    return pa.table({"later": markers[targets], "state": state[targets]})
