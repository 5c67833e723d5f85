"""Genotype counts, quality control (QC) and sparse call conversion for array markers."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusmill.operators.array_matrix import MISSING_CODE, ArrayMatrix
from locusmill.operators.markers import get_block_slices
from locusmill.runtime.arrow import Output, map_groups, pack, to_vector
from locusmill.runtime.sizing import CELL_CALLS, get_default_parallelism, num_chunks

# Columns holding the sample count for each two-bit genotype code, in code order.
CODE_COUNTS = ("n_hom_ref", "n_het", "n_hom_alt", "n_missing")


def screen_markers(
    matrix: ArrayMatrix,
    min_maf: float = 0.01,
    max_missing_rate: float = 0.05,
    het_ratio_range: tuple[float, float] = (0.8, 1.2),
) -> DataFrame:
    """Return the panel with genotype counts, ``maf``, observed/expected heterozygosity and a ``passes`` QC flag.

    Each metric is computed as a single division of two integers, so a marker exactly on a threshold passes.
    """
    slab_by_block = {
        block: slab_idx for slab_idx, slab in enumerate(matrix.slabs) for block in slab
    }

    def count_codes(cell: SimpleNamespace, _: None) -> Output:
        for block, rows in get_block_slices(cell.blocks):
            if slab_by_block[block] == cell.slab:
                counts = {
                    name: (cell.codes[rows] == code).sum(axis=1)
                    for code, name in enumerate(CODE_COUNTS)
                }
                yield counts | {"marker_no": block.first + np.arange(block.size)}

    partial_counts = matrix.apply(
        count_codes, ", ".join(f"{name} bigint" for name in ("marker_no", *CODE_COUNTS))
    )
    counts = (
        partial_counts.groupBy("marker_no")
        .sum(*CODE_COUNTS)
        .toDF("marker_no", *CODE_COUNTS)
    )
    alt_count = "(n_het + 2 * n_hom_alt)"
    ref_count = "(n_het + 2 * n_hom_ref)"
    return (
        matrix.panel.table.join(counts, "marker_no", "left")
        .fillna(0, CODE_COUNTS)
        .selectExpr(
            "*",
            f"try_divide({alt_count}, {alt_count} + {ref_count}) AS aaf",
            f"try_divide(least({alt_count}, {ref_count}), {alt_count} + {ref_count}) AS maf",
            f"try_divide(n_het * ({alt_count} + {ref_count}), {alt_count} * {ref_count}) AS het_ratio",
            f"""(maf >= {min_maf}D AND try_divide(n_missing, {matrix.n_samples}L) <= {max_missing_rate}D
                AND het_ratio >= {het_ratio_range[0]}D AND het_ratio <= {het_ratio_range[1]}D) IS TRUE AS passes""",
        )
    )


def get_passing_frequencies(matrix: ArrayMatrix, qc_results: DataFrame) -> DataFrame:
    """Pack each slab's allele frequencies for :func:`standardise_genotypes`, with NaN for markers that fail QC."""

    def pack_frequencies(slab: int, rows: pa.Table) -> Output:
        yield {
            "slab": slab,
            "packed": pack(to_vector(rows.sort_by("marker_row")["aaf"])[:, None]),
        }

    slab_markers = matrix.panel.rows_in(matrix.slabs, qc_results)
    frequencies = slab_markers.selectExpr(
        "slab", "marker_row", "if(passes, aaf, NULL) AS aaf"
    )
    return map_groups(
        frequencies,
        "slab",
        len(matrix.slabs),
        pack_frequencies,
        "slab int, packed binary",
    )


def standardise_genotypes(codes: np.ndarray, aaf: np.ndarray) -> np.ndarray:
    """Return (dosage - 2p) / sqrt(2p(1 - p)), with zeros for missing calls and for markers without a frequency."""
    value_by_code = np.nan_to_num(
        (np.arange(4) - 2 * aaf) / np.sqrt(2 * aaf * (1 - aaf))
    )
    value_by_code[:, MISSING_CODE] = 0
    return np.take_along_axis(value_by_code, codes, axis=1)


def to_sparse_calls(matrix: ArrayMatrix) -> DataFrame:
    """Return one row per non-zero or missing call, in genome order. Missing calls have a null ``dosage``.

    Calls are shuffled as one array per marker and tile. The arrays are numbered consecutively, so they can be
    range-partitioned without sampling, and a large marker can be split across partitions.
    """

    def compress(cell: SimpleNamespace, _: None) -> Output:
        for block, rows in get_block_slices(cell.blocks):
            marker, sample = np.nonzero(cell.codes[rows])
            codes = cell.codes[rows][marker, sample]
            offsets = np.searchsorted(marker, np.arange(block.size + 1))
            yield {
                "marker_no": block.first + np.arange(block.size),
                "tile": cell.tile,
                "sample_idx": pa.ListArray.from_arrays(
                    offsets, cell.sample_idx[sample]
                ),
                "dosage": pa.ListArray.from_arrays(
                    offsets, pa.array(codes, mask=codes == MISSING_CODE)
                ),
            }

    call_arrays = matrix.apply(
        compress,
        "marker_no bigint, tile int, sample_idx array<bigint>, dosage array<tinyint>",
    )
    n_arrays = max(1, matrix.panel.size * matrix.n_tiles)
    n_partitions = max(
        get_default_parallelism(call_arrays),
        num_chunks(
            matrix.panel.size * matrix.n_samples, 32 * CELL_CALLS.of(call_arrays)
        ),
    )
    return (
        call_arrays.join(
            matrix.panel.table.select("marker_no", "marker_id", "chrom", "pos"),
            "marker_no",
        )
        .repartitionById(
            n_partitions,
            F.expr(
                f"int((marker_no * {matrix.n_tiles} + tile) * {n_partitions} div {n_arrays})"
            ),
        )
        .selectExpr(
            "chrom",
            "marker_no",
            "marker_id",
            "pos",
            "dosage",
            "posexplode(sample_idx) AS (at, sample_idx)",
        )
        .selectExpr(
            "chrom",
            "marker_no",
            "marker_id",
            "pos",
            "sample_idx",
            "int(dosage[at]) AS dosage",
        )
        .sortWithinPartitions("chrom", "marker_no")
        .drop("marker_no")
    )
