"""Pack a cohort's design matrix, responses and offsets into tiles.

Each tile holds, in sample index order: ``sample_idx``; the design matrix ``x``; the responses ``y`` and the masks
``has`` and ``has_offsets``, each of shape (samples, traits); and ``offsets``, of shape (samples, traits, strata).
Without polygenic predictions there is a single all-zero stratum. With them there is one stratum per numbered
chromosome, plus a final one holding the whole-genome prediction used for all other chromosomes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusmill.functions.identifiers import NUMBERED_CHROMOSOMES
from locusmill.operators.cohort import Cohort
from locusmill.operators.tiles import Tiles, hashed_tile, locate_samples
from locusmill.runtime.arrow import (
    Output,
    map_cogroups,
    to_matrix,
    empty_array,
    pack,
    to_vector,
)
from locusmill.runtime.scratch import checkpointed
from locusmill.runtime.sizing import (
    TILE_BYTES,
    TILE_SAMPLES,
    get_default_parallelism,
    num_chunks,
)

OFFSET_STRATA = len(NUMBERED_CHROMOSOMES) + 1
# Split a cohort into up to this many tiles to parallelize model fitting, even if it would fit in fewer.
PARALLEL_TILES = 16
_BATCH_ROWS = 4096


@dataclass(frozen=True)
class CohortTiles(Tiles):
    traits: Sequence[str]
    terms: Sequence[str]
    strata: int

    @classmethod
    def hashed(
        cls, cohort: Cohort, traits: Sequence[str], loco: DataFrame | None = None
    ) -> CohortTiles:
        """Hash-partition the cohort into tiles for joining with sparse genotype calls.

        Tiles are few and large because each variant produces one partial sum per tile. ``loco`` has one row per
        ``phenotype`` and ``sample_idx``, with an array over the numbered chromosomes.
        """
        cohort.prepare_models(traits)
        table = cohort.table
        n_bytes = (
            8
            * cohort.size
            * (
                len(cohort.terms)
                + len(traits) * (2 if loco is None else 1 + OFFSET_STRATA)
            )
        )
        min_tiles = min(
            num_chunks(cohort.size, TILE_SAMPLES.of(table)),
            get_default_parallelism(table),
            PARALLEL_TILES,
        )
        count = min_tiles * num_chunks(n_bytes, min_tiles * TILE_BYTES.of(table))
        tiled = replace(cohort, table=table.withColumn("tile", hashed_tile(count)))
        offsets = None if loco is None else loco.withColumn("tile", hashed_tile(count))
        return cls.pack(tiled, traits, count, loco=offsets)

    @classmethod
    def pack(
        cls,
        cohort: Cohort,
        traits: Sequence[str],
        count: int,
        extra: Sequence[str] = (),
        loco: DataFrame | None = None,
    ) -> CohortTiles:
        """Pack a cohort whose table has a ``tile`` column. Its ``extra`` columns become fields of the tiles."""
        n_traits = len(traits)
        strata = 1 if loco is None else OFFSET_STRATA
        values = cohort.responses(traits, "tile").select(
            "tile", "sample_idx", "trait", "y"
        )
        if loco is not None:
            trait = (
                (F.array_position(F.lit(list(traits)), F.col("phenotype")) - 1)
                .cast("int")
                .alias("trait")
            )
            predictions = loco.where(F.col("phenotype").isin(*traits)).select(
                "tile", "sample_idx", trait, "loco"
            )
            values = values.withColumn("loco", empty_array()).unionByName(
                predictions, allowMissingColumns=True
            )

        def build_tile(tile_id: int, samples: pa.Table, rows: pa.Table) -> Output:
            if not len(samples):
                return
            samples = samples.sort_by("sample_idx")
            tile = SimpleNamespace(
                **{name: to_vector(samples[name]) for name in ("sample_idx", *extra)}
            )
            tile.x = to_matrix(samples["x"])
            tile.y, tile.offsets = _responses_and_offsets(
                rows, tile.sample_idx, n_traits, strata
            )
            tile.has = ~np.isnan(tile.y)
            tile.has_offsets = np.isfinite(tile.offsets).all(axis=2)
            tile.offsets[~tile.has_offsets] = 0
            yield {"tile": tile_id, "packed": pack(tile)}

        samples = cohort.table.select(
            "tile", "sample_idx", cohort.design_row().alias("x"), *extra
        )
        packed = map_cogroups(
            samples, values, "tile", count, build_tile, "tile int, packed binary"
        )
        return cls(checkpointed(packed), count, traits, cohort.terms, strata)

    def stratum(self) -> Column:
        """Return the stratum in which each row is tested, based on its ``chrom``."""
        names = ", ".join(f"'{name}'" for name in NUMBERED_CHROMOSOMES)
        index_expr = (
            f"int(pmod(array_position(array({names}), chrom) - 1, {self.strata}))"
        )
        return F.expr(index_expr if self.strata > 1 else "0").alias("stratum")


def _responses_and_offsets(
    rows: pa.Table, sample_idx: np.ndarray, n_traits: int, strata: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the response and offset arrays, filling them in place one batch at a time. Missing values are NaN."""
    y = np.full((len(sample_idx), n_traits), np.nan)
    offsets = np.full((*y.shape, strata), np.nan if strata > 1 else 0.0)

    def fill(target: np.ndarray, source: pa.RecordBatch, column: str) -> None:
        found, positions = locate_samples(sample_idx, to_vector(source["sample_idx"]))
        values = (
            to_matrix(source[column], target.shape[2])
            if target.ndim > 2
            else to_vector(source[column])
        )
        target[positions, to_vector(source["trait"])[found]] = values[found]

    for batch in rows.to_batches(_BATCH_ROWS):
        fill(y, batch.filter(batch["y"].is_valid()), "y")
        if strata > 1:
            fill(
                offsets[:, :, :-1],
                batch.filter(pc.and_(batch["y"].is_null(), batch["loco"].is_valid())),
                "loco",
            )
    if strata > 1:
        # Each chromosome contributes to all LOCO predictions but one, so their scaled sum is the whole-genome value.
        offsets[:, :, -1] = offsets[:, :, :-1].sum(axis=2) / (strata - 2)
    return y, offsets
