"""Array genotypes as a distributed block matrix. Each cell covers one slab of markers and one tile of samples.

Calls stay packed at two bits each until a task needs them. Each slab's model is stored as a DataFrame row and
replicated to the slab's cells by a shuffle, so nothing that scales with the panel size is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusmill.operators.markers import MarkerPanel, Slab
from locusmill.operators.ordering import running_total
from locusmill.operators.tiles import Tiles, add_up, tree_reduce_units
from locusmill.runtime.arrow import (
    Prepartitioned,
    Output,
    dealt_once,
    map_batches,
    map_cogroups,
    map_groups,
    pack,
    unpacked,
    to_vector,
)
from locusmill.runtime.joins import join_lookup
from locusmill.runtime.parallel import run_concurrently
from locusmill.runtime.scratch import checkpointed, materialize_with_metrics
from locusmill.runtime.sizing import (
    BAND_TILES,
    SLAB_MARKERS,
    TILE_SAMPLES,
    get_default_parallelism,
    num_chunks,
)

MISSING_CODE = 3
# Slots per strip. Array batches are chunked into strips so that a batch of any size can be split across tiles.
STRIP_SLOTS = 256
# Columns giving a sample's position in the packed rows. Samples with no position have strip -1.
POSITION_COLUMNS = ("array_batch", "strip", "strip_slot")

_STRIP_KEY = ["array_batch", "strip"]
_CELL_SCHEMA = "slab int, tile int, packed binary"
_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_BYTE_TO_CODES = (
    (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3).view(np.uint32).ravel()
)


def unpack_codes(packed: np.ndarray, n_samples: int) -> np.ndarray:
    """Unpack rows of bytes into rows of two-bit codes, least significant bits first."""
    return np.take(_BYTE_TO_CODES, packed).view(np.uint8)[:, :n_samples]


def pack_codes(codes: np.ndarray) -> np.ndarray:
    padded = np.pad(codes, ((0, 0), (0, -codes.shape[1] % 4)))
    return reduce(
        np.bitwise_or, (padded[:, i::4] << shift for i, shift in enumerate(_SHIFTS))
    )


@dataclass(frozen=True)
class ArrayLayout:
    """A partitioning of samples into similarly sized tiles, grouped by strip so packed rows are rarely replicated."""

    strips: DataFrame
    n_samples: int
    count: int
    n_strips: int

    @classmethod
    def of(cls, samples: DataFrame, n_samples: int) -> ArrayLayout:
        tile_size = TILE_SAMPLES.of(samples)
        strip_counts = running_total(
            _with_array_positions(samples).groupBy(*_STRIP_KEY).count(),
            [],
            _STRIP_KEY,
            n_samples,
            weight="count",
        )
        strips = strip_counts.selectExpr(
            *_STRIP_KEY,
            f"int((running - count) div {tile_size}) AS first_tile",
            f"int(ceil(count / {tile_size})) AS n_tiles",
        )
        strips, (n_tiles, n_strips) = materialize_with_metrics(
            strips, "max(first_tile + n_tiles)", "count(1)"
        )
        return cls(strips, n_samples, n_tiles or 1, n_strips)

    def assign(self, samples: DataFrame) -> DataFrame:
        """Add each sample's ``tile`` and position columns.

        Oversized strips, such as the one for samples with no position, are hash-partitioned across tiles.
        """
        tile = F.expr("int(first_tile + pmod(xxhash64(sample_idx), n_tiles))")
        return (
            _with_array_positions(samples)
            .join(self.strips, _STRIP_KEY)
            .withColumn("tile", tile)
            .drop("first_tile", "n_tiles")
        )

    def bare_tiles(self, samples: DataFrame) -> DataFrame:
        """Build tiles containing only sample indices and positions."""
        columns = ("sample_idx", *POSITION_COLUMNS)

        def build_tile(tile_id: int, rows: pa.Table) -> Output:
            rows = rows.sort_by("sample_idx")
            yield {
                "tile": tile_id,
                "packed": pack(
                    SimpleNamespace(**{name: to_vector(rows[name]) for name in columns})
                ),
            }

        assigned_samples = self.assign(samples).select("tile", *columns)
        return map_groups(
            assigned_samples, "tile", self.count, build_tile, "tile int, packed binary"
        )


def _with_array_positions(samples: DataFrame) -> DataFrame:
    has_position = "array_batch IS NOT NULL AND array_slot >= 0"
    exprs = (
        "array_batch",
        f"array_slot div {STRIP_SLOTS}",
        f"array_slot % {STRIP_SLOTS}",
    )
    return samples.withColumns(
        {
            name: F.expr(f"if({has_position}, {expr}, -1)")
            for name, expr in zip(POSITION_COLUMNS, exprs, strict=True)
        }
    )


@dataclass(frozen=True)
class ArrayMatrix:
    """A distributed genotype matrix, stored as one row per cell.

    A decoded cell exposes its tile's fields, its ``tile`` and ``slab`` IDs, the slab's ``blocks``, and
    a markers-by-samples array of genotype ``codes``.
    """

    cells: DataFrame
    panel: MarkerPanel
    slabs: list[Slab]
    n_samples: int
    n_tiles: int
    resident: Prepartitioned | None = None

    @classmethod
    def of_all_samples(
        cls,
        packed_rows: DataFrame,
        samples: DataFrame,
        slabs_fn: Callable[[MarkerPanel], list[Slab]] | None = None,
    ) -> ArrayMatrix:
        """Build the matrix of all markers and samples, using the default slabs or those returned by ``slabs_fn``."""

        def build_panel_and_slabs() -> tuple[MarkerPanel, list[Slab]]:
            panel = MarkerPanel.of(packed_rows)
            return panel, (
                slabs_fn(panel) if slabs_fn else panel.slabs(SLAB_MARKERS.of(samples))
            )

        spark = samples.sparkSession
        (panel, slabs), layout = run_concurrently(
            spark,
            build_panel_and_slabs,
            lambda: ArrayLayout.of(samples, samples.count()),
        )
        matrix = cls.decode(
            packed_rows, panel, slabs, layout, layout.bare_tiles(samples)
        )
        return replace(matrix, cells=checkpointed(matrix.cells))

    @classmethod
    def decode(
        cls,
        packed_rows: DataFrame,
        panel: MarkerPanel,
        slabs: list[Slab],
        layout: ArrayLayout,
        tiles: DataFrame,
    ) -> ArrayMatrix:
        """Regroup packed rows into cells without persisting them. Calls absent from the input are set to missing."""
        n_tiles = layout.count
        strip_bytes = STRIP_SLOTS // 4
        slab_sizes = [sum(block.size for block in slab) for slab in slabs]
        strip_rows = (
            packed_rows.select("marker_id", "array_batch", "packed")
            .where("length(packed) > 0")
            .withColumn(
                "strip",
                F.expr(f"explode(sequence(0, (length(packed) - 1) div {strip_bytes}))"),
            )
            .withColumn(
                "packed",
                F.expr(
                    f"substring(packed, int(strip * {strip_bytes} + 1), {strip_bytes})"
                ),
            )
        )
        markers = panel.rows_in(slabs, panel.table).select(
            "marker_id", "slab", "marker_row"
        )
        cell_rows = (
            join_lookup(
                join_lookup(strip_rows, layout.strips, _STRIP_KEY, layout.n_strips),
                markers,
                "marker_id",
                sum(slab_sizes),
            )
            .selectExpr(
                "*", "explode(sequence(first_tile, first_tile + n_tiles - 1)) AS tile"
            )
            .selectExpr(
                f"slab * {n_tiles} + tile AS cell", "marker_row", *_STRIP_KEY, "packed"
            )
        )
        slab_expr = (
            f"explode(slice(sequence(0, {len(slabs)}), 1, {len(slabs)})) AS slab"
        )
        replicated_tiles = tiles.selectExpr(slab_expr, "tile", "packed")

        def build_cell(cell_id: int, rows: pa.Table, tile_rows: pa.Table) -> Output:
            slab, tile_id = divmod(cell_id, n_tiles)
            for tile in unpacked(tile_rows):
                codes = pack_codes(_gather_codes(rows, tile, slab_sizes[slab]))
                yield {"slab": slab, "tile": tile_id, "packed": pack((tile, codes))}

        cells = map_cogroups(
            cell_rows,
            replicated_tiles.selectExpr(f"slab * {n_tiles} + tile AS cell", "packed"),
            "cell",
            len(slabs) * n_tiles,
            build_cell,
            _CELL_SCHEMA,
        )
        return cls(cells, panel, slabs, layout.n_samples, n_tiles)

    @contextmanager
    def kept_by_band(self) -> Iterator[ArrayMatrix]:
        """Yield this matrix prepartitioned by band, so repeated passes shuffle only the models and not the cells."""
        with dealt_once(
            self._banded(), "unit", len(self.slabs) * self._bands
        ) as partitioned_cells:
            yield replace(self, resident=partitioned_cells)

    def apply(
        self,
        map_fn: Callable[[SimpleNamespace, Any], Output],
        schema: str,
        models: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``map_fn`` to every cell and its slab's model."""

        def process_band(
            _: int, cells: Iterator[SimpleNamespace], model: Any
        ) -> Output:
            for cell in cells:
                yield from map_fn(cell, model)

        return self._by_band(process_band, schema, models)

    def stream(
        self,
        map_fn: Callable[[SimpleNamespace, Any], Output],
        schema: str,
        models: DataFrame,
    ) -> DataFrame:
        """Like :meth:`apply`, but for a single slab: broadcast its model and stream the output one cell at a time."""
        (blocks,), (model,) = self.slabs, unpacked(models.toArrow())

        def process_partition(batches: Iterator[pa.RecordBatch]) -> Output:
            for batch in batches:
                for cell in _decode_cells(batch, 0, blocks, {}):
                    yield from map_fn(cell, model)

        return map_batches(
            self.resident.rows if self.resident else self.cells,
            process_partition,
            schema,
        )

    def summarise(
        self,
        map_fn: Callable[[SimpleNamespace, Any], Any],
        finalize_fn: Callable[[Any, Any], Any],
        models: DataFrame | None = None,
        tiles: Tiles | None = None,
    ) -> DataFrame:
        """Build a new model per slab by summing ``map_fn`` over its cells and applying ``finalize_fn``.

        Both functions also receive the slab's previous model. If ``tiles`` is given, its fields replace the cells'
        own tile fields. It must cover the same samples and requires ``models``.
        """

        def aggregate_band(
            unit: int, cells: Iterator[SimpleNamespace], model: Any
        ) -> Output:
            yield {
                "unit": unit,
                "packed": pack(reduce(add_up, (map_fn(cell, model) for cell in cells))),
            }

        def finalize_slab(
            slab: int, sums: pa.Table, model: pa.Table | None = None
        ) -> Output:
            previous_model = None if model is None else next(unpacked(model))
            yield {
                "slab": slab,
                "packed": pack(
                    finalize_fn(reduce(add_up, unpacked(sums)), previous_model)
                ),
            }

        partial_sums = self._by_band(
            aggregate_band, "unit int, packed binary", models, tiles
        )
        sums = tree_reduce_units(
            partial_sums, len(self.slabs), self._bands
        ).withColumnRenamed("group", "slab")
        map_args = ("slab", len(self.slabs), finalize_slab, "slab int, packed binary")
        return (
            map_groups(sums, *map_args)
            if models is None
            else map_cogroups(sums, models, *map_args)
        )

    def sum_over_slabs(
        self, map_fn: Callable[[SimpleNamespace, Any], np.ndarray], models: DataFrame
    ) -> Tiles:
        """Sum ``map_fn`` over each tile's cells, returning tiles with ``sample_idx`` and ``total`` fields."""
        n_slabs = max(1, len(self.slabs))

        def process_cell(cell: SimpleNamespace, model: Any) -> Output:
            partial_sum = {"total": map_fn(cell, model)} | (
                {} if cell.slab else {"sample_idx": cell.sample_idx}
            )
            yield {"unit": cell.tile * n_slabs + cell.slab, "packed": pack(partial_sum)}

        def finalize_tile(tile_id: int, sums: pa.Table) -> Output:
            yield {
                "tile": tile_id,
                "packed": pack(SimpleNamespace(**reduce(add_up, unpacked(sums)))),
            }

        sums = tree_reduce_units(
            self.apply(process_cell, "unit int, packed binary", models),
            self.n_tiles,
            n_slabs,
        )
        totals = map_groups(
            sums, "group", self.n_tiles, finalize_tile, "tile int, packed binary"
        )
        return Tiles(checkpointed(totals), self.n_tiles)

    @property
    def _bands(self) -> int:
        """Number of bands (tile groups) per slab, chosen to bound task size and keep parallelism when slabs are few."""
        min_bands = num_chunks(
            get_default_parallelism(self.cells), max(1, len(self.slabs))
        )
        return min(
            max(num_chunks(self.n_tiles, BAND_TILES.of(self.cells)), min_bands),
            self.n_tiles,
        )

    def _banded(self) -> DataFrame:
        return self.cells.selectExpr(
            f"slab * {self._bands} + tile % {self._bands} AS unit", "tile", "packed"
        )

    def _by_band(
        self,
        map_fn: Callable,
        schema: str,
        models: DataFrame | None,
        tiles: Tiles | None = None,
    ) -> DataFrame:
        n_bands, slabs = self._bands, self.slabs

        def process_band(
            unit: int, cell_rows: pa.Table, side_rows: pa.Table | None = None
        ) -> Output:
            """Apply ``map_fn`` to one band. ``side_rows`` holds its model (as tile -1) and any tile overrides."""
            side_inputs = (
                {}
                if side_rows is None
                else dict(
                    zip(side_rows["tile"].to_pylist(), unpacked(side_rows), strict=True)
                )
            )
            cells = _decode_cells(
                cell_rows, unit // n_bands, slabs[unit // n_bands], side_inputs
            )
            return map_fn(unit, cells, side_inputs.get(-1)) if len(cell_rows) else ()

        banded_cells = self.resident or self._banded()
        map_args = ("unit", len(slabs) * n_bands, process_band, schema)
        if models is None:
            return map_groups(banded_cells, *map_args)
        units_expr = f"sequence(slab * {n_bands}, (slab + 1) * {n_bands} - 1)"
        side_rows = models.selectExpr(
            f"explode({units_expr}) AS unit", "-1 AS tile", "packed"
        )
        if tiles is not None:
            units_expr = (
                f"sequence(tile % {n_bands}, {len(slabs) * n_bands - 1}, {n_bands})"
            )
            side_rows = side_rows.union(
                tiles.table.selectExpr(f"explode({units_expr})", "tile", "packed")
            )
        return map_cogroups(banded_cells, side_rows, *map_args)


def _decode_cells(
    cell_rows: pa.Table | pa.RecordBatch, slab: int, blocks: Slab, overrides: dict
) -> Iterator[SimpleNamespace]:
    """Deserialise the stored cells of one slab. ``overrides`` maps tile IDs to replacement tiles."""
    for tile_id, (tile, codes) in zip(
        cell_rows["tile"].to_pylist(), unpacked(cell_rows), strict=True
    ):
        codes = unpack_codes(codes, len(tile.sample_idx))
        yield SimpleNamespace(
            **vars(overrides.get(tile_id, tile)),
            slab=slab,
            blocks=blocks,
            tile=tile_id,
            codes=codes,
        )


def _gather_codes(rows: pa.Table, tile: SimpleNamespace, n_markers: int) -> np.ndarray:
    """Scatter the packed strips into a byte buffer initialised to missing, then gather each sample's codes."""
    lengths = to_vector(pc.binary_length(rows["packed"]))
    strip_keys = np.column_stack(
        [np.append(getattr(tile, name), to_vector(rows[name])) for name in _STRIP_KEY]
    )
    unique_strips, strip_idx = np.unique(strip_keys, axis=0, return_inverse=True)
    sample_strip_idx, row_strip_idx = np.split(strip_idx, [len(tile.strip)])
    stride = lengths.max(initial=0) + 1

    buffer = np.full((n_markers, len(unique_strips) * stride), 0xFF, np.uint8)
    start_offsets = (
        to_vector(rows["marker_row"]).astype(np.int64) * buffer.shape[1]
        + row_strip_idx * stride
    )
    write_offsets = np.repeat(
        start_offsets - lengths.cumsum() + lengths, lengths
    ) + np.arange(lengths.sum())
    buffer.ravel()[write_offsets] = np.frombuffer(
        b"".join(to_vector(rows["packed"])), np.uint8
    )
    byte_idx = sample_strip_idx * stride + (tile.strip_slot // 4).clip(0, stride - 1)
    return np.take(buffer, byte_idx, axis=1) >> _SHIFTS[tile.strip_slot % 4] & 3
