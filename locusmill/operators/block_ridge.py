"""Level 0 of the whole-genome model (Mbatchou et al. 2021): ridge predictions for each block of markers.

Three passes over the array matrix compute the marker means and covariate loadings, then each block's Gram
matrix, then the predictions. Leave-one-out predictions are derived from each sample's leverage, without refitting.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusmill.operators.array_matrix import MISSING_CODE, ArrayMatrix
from locusmill.operators.cohort_tiles import CohortTiles
from locusmill.operators.markers import get_block_slices
from locusmill.operators.null_models import NullFit
from locusmill.runtime.arrow import Output, map_batches, map_cogroups, unpacked
from locusmill.runtime.scratch import checkpointed

# Heritability values that define the ridge penalties at both levels, and the prediction column for each.
HERITABILITY_GRID = (0.01, 0.25, 0.5, 0.75, 0.99)
PREDICTION_COLUMNS = tuple(f"pred_{100 * h:02.0f}" for h in HERITABILITY_GRID)
# One row per trait, block and tile. ``samples`` holds the tile's sample indices as little-endian 64-bit integers,
# and ``predictions`` holds a row-major array of doubles with shape (heritabilities, samples).
BLOCK_PREDICTIONS_SCHEMA = "chrom string, block_id int, tile int, samples binary, predictions binary, phenotype string"
# One row per trait and tile, with the predictions of all blocks concatenated. ``responses`` holds the other level 1
# inputs as doubles with shape (3, samples): training flags, responses and offsets.
TILE_PREDICTIONS_SCHEMA = (
    "tile int, chroms array<string>, block_ids array<int>, samples binary, responses binary, predictions binary, "
    "phenotype string"
)
_INDEX_TYPE, _VALUE_TYPE = "<i8", "<f8"
# A marker is treated as all zeros if the sum of squares of its adjusted dosages is below this threshold.
MIN_SUM_OF_SQUARES = 1e-8


def ridge_penalty(n_predictors: int, heritability: float) -> float:
    return n_predictors * (1 - heritability) / heritability


def block_predictions(
    matrix: ArrayMatrix,
    tiles: CohortTiles,
    fits: Sequence[NullFit],
    level1_fits: Sequence[NullFit],
) -> DataFrame:
    """Predict each trait's scaled residuals from each block, returning ``TILE_PREDICTIONS_SCHEMA`` rows.

    ``fits`` are least-squares fits on the matrix's ``tiles``, and ``level1_fits`` are the same traits' level 1 fits.
    Samples whose ``training`` field is true get leave-one-out predictions. Held-out samples do not contribute to the
    weights and are predicted from the full training set.
    """
    penalties = np.array(
        [ridge_penalty(matrix.panel.size, h) for h in HERITABILITY_GRID]
    )

    def compute_marker_sums(cell: SimpleNamespace, _: None) -> dict:
        return {fit.trait: _marker_sums(cell, fit) for fit in fits}

    def compute_loadings(sums: dict, _: None) -> dict:
        return {
            trait: _mean_and_loadings(*trait_sums) for trait, trait_sums in sums.items()
        }

    def compute_cross_products(cell: SimpleNamespace, adjustments: dict) -> dict:
        sums = {}
        for fit in fits:
            is_training = cell.training[cell.has[:, fit.trait]]
            y = fit.scaled_residuals(cell)[is_training]
            for block_idx, g in enumerate(
                _adjusted_blocks(cell, fit, *adjustments[fit.trait])
            ):
                g_train = g if is_training.all() else g.compress(is_training, axis=1)
                sums[fit.trait, block_idx] = (
                    np.einsum("ij,ij->i", g, g),
                    g_train @ g_train.T,
                    g_train @ y,
                )
        return sums

    def solve_ridge(sums: dict, adjustments: dict) -> tuple[dict, dict]:
        dof = {fit.trait: fit.n - fit.rank for fit in fits}
        return adjustments, {
            key: _ridge_system(*stats, dof[key[0]], penalties)
            for key, stats in sums.items()
        }

    def predict(
        cell: SimpleNamespace, fit: NullFit, adjustments: dict, systems: dict
    ) -> np.ndarray:
        has_trait = cell.has[:, fit.trait]
        y = fit.scaled_residuals(cell)
        predictions = np.empty((len(cell.blocks), len(penalties), len(y)), _VALUE_TYPE)
        for block_idx, g in enumerate(
            _adjusted_blocks(cell, fit, *adjustments[fit.trait])
        ):
            rotation, shrinkage, response = systems[fit.trait, block_idx]
            rotated = rotation @ g
            leverage = shrinkage @ rotated**2 * cell.training[has_trait]
            predictions[block_idx] = (
                (shrinkage * response) @ rotated - leverage * y
            ) / (1 - leverage)
        return predictions

    def predict_tile(cell: SimpleNamespace, model: tuple[dict, dict]) -> Output:
        block_keys = [block.chrom for block in cell.blocks], [
            block.block_id for block in cell.blocks
        ]
        for fit, level1_fit in zip(fits, level1_fits, strict=True):
            yield _tile_row(
                cell.tile,
                cell,
                level1_fit,
                *block_keys,
                predict(cell, fit, *model).tobytes(),
            )

    def predict_blocks(cell: SimpleNamespace, model: tuple[dict, dict]) -> Output:
        for fit in fits:
            yield {
                "chrom": [block.chrom for block in cell.blocks],
                "block_id": [block.block_id for block in cell.blocks],
                "tile": cell.tile,
                "samples": pack_sample_indices(cell, fit),
                "predictions": [
                    block_values.tobytes()
                    for block_values in predict(cell, fit, *model)
                ],
                "phenotype": fit.phenotype,
            }

    models = matrix.summarise(
        compute_cross_products,
        solve_ridge,
        checkpointed(matrix.summarise(compute_marker_sums, compute_loadings)),
    )
    if len(matrix.slabs) == 1:
        return matrix.stream(predict_tile, TILE_PREDICTIONS_SCHEMA, models)
    return group_predictions_by_tile(
        matrix.apply(predict_blocks, BLOCK_PREDICTIONS_SCHEMA, models),
        len(matrix.panel.blocks),
        tiles,
        level1_fits,
    )


def group_predictions_by_tile(
    predictions: DataFrame, n_blocks: int, tiles: CohortTiles, fits: Sequence[NullFit]
) -> DataFrame:
    """Regroup ``BLOCK_PREDICTIONS_SCHEMA`` rows into ``TILE_PREDICTIONS_SCHEMA``, adding responses from ``fits``."""
    n_tiles = tiles.count
    phenotype_names = [fit.phenotype for fit in fits]
    phenotypes = F.lit(phenotype_names).cast("array<string>")
    group_key = (
        F.array_position(phenotypes, F.col("phenotype")) - 1
    ) * n_tiles + F.col("tile")
    selected_predictions = predictions.where(F.col("phenotype").isin(phenotype_names))
    blocks, replicated_tiles = (
        df.withColumn("unit", group_key).drop("phenotype")
        for df in (
            selected_predictions,
            tiles.table.withColumn("phenotype", F.explode(phenotypes)),
        )
    )

    def merge_blocks(group_id: int, rows: pa.Table, tile_rows: pa.Table) -> Output:
        fit = fits[group_id // n_tiles]
        rows = rows.sort_by([("chrom", "ascending"), ("block_id", "ascending")])
        columns = rows.to_pydict()
        for tile in unpacked(tile_rows):
            if columns["samples"] != [pack_sample_indices(tile, fit)] * n_blocks:
                raise prediction_mismatch_error(fit)
            yield _tile_row(
                group_id % n_tiles,
                tile,
                fit,
                columns["chrom"],
                columns["block_id"],
                b"".join(columns["predictions"]),
            )

    return map_cogroups(
        blocks,
        replicated_tiles,
        "unit",
        len(fits) * n_tiles,
        merge_blocks,
        TILE_PREDICTIONS_SCHEMA,
    )


def prediction_mismatch_error(fit: NullFit) -> ValueError:
    return ValueError(
        f"the saved block predictions of {fit.phenotype} are of other samples or markers"
    )


def pack_sample_indices(tile: SimpleNamespace, fit: NullFit) -> bytes:
    return tile.sample_idx[tile.has[:, fit.trait]].astype(_INDEX_TYPE).tobytes()


def unpack_predictions(batch: pa.RecordBatch) -> Iterator[SimpleNamespace]:
    """Yield ``TILE_PREDICTIONS_SCHEMA`` rows whose arrays are zero-copy views of the batch.

    ``predictions`` has shape (blocks, heritabilities, samples).
    """
    for row_idx, labels in enumerate(
        batch.select(["phenotype", "tile", "chroms", "block_ids"]).to_pylist()
    ):
        row = SimpleNamespace(**labels)
        row.samples = np.frombuffer(batch["samples"][row_idx].as_buffer(), _INDEX_TYPE)
        for name, shape in (
            ("responses", [3]),
            ("predictions", [len(row.chroms), len(HERITABILITY_GRID)]),
        ):
            values = np.frombuffer(batch[name][row_idx].as_buffer(), _VALUE_TYPE)
            setattr(row, name, values.reshape(*shape, len(row.samples)))
        yield row


def explode_predictions_by_sample(predictions: DataFrame) -> DataFrame:
    """Explode ``TILE_PREDICTIONS_SCHEMA`` rows into one row per trait, block and sample."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Output:
        for row in (row for batch in batches for row in unpack_predictions(batch)):
            for chrom, block_id, values in zip(
                row.chroms, row.block_ids, row.predictions, strict=True
            ):
                keys = {
                    "phenotype": row.phenotype,
                    "chrom": chrom,
                    "block_id": block_id,
                    "sample_idx": row.samples,
                }
                yield keys | dict(zip(PREDICTION_COLUMNS, values, strict=True))

    prediction_ddl = ", ".join(f"{name} double" for name in PREDICTION_COLUMNS)
    return map_batches(
        predictions,
        explode_batches,
        f"phenotype string, chrom string, block_id int, sample_idx long, {prediction_ddl}",
    )


def _tile_row(
    tile_id: int,
    tile: SimpleNamespace,
    fit: NullFit,
    chroms: list,
    block_ids: list,
    predictions: bytes,
) -> dict:
    has_trait = tile.has[:, fit.trait]
    y = tile.y[has_trait, fit.trait] if fit.is_logistic else fit.scaled_residuals(tile)
    offset = (
        tile.x[has_trait] @ fit.coefficients[0] if fit.is_logistic else np.zeros(len(y))
    )
    return {
        "tile": tile_id,
        "chroms": [chroms],
        "block_ids": [block_ids],
        "samples": pack_sample_indices(tile, fit),
        "responses": np.array(
            [tile.training[has_trait], y, offset], _VALUE_TYPE
        ).tobytes(),
        "predictions": predictions,
        "phenotype": fit.phenotype,
    }


def _marker_sums(
    cell: SimpleNamespace, fit: NullFit
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the cell's sample count for the trait, and its dosages and missingness mask multiplied by [1, basis]."""
    has_trait = cell.has[:, fit.trait]
    terms = np.column_stack([has_trait, cell.x @ fit.basis[0] * has_trait[:, None]])
    is_missing = cell.codes == MISSING_CODE
    missing_sums = is_missing @ terms
    return (
        int(has_trait.sum()),
        cell.codes @ terms - MISSING_CODE * missing_sums,
        missing_sums,
    )


def _mean_and_loadings(
    n: int, dosage_sums: np.ndarray, missing_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    mean = dosage_sums[:, :1] / np.maximum(n - missing_sums[:, :1], 1)
    return mean, (dosage_sums + mean * missing_sums)[:, 1:]


def _adjusted_blocks(
    cell: SimpleNamespace, fit: NullFit, mean: np.ndarray, loadings: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each block's mean-imputed, covariate-adjusted dosages, shaped (markers, samples with a trait value)."""
    has_trait = cell.has[:, fit.trait]
    basis = (cell.x[has_trait] @ fit.basis[0]).T
    for _, block_slice in get_block_slices(cell.blocks):
        codes = cell.codes[block_slice].compress(has_trait, axis=1)
        adjusted = np.where(codes == MISSING_CODE, mean[block_slice], codes)
        adjusted -= loadings[block_slice] @ basis
        yield adjusted


def _ridge_system(
    sum_squares: np.ndarray,
    gram: np.ndarray,
    cross_product: np.ndarray,
    dof: int,
    penalties: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Standardise and eigendecompose a block's Gram matrix, so each penalty needs only a diagonal rescaling."""
    scale = np.sqrt(
        dof / np.where(sum_squares < MIN_SUM_OF_SQUARES, np.inf, sum_squares)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram * scale * scale[:, None])
    rotation = eigenvectors.T * scale
    return (
        rotation,
        1 / (eigenvalues.clip(0) + penalties[:, None]),
        rotation @ cross_product,
    )
