"""Genetic principal components of the array matrix, computed by subspace iteration with Chebyshev acceleration.

Loadings are partitioned by slab and scores by tile; only square matrices of the subspace dimension are collected to
the driver. The subspace is as large as memory allows, so a small panel needs a single iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from locusmill.operators.array_matrix import ArrayMatrix
from locusmill.operators.marker_qc import (
    get_passing_frequencies,
    screen_markers,
    standardise_genotypes,
)
from locusmill.operators.tiles import Tiles
from locusmill.runtime.arrow import Output, map_batches, pack, unpacked
from locusmill.runtime.scratch import materialize
from locusmill.runtime.sizing import TILE_BYTES

DEFAULT_COMPONENTS = 10
EXTRA_DIRECTIONS = 54
MOST_ITERATIONS = 200
# Stop once every requested component's relative residual is at most this, which also bounds its eigenvalue error.
RESIDUAL_TOLERANCE = 0.01
# Eigenvalues below this fraction of the largest are treated as zero when determining the numerical rank.
RANK_TOLERANCE = 1e-12


def principal_components(
    matrix: ArrayMatrix, count: int = DEFAULT_COMPONENTS
) -> DataFrame:
    """Return each sample's ``score`` on each ``component`` (1-based) of the standardised markers that pass QC.

    Raises ``ArithmeticError`` if the components do not converge to within ``RESIDUAL_TOLERANCE``.
    """
    with matrix.kept_by_band() as partitioned_matrix:
        scores = _project(
            partitioned_matrix, *_leading_eigenvectors(partitioned_matrix, count)
        )

    def to_rows(tile: SimpleNamespace) -> Output:
        for component, score in enumerate(tile.total.T, 1):
            yield {
                "sample_idx": tile.sample_idx,
                "component": component,
                "score": score,
            }

    return scores.map(to_rows, "sample_idx bigint, component int, score double")


def _leading_eigenvectors(
    matrix: ArrayMatrix, count: int
) -> tuple[DataFrame, np.ndarray]:
    """Return per-slab models and coefficients that map their ``current`` loadings to the leading unit eigenvectors."""
    n_markers = max(1, matrix.panel.size)
    subspace_dim = (
        max(count, min(n_markers, TILE_BYTES.of(matrix.cells) // (16 * n_markers)))
        + EXTRA_DIRECTIONS
    )

    def initialise_model(slab: int, aaf: np.ndarray) -> SimpleNamespace:
        loadings = np.random.default_rng(slab).standard_normal(
            (len(aaf), subspace_dim)
        ) * (aaf > 0)
        return SimpleNamespace(aaf=aaf, current=loadings, previous=0 * loadings)

    models = _map_models(
        get_passing_frequencies(matrix, screen_markers(matrix)), initialise_model
    )
    for _ in range(MOST_ITERATIONS):
        sq_norms, axes = _eigenpairs(
            _sum_over_models(
                matrix, models, lambda model: model.current.T @ model.current
            )
        )
        models = _multiply_by_gram(matrix, models, axes / np.sqrt(sq_norms))
        values, axes = _eigenpairs(
            _sum_over_models(
                matrix, models, lambda model: model.current.T @ model.product
            )
        )
        leading_axes = axes[:, :count]
        leading_values = values[:count]
        sq_residuals = _sum_over_models(
            matrix, models, partial(_squared_residuals, leading_axes, leading_values)
        )
        if (sq_residuals <= (RESIDUAL_TOLERANCE * leading_values) ** 2).all():
            return models, leading_axes
        models = _map_models(
            models,
            partial(_apply_damping_step, values[-1] if len(values) > count else 0.0),
        )
    raise ArithmeticError(
        f"the principal components had not settled after {MOST_ITERATIONS} iterations"
    )


def _squared_residuals(
    axes: np.ndarray, values: np.ndarray, model: SimpleNamespace
) -> np.ndarray:
    return ((model.product @ axes - model.current @ axes * values) ** 2).sum(axis=0)


def _apply_damping_step(
    damped: float, _: int, model: SimpleNamespace
) -> SimpleNamespace:
    """Apply one step of the Chebyshev recurrence that damps all eigenvalues below ``damped``."""
    next_loadings = (
        model.product - damped / 2 * model.current - (damped / 4) ** 2 * model.previous
    )
    return SimpleNamespace(aaf=model.aaf, current=next_loadings, previous=model.current)


def _multiply_by_gram(
    matrix: ArrayMatrix, models: DataFrame, whitening: np.ndarray
) -> DataFrame:
    """Whiten the loadings and store their ``product`` with the Gram matrix of all markers.

    If there are multiple slabs, the scores are summed across them first.
    """
    scores = _project(matrix, models, whitening) if len(matrix.slabs) > 1 else None

    def project_back(cell: SimpleNamespace, model: SimpleNamespace) -> np.ndarray:
        z = standardise_genotypes(cell.codes, model.aaf)
        return (
            z @ cell.total
            if hasattr(cell, "total")
            else z @ z.T @ (model.current @ whitening)
        )

    def whiten_model(product: np.ndarray, model: SimpleNamespace) -> SimpleNamespace:
        current = model.current @ whitening
        previous = model.previous @ whitening
        return SimpleNamespace(
            aaf=model.aaf, current=current, previous=previous, product=product
        )

    # A checkpoint would keep Spark's size estimate, which compounds with every iteration until query planning stalls.
    return materialize(matrix.summarise(project_back, whiten_model, models, scores))


def _project(matrix: ArrayMatrix, models: DataFrame, coefficients: np.ndarray) -> Tiles:
    def project_cell(cell: SimpleNamespace, model: SimpleNamespace) -> np.ndarray:
        return standardise_genotypes(cell.codes, model.aaf).T @ (
            model.current @ coefficients
        )

    return matrix.sum_over_slabs(project_cell, models)


def _map_models(
    models: DataFrame, map_fn: Callable[[int, Any], SimpleNamespace]
) -> DataFrame:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> Output:
        for batch in batches:
            for slab, model in zip(
                batch["slab"].to_pylist(), unpacked(batch), strict=True
            ):
                yield {"slab": slab, "packed": pack(map_fn(slab, model))}

    return materialize(
        map_batches(models, process_partition, "slab int, packed binary")
    )


def _sum_over_models(
    matrix: ArrayMatrix,
    models: DataFrame,
    map_fn: Callable[[SimpleNamespace], np.ndarray],
) -> np.ndarray:
    sums = Tiles(models, len(matrix.slabs)).fold(
        lambda model: {"total": map_fn(model)}, bytes_each=1 << 20
    )
    return sums.get("total", np.zeros((0, 0)))


def _eigenpairs(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and their eigenvectors, truncated to the numerical rank."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    retained_idx = np.flatnonzero(
        eigenvalues > RANK_TOLERANCE * eigenvalues.max(initial=0)
    )[::-1]
    return eigenvalues[retained_idx], eigenvectors[:, retained_idx]
