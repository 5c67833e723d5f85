"""Covariate-only null models for each trait, with optional polygenic offsets.

All traits and strata share the same passes over the tiles.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from types import SimpleNamespace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusmill.functions.identifiers import NUMBERED_CHROMOSOMES
from locusmill.numerics.algebra import invert
from locusmill.numerics.logistic import (
    bernoulli_variance,
    expit,
    likelihood_sums,
    penalised,
    penalty_sums,
)
from locusmill.numerics.optimise import Evaluation, Maximum, maximise
from locusmill.operators.cohort import Cohort
from locusmill.operators.cohort_tiles import CohortTiles
from locusmill.operators.tiles import add_up
from locusmill.runtime.arrow import Output
from locusmill.runtime.reports import LOG
from locusmill.runtime.sizing import split_into_batches, create_literal_df, num_chunks

# Relative singular value cutoff used to determine the rank of the column-scaled design matrix.
RANK_TOLERANCE = 1e-10
# Minimum residual standard deviation. Traits below it are excluded from all models and tests.
MIN_SCALE = 1e-8
# A logistic likelihood with curvature below this in any direction is treated as having no finite maximum.
MIN_CURVATURE = 1e-11
# Maximum number of elements in the outer products of one batch of samples.
_BATCH_ELEMENTS = 2_000_000
# Samples per QR factorisation, capped because each factorisation copies its rows several times.
_FACTOR_ROWS = 4096

# Logistic model key: (trait, stratum, whether the Firth penalty applies).
type Model = tuple[int, int, bool]


@dataclass(frozen=True)
class NullFit:
    """Fitted null models for one trait. Arrays are indexed by stratum and are NaN where no finite fit exists.

    ``x @ basis[s]`` is orthonormal under the weights of stratum ``s``. ``scale`` is the standard deviation of the
    least-squares residuals without an offset. ``deviance`` is set only for logistic models.
    """

    phenotype: str
    trait: int
    n: int
    n_cases: int
    n_without_offset: int
    scale: float
    coefficients: np.ndarray
    basis: np.ndarray
    dispersion: np.ndarray
    deviance: np.ndarray | None = None
    firth_coefficients: np.ndarray | None = None

    @property
    def rank(self) -> int:
        return self.basis.shape[2]

    @property
    def is_logistic(self) -> bool:
        return self.deviance is not None

    @property
    def exists(self) -> bool:
        return bool(np.isfinite(self.coefficients).any())

    def weights_and_residuals(
        self, tile: SimpleNamespace
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return weights and residuals with shape (samples, strata), set to zero where the trait is missing."""
        observed = tile.has[:, self.trait, None]
        fitted = tile.offsets[:, self.trait] + tile.x @ self.coefficients.T
        mean = expit(fitted) if self.is_logistic else fitted
        weight = (
            bernoulli_variance(fitted) if self.is_logistic else np.ones_like(fitted)
        )
        return np.where(observed, weight, 0), np.where(
            observed, tile.y[:, self.trait, None] - mean, 0
        )

    def scaled_residuals(self, tile: SimpleNamespace) -> np.ndarray:
        """Return the first stratum's residuals divided by ``scale``, for samples where the trait is observed."""
        return (
            self.weights_and_residuals(tile)[1][tile.has[:, self.trait], 0] / self.scale
        )


@dataclass(frozen=True)
class NullModels:
    """Null model fits for all analysable traits, with the hashed tiles used to fit them."""

    tiles: CohortTiles
    fits: list[NullFit]

    @classmethod
    def fit(
        cls,
        cohort: Cohort,
        traits: Sequence[str],
        loco_df: DataFrame | None = None,
        firth: bool = False,
    ) -> NullModels:
        """Fit linear models to quantitative traits and logistic models to binary traits.

        If ``firth`` is set, each logistic model is also fitted with the Firth penalty. Raises ``ValueError`` if a
        sample has no LOCO prediction, unless the trait has no finite fit and therefore cannot have predictions.
        """
        tiles = CohortTiles.hashed(cohort, traits, loco_df)
        fits = fit_least_squares(tiles)
        binary_fits = [fit for fit in fits if fit.phenotype in cohort.design.binary]
        quantitative_fits = [
            fit for fit in fits if fit.phenotype not in cohort.design.binary
        ]
        fits = quantitative_fits + fit_logistic(tiles, binary_fits, firth)
        for fit in fits:
            if fit.n_without_offset and fit.exists:
                raise ValueError(
                    f"the predictions lack {fit.n_without_offset} of {fit.phenotype}'s {fit.n} samples"
                )
        return cls(tiles, fits)

    def not_converged(self) -> dict[str, list[str]]:
        """Return the chromosomes whose model has no finite fit, keyed by phenotype."""
        chrom_names = np.array(
            [*NUMBERED_CHROMOSOMES, "other"] if self.tiles.strata > 1 else ["all"]
        )
        failed = {
            fit.phenotype: chrom_names[np.isnan(fit.coefficients[:, 0])].tolist()
            for fit in self.fits
        }
        return {
            phenotype: chromosomes
            for phenotype, chromosomes in failed.items()
            if chromosomes
        }

    def n_samples(self) -> Column:
        """Return a column with the sample count for each row's ``trait``."""
        sample_counts = {fit.trait: fit.n for fit in self.fits}
        counts_by_trait = [
            sample_counts.get(trait, 0) for trait in range(len(self.tiles.traits))
        ]
        return F.lit(counts_by_trait)[F.col("trait")].cast("bigint")

    def coefficient_table(self) -> DataFrame:
        """Return coefficients by chromosome and term for the logistic models that have offsets.

        Estimates are null if the likelihood has no unique finite maximum.
        """
        rows, terms = [], self.tiles.terms
        for fit in (fit for fit in self.fits if not fit.n_without_offset):
            for stratum, chrom in enumerate(NUMBERED_CHROMOSOMES):
                has_unique_fit = fit.rank == len(terms) and np.isfinite(
                    fit.deviance[stratum]
                )
                for term, coefficient in zip(
                    terms, fit.coefficients[stratum], strict=True
                ):
                    estimates = (
                        (coefficient, fit.deviance[stratum])
                        if has_unique_fit
                        else (None, None)
                    )
                    rows.append(
                        (fit.phenotype, chrom, term, *estimates, fit.n, fit.n_cases)
                    )
        schema = "phenotype string, chrom string, term string, coefficient double, deviance double, n bigint, n_cases bigint"
        return create_literal_df(self.tiles.table.sparkSession, rows, schema)


def fit_least_squares(tiles: CohortTiles) -> list[NullFit]:
    """Regress each trait, minus each offset, on the design matrix using the trait's non-missing samples.

    Aggregates QR factors instead of cross products so that rank and perfect fits are detected reliably.
    """
    n_terms = len(tiles.terms)
    n_cols = n_terms + 1 + tiles.strata
    bytes_per_trait = 8 * n_cols**2

    def compute_qr_factors(traits: Sequence[int], tile: SimpleNamespace) -> dict:
        summary = {}
        for trait in traits:
            mask = tile.has[:, trait]
            counts = np.array(
                [
                    mask.sum(),
                    (tile.y[:, trait] == 1).sum(),
                    (~tile.has_offsets[mask, trait]).sum(),
                ]
            )
            r_factor = np.zeros((0, n_cols))
            for rows in np.array_split(
                np.flatnonzero(mask), num_chunks(mask.sum(), _FACTOR_ROWS)
            ):
                block = np.column_stack(
                    [tile.x[rows], tile.y[rows, trait], tile.offsets[rows, trait]]
                )
                r_factor = np.linalg.qr(np.vstack([r_factor, block]), mode="r")
            summary[trait] = counts, r_factor
        return summary

    def merge_qr_factors(left: dict, right: dict) -> dict:
        merged = left | right
        for trait in left.keys() & right.keys():
            counts, r_factors = zip(left[trait], right[trait], strict=True)
            merged[trait] = sum(counts), np.linalg.qr(np.vstack(r_factors), mode="r")
        return merged

    fits = []
    for batch in split_into_batches(
        range(len(tiles.traits)), bytes_per_trait, tiles.table
    ):
        summaries = tiles.fold(
            partial(compute_qr_factors, batch),
            bytes_per_trait * len(batch),
            merge_qr_factors,
        )
        for trait, (counts, r_factor) in sorted(summaries.items()):
            phenotype, (n, n_cases, n_without_offset) = (
                tiles.traits[trait],
                counts.tolist(),
            )
            if solution := n and _solve_factor(r_factor, n, n_terms):
                fits.append(
                    NullFit(phenotype, trait, n, n_cases, n_without_offset, *solution)
                )
            else:
                LOG.warning(
                    "%s is left out: the covariates explain all of its %d values",
                    phenotype,
                    n,
                )
    return fits


def _solve_factor(r_factor: np.ndarray, n: int, n_terms: int) -> tuple | None:
    """Compute (scale, coefficients, basis, dispersion) from the R factor of [design, response, offsets].

    Returns None if there are no residual degrees of freedom or the scale is below ``MIN_SCALE``.
    """
    design, response, offsets = np.split(r_factor, [n_terms, n_terms + 1], axis=1)
    col_norms = np.linalg.norm(design, axis=0)
    col_norms[col_norms == 0] = 1
    u, singular_values, vt = np.linalg.svd(design / col_norms, full_matrices=False)
    rank = int((singular_values > RANK_TOLERANCE * singular_values[0]).sum())
    span = u[:, :rank]
    basis = vt[:rank].T / singular_values[:rank] / col_norms[:, None]
    residual = response - span @ (span.T @ response)
    if (
        n <= rank
        or (scale := float(np.linalg.norm(residual) / np.sqrt(n - rank))) < MIN_SCALE
    ):
        return None
    coefficients = (basis @ span.T @ (response - offsets)).T
    dispersion = ((residual - offsets) ** 2).sum(axis=0) / (n - rank)
    return (
        scale,
        coefficients,
        np.repeat(basis[None], len(dispersion), axis=0),
        dispersion,
    )


def compute_residuals(tiles: CohortTiles, fits: Sequence[NullFit]) -> DataFrame:
    """Return the least-squares ``residual``, the trait's ``scale`` and their ratio for each trait and sample."""

    def compute_tile_residuals(tile: SimpleNamespace) -> Output:
        for fit in fits:
            scaled = fit.scaled_residuals(tile)
            yield {
                "phenotype": fit.phenotype,
                "sample_idx": tile.sample_idx[tile.has[:, fit.trait]],
                "residual": scaled * fit.scale,
                "scale": fit.scale,
                "scaled": scaled,
            }

    return tiles.map(
        compute_tile_residuals,
        "phenotype string, sample_idx bigint, residual double, scale double, scaled double",
    )


def fit_logistic(
    tiles: CohortTiles, linear_fits: Sequence[NullFit], firth: bool = False
) -> list[NullFit]:
    """Refit binary traits by maximum likelihood, in the coordinates of their least-squares bases."""
    bases = {fit.trait: fit.basis[0] * np.sqrt(fit.n) for fit in linear_fits}
    sample_counts = {fit.trait: fit.n for fit in linear_fits}
    prev_inverses: dict[Model, np.ndarray] = {}
    n_bytes = 8 * len(tiles.terms) ** (3 if firth else 2)

    def to_evaluation(
        model: Model,
        value: float,
        gradient: np.ndarray,
        information: np.ndarray,
        *penalty,
    ) -> Evaluation:
        n = sample_counts[model[0]]
        if penalty and np.linalg.eigvalsh(information)[0] <= n * MIN_CURVATURE / 2:
            value = -np.inf
        elif penalty:
            prev_inverses[model] = invert(information)
            value, gradient, information = penalised(
                value, gradient, information, *penalty
            )
        return Evaluation(value / n, gradient / n, information / n)

    def evaluate(params: dict[Model, np.ndarray]) -> dict[Model, Evaluation]:
        sums = tiles.fold(
            lambda tile: _compute_logistic_sums(tile, bases, params, prev_inverses),
            len(params) * n_bytes,
        )
        return {model: to_evaluation(model, *sums[model]) for model in params}

    initial_params = (
        _estimate_initial_coefficients(tiles, linear_fits, bases) if linear_fits else {}
    )
    penalty_flags = (False, True) if firth else (False,)
    models = [
        (trait, stratum, is_penalised)
        for trait, stratum in initial_params
        for is_penalised in penalty_flags
    ]
    maxima: dict[Model, Maximum] = {}
    for batch in split_into_batches(models, n_bytes, tiles.table):
        maxima |= maximise(
            {model: initial_params[model[:2]] for model in batch},
            evaluate,
            MIN_CURVATURE,
        )
    return [
        _build_logistic_fit(fit, bases[fit.trait], maxima, firth) for fit in linear_fits
    ]


def _estimate_initial_coefficients(
    tiles: CohortTiles, linear_fits: Sequence[NullFit], bases: dict
) -> dict[tuple, np.ndarray]:
    """Approximate the global fit with a sample-weighted average of lightly ridge-regularised per-tile fits."""

    def fit_tile(tile: SimpleNamespace) -> dict:
        weighted_params = {}
        for fit in linear_fits:
            mask = tile.has[:, fit.trait]
            x = tile.x[mask] @ bases[fit.trait]
            y = tile.y[mask, fit.trait]
            offsets = tile.offsets[mask, fit.trait]
            beta, ridge = np.zeros(fit.rank), np.eye(fit.rank)
            for stratum in range(offsets.shape[1]):
                for _ in range(1 if stratum else 6):
                    _, gradient, information = likelihood_sums(
                        x, y, offsets[:, stratum] + x @ beta
                    )
                    beta = beta + (
                        invert(information + ridge) @ (gradient - beta)
                    ).clip(-2, 2)
                weighted_params[fit.trait, stratum] = beta * len(y) / fit.n
        return weighted_params

    return tiles.fold(fit_tile, 8 * len(linear_fits) * tiles.strata * len(tiles.terms))


def _compute_logistic_sums(
    tile: SimpleNamespace, bases: dict, params: dict, prev_inverses: dict
) -> dict[Model, tuple]:
    def compute_batch_sums(trait: int, rows: np.ndarray) -> dict[Model, tuple]:
        x = tile.x[rows] @ bases[trait]
        y = tile.y[rows, trait]
        models = [model for model in params if model[0] == trait]
        if any(is_penalised for _, _, is_penalised in models):
            products = (x[:, :, None] * x[:, None, :]).reshape(len(x), x.shape[1] ** 2)
        sums = {}
        for model in models:
            _, stratum, is_penalised = model
            log_odds = tile.offsets[rows, trait, stratum] + x @ params[model]
            sums[model] = likelihood_sums(x, y, log_odds)
            if is_penalised:
                sums[model] += penalty_sums(
                    x,
                    products,
                    log_odds,
                    prev_inverses.get(model, np.zeros(x.shape[1] ** 2)),
                )
        return sums

    n_batches = num_chunks(tile.x.size * tile.x.shape[1], _BATCH_ELEMENTS)
    partial_sums = (
        compute_batch_sums(trait, rows)
        for trait in {trait for trait, _, _ in params}
        for rows in np.array_split(np.flatnonzero(tile.has[:, trait]), n_batches)
    )
    return reduce(add_up, partial_sums)


def _build_logistic_fit(
    linear_fit: NullFit, basis: np.ndarray, maxima: dict[Model, Maximum], firth: bool
) -> NullFit:
    def nan_like(array: np.ndarray) -> np.ndarray:
        return np.full_like(array, np.nan)

    fit = replace(
        linear_fit,
        coefficients=nan_like(linear_fit.coefficients),
        basis=nan_like(linear_fit.basis),
        dispersion=np.ones_like(linear_fit.dispersion),
        deviance=nan_like(linear_fit.dispersion),
        firth_coefficients=nan_like(linear_fit.coefficients) if firth else None,
    )
    for stratum in range(len(fit.deviance)):
        if optimum := maxima.get((fit.trait, stratum, False)):
            fit.coefficients[stratum] = basis @ optimum.point
            fit.basis[stratum] = basis @ np.linalg.cholesky(optimum.inverse / fit.n)
            fit.deviance[stratum] = -2 * fit.n * optimum.value
        if optimum := maxima.get((fit.trait, stratum, True)):
            fit.firth_coefficients[stratum] = basis @ optimum.point
    if n_failed := int(np.isnan(fit.deviance).sum()):
        LOG.warning(
            "%d of %d logistic null models of %s did not converge",
            n_failed,
            len(fit.deviance),
            fit.phenotype,
        )
    return fit
