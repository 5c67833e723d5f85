"""Approximate Firth regression for columns with low p-values in a case/control scan (Mbatchou et al. 2021).

The penalised null model is fixed as an offset, leaving one coefficient per column. Instead of iterating over
the cohort, each task summarises its partial likelihood on an interval around the score test's estimate.
A column is retried on a wider interval only if its maximum lies outside the current one.

An adjusted column is non-zero even where its dosage is zero, so every sample contributes to every fit. For a rare
column in a large cohort, however, the non-carriers' contribution is flat enough to approximate from a few moments
of the design matrix. Any column within the error bound is refitted from its calls alone, regardless of study size,
so the cost does not scale with samples times columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial, reduce
from itertools import groupby
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusmill.functions.probability import chi2_critical_value, chi2_log10p
from locusmill.numerics.firth import (
    carrier_series,
    information_series,
    maximise_penalised,
    variance_series,
)
from locusmill.numerics.logistic import bernoulli_variance, expit
from locusmill.operators.null_models import NullFit, NullModels
from locusmill.operators.results import STATISTICS
from locusmill.operators.tiles import hashed_tile, locate_samples
from locusmill.runtime.arrow import (
    Output,
    map_batches,
    to_matrix,
    empty_array,
    use_small_batches,
    to_vector,
)
from locusmill.runtime.scratch import materialize, materialize_with_metrics
from locusmill.runtime.sizing import broadcast_if_small, split_into_batches, num_chunks

DEFAULT_REFIT_P_THRESHOLD = 0.05
# The initial interval extends to FIRST_REACH times the score test's estimate, capped at MOST_FIRST_REACH.
FIRST_REACH, MOST_FIRST_REACH = 4, 12
WIDENING, MOST_WIDENINGS = 4, 4
# Approximate non-carriers by moments if the omitted term stays below this fraction of the information.
MOMENT_TOLERANCE = 2e-7
NULL_NOT_CONVERGED = "FIRTH_NULL_NOT_CONVERGED"
NO_FINITE_MAXIMUM = "FIRTH_NO_FINITE_MAXIMUM"

_KEY = ["trait", "column_id"]
_INTERVAL_KEY = [*_KEY, "low", "high"]
_PARTIAL_LIKELIHOOD_SCHEMA = "trait int, column_id bigint, low double, high double, score double, series array<double>"
# Summing the samples' squared norms raised to this power bounds the largest norm and, unlike a maximum, is additive.
_NORM_POWER = 8
_BATCH_CALLS = 1000
# Size in bytes of a plain call, the unit in which the per-cell budget is measured.
_CALL_BYTES = 32
# Number of partial-series coefficients summed and maximised per batch.
_BATCH_COEFFICIENTS = 1 << 19
# Number of adjusted dosages refitted per batch, small enough to fit in the CPU cache.
_BATCH_ELEMENTS = 1 << 16

type Model = tuple[int, int]


def with_firth_refit(
    results: DataFrame,
    calls: DataFrame,
    null: NullModels,
    p_threshold: float = DEFAULT_REFIT_P_THRESHOLD,
) -> DataFrame:
    """Replace statistics with Firth estimates for rows of the materialized ``results`` with p below ``p_threshold``.

    ``calls`` must have ``column_id``, ``sample_idx`` and ``dosage``. Adds ``refitted``, the score test's
    ``score_log10p``, and ``extra``, which holds the reason for a failed fit.
    """
    needs_refit = F.expr(f"(chisq > {chi2_critical_value(p_threshold)!r}D) IS TRUE")
    extent_sql = f"least({FIRST_REACH} * abs(beta), {MOST_FIRST_REACH})"
    pending = results.where(
        needs_refit & ~_is_in_models(_get_fits_by_convergence(null, converged=False))
    ).selectExpr(
        *(*_KEY, "stratum", "loadings", "information", "ac"),
        "2 * a1freq AS fill",
        f"{extent_sql} * if(beta > 0, -0.125D, -1D) AS low",
        f"{extent_sql} * if(beta > 0, 1D, 0.125D) AS high",
    )
    with use_small_batches(results.sparkSession):
        fitted = _refit(
            pending.distinct(), calls.select("column_id", "sample_idx", "dosage"), null
        )
    refit = fitted.select(
        *_KEY,
        F.struct("beta", "se", "chisq", chi2_log10p("chisq").alias("log10p")).alias(
            "refit"
        ),
    )
    final_stats = {
        name: F.expr(f"if(refitted, refit.{name}, {name})") for name in STATISTICS
    }
    failure_reason = F.expr(
        f"if(refitted AND refit.beta IS NULL, if(refit IS NULL, '{NULL_NOT_CONVERGED}', '{NO_FINITE_MAXIMUM}'), NULL)"
    )
    flagged = results.withColumns(
        {"refitted": needs_refit, "score_log10p": F.col("log10p")}
    )
    return (
        flagged.join(refit, _KEY, "left")
        .withColumns(final_stats | {"extra": failure_reason})
        .drop("refit")
    )


def _refit(pending: DataFrame, calls: DataFrame, null: NullModels) -> DataFrame:
    is_flat, refits = _has_flat_baseline(null), []
    get_moments = cache(partial(_compute_design_moments, null))
    for n_retries in range(MOST_WIDENINGS + 1):
        pending, (n_pending, n_calls, n_flat) = materialize_with_metrics(
            pending.withColumn("is_flat", is_flat),
            "count(1)",
            "zeroifnull(sum(ac))",
            "count_if(is_flat)",
        )
        if n_flat and not n_retries:
            calls = materialize(_filter_pending_calls(pending, n_pending, calls))
        partials = [
            _compute_tile_likelihoods(
                pending.where("NOT is_flat"), n_pending - n_flat, calls, n_calls, null
            )
        ]
        if n_flat:
            # Both paths shuffle all tiles. Materialize the first so its shuffle data can be freed before the second runs.
            partials = [materialize(partials[0])] if n_flat < n_pending else []
            partials.append(
                _compute_carrier_corrections(
                    pending.where("is_flat"), n_flat, calls, n_calls, null
                )
            )
            partials.extend(
                _baselines(pending.where("is_flat"), moments)
                for moments in get_moments()
            )
        agg_exprs = F.sum("score").alias("score"), F.collect_list("series").alias(
            "series"
        )
        likelihoods = (
            reduce(DataFrame.union, partials).groupBy(_INTERVAL_KEY).agg(*agg_exprs)
        )
        estimates = map_batches(
            likelihoods,
            _maximise_likelihoods,
            "trait int, column_id bigint, beta double, se double, chisq double",
        )
        estimates, (n_failed,) = materialize_with_metrics(
            estimates, "count_if(beta IS NULL)"
        )
        if not n_failed or n_retries == MOST_WIDENINGS:
            break
        refits.append(estimates.where("beta IS NOT NULL"))
        wider_bound = F.expr(f"{WIDENING} * greatest(-low, high)")
        pending = pending.join(refits[-1], _KEY, "left_anti").withColumns(
            {"low": -wider_bound, "high": wider_bound}
        )
    return reduce(DataFrame.union, refits, estimates)


def _is_in_models(models: Iterable[Model]) -> Column:
    return F.expr("concat(trait, '/', stratum)").isin(
        [f"{trait}/{stratum}" for trait, stratum in models]
    )


def _filter_pending_calls(
    pending: DataFrame, n_pending: int, calls: DataFrame
) -> DataFrame:
    return calls.join(
        broadcast_if_small(pending.select("column_id"), 48 * n_pending),
        "column_id",
        "left_semi",
    )


def _get_fits_by_convergence(
    null: NullModels, converged: bool = True
) -> dict[Model, NullFit]:
    """Return the fit for each (trait, stratum) whose penalised null model's convergence matches ``converged``."""
    return {
        (fit.trait, stratum): fit
        for fit in null.fits
        for stratum, coefficients in enumerate(
            fit.firth_coefficients + fit.coefficients
        )
        if np.isfinite(coefficients).all() == converged
    }


def _get_model_inputs(
    tile: SimpleNamespace, fit: NullFit, stratum: int, rows: np.ndarray | slice
) -> tuple:
    """Return the basis (terms by samples), offsets and residuals for ``rows``, zeroed where the trait is missing."""
    has_trait = tile.has[rows, fit.trait]
    x = tile.x[rows]
    offset = np.where(
        has_trait,
        tile.offsets[rows, fit.trait, stratum] + x @ fit.firth_coefficients[stratum],
        0,
    )
    return (
        fit.basis[stratum].T @ x.T * has_trait,
        offset,
        np.where(has_trait, tile.y[rows, fit.trait] - expit(offset), 0),
    )


def _group_by_model(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[Model, pa.Table]]:
    rows = rows.sort_by(
        [(name, "ascending") for name in ("trait", "stratum", "column_id")]
    )
    start = 0
    for model, group in groupby(
        zip(
            to_vector(rows["trait"]).tolist(),
            to_vector(rows["stratum"]).tolist(),
            strict=True,
        )
    ):
        length = len(list(group))
        yield model, rows.slice(start, length)
        start += length


def _compute_tile_likelihoods(
    pending: DataFrame, n_pending: int, calls: DataFrame, n_calls: int, null: NullModels
) -> DataFrame:
    """Compute each column's partial likelihood per tile, using all of the tile's samples."""
    tiles = null.tiles
    models = _get_fits_by_convergence(null)

    def summarise(tile: SimpleNamespace, rows: pa.Table) -> Output:
        tile_calls = rows.filter(rows["trait"].is_null()).sort_by("column_id")
        found, sample_pos = locate_samples(
            tile.sample_idx, to_vector(tile_calls["sample_idx"])
        )
        column_id, dosage = (
            to_vector(tile_calls[name])[found] for name in ("column_id", "dosage")
        )
        for (trait, stratum), requests in _group_by_model(
            rows.filter(rows["trait"].is_valid())
        ):
            basis, offset, residual = _get_model_inputs(
                tile, models[trait, stratum], stratum, slice(None)
            )
            taylor = variance_series(offset)
            has_trait = tile.has[:, trait]
            # Batch columns with similar interval widths together, since they need series of the same length.
            by_width = requests.take(
                np.argsort(to_vector(requests["high"]) - to_vector(requests["low"]))
            )
            for batch in by_width.to_batches(num_chunks(_BATCH_ELEMENTS, len(offset))):
                g = -to_matrix(batch["loadings"])[:, : len(basis)] @ basis
                row_idx, call_idx = _find_matching_indices(
                    to_vector(batch["column_id"]), column_id
                )
                imputed = np.where(
                    np.isnan(dosage[call_idx]),
                    to_vector(batch["fill"])[row_idx],
                    dosage[call_idx],
                )
                g[row_idx, sample_pos[call_idx]] += (
                    imputed * has_trait[sample_pos[call_idx]]
                )
                series = information_series(
                    g, offset, taylor, to_vector(batch["low"]), to_vector(batch["high"])
                )
                yield {name: batch[name] for name in _INTERVAL_KEY} | {
                    "score": g @ residual,
                    "series": series,
                }

    extra_cols = {"tile": hashed_tile(tiles.count), "loadings": empty_array()}
    carriers = _filter_pending_calls(pending, n_pending, calls).withColumns(extra_cols)
    requests = pending.withColumn(
        "tile", F.expr(f"explode(sequence(0, {tiles.count - 1}))")
    )
    shards = tiles.shards(n_calls + 20 * n_pending * tiles.count)
    return tiles.meet(
        carriers.unionByName(requests, True),
        F.xxhash64("column_id"),
        shards,
        summarise,
        _PARTIAL_LIKELIHOOD_SCHEMA,
    )


def _find_matching_indices(
    keys: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into both arrays for every pair of equal values."""
    starts, ends = (
        np.searchsorted(sorted_values, keys, side) for side in ("left", "right")
    )
    key_idx = np.repeat(np.arange(len(keys)), ends - starts)
    return key_idx, (ends - np.cumsum(ends - starts))[key_idx] + np.arange(len(key_idx))


def _sum_by_model(
    null: NullModels, stats_fn: Callable[..., tuple], order: int
) -> Iterator[dict[Model, tuple]]:
    """Sum ``stats_fn`` over all samples per model, in batches that fit one pass at terms ** ``order`` values each."""
    models = _get_fits_by_convergence(null)
    bytes_per_model = 8 * len(null.tiles.terms) ** order

    def summarise_tile(model_batch: Sequence[Model], tile: SimpleNamespace) -> dict:
        return {
            model: stats_fn(
                *_get_model_inputs(tile, models[model], model[1], slice(None))
            )
            for model in model_batch
        }

    for model_batch in split_into_batches(
        list(models), bytes_per_model, null.tiles.table
    ):
        yield null.tiles.fold(
            partial(summarise_tile, model_batch), bytes_per_model * len(model_batch)
        )


def _compute_design_moments(null: NullModels) -> list[dict[Model, tuple]]:
    """Compute the first three moments, which give a baseline's score, information and information slope."""

    def compute_moments(
        basis: np.ndarray, offset: np.ndarray, residual: np.ndarray
    ) -> tuple:
        weighted = basis * bernoulli_variance(offset)
        slope_weighted = weighted * (1 - 2 * expit(offset))
        return (
            basis @ residual,
            weighted @ basis.T,
            np.stack([(basis * term) @ slope_weighted.T for term in basis]),
        )

    return list(_sum_by_model(null, compute_moments, 3))


def _has_flat_baseline(null: NullModels) -> Column:
    """Return a predicate for whether non-carriers' log odds barely change and their quadratic information term is negligible."""

    def compute_bound_terms(
        basis: np.ndarray, offset: np.ndarray, _: np.ndarray
    ) -> tuple:
        squared_norm = (basis**2).sum(axis=0)
        return (squared_norm**_NORM_POWER).sum(), (
            basis * (bernoulli_variance(offset) * squared_norm)
        ) @ basis.T

    bounds = np.zeros((len(null.tiles.traits), 2))
    for model_sums in _sum_by_model(null, compute_bound_terms, 2):
        for (trait, _), (power_sum, moment) in model_sums.items():
            bounds[trait] = np.maximum(
                bounds[trait],
                (power_sum ** (1 / _NORM_POWER), np.linalg.eigvalsh(moment)[-1]),
            )
    squared_norm_bound, fourth_moment_bound = (
        F.lit(by_trait)[F.col("trait")] for by_trait in bounds.T.tolist()
    )
    explained = F.expr(
        "aggregate(loadings, 0D, (total, loading) -> total + loading * loading)"
    )
    squared_shift = F.expr("pow(greatest(-low, high), 2)") * explained
    quadratic_term = squared_shift * explained * fourth_moment_bound / 2
    return (squared_shift * squared_norm_bound <= 1) & (
        quadratic_term <= MOMENT_TOLERANCE * F.col("information")
    )


def _baselines(pending: DataFrame, moments: dict[Model, tuple]) -> DataFrame:
    """Compute each column's baseline likelihood contribution, treating every sample as a non-carrier."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Output:
        for model, rows in (
            group for batch in batches for group in _group_by_model(batch)
        ):
            gradient, second_moment, third_moment = moments[model]
            loadings = to_matrix(rows["loadings"])[:, : len(gradient)]
            low = to_vector(rows["low"])
            high = to_vector(rows["high"])
            intercept = (loadings @ second_moment * loadings).sum(axis=1)
            slope = -np.einsum(
                "ijk,ci,cj,ck->c", third_moment, loadings, loadings, loadings
            )
            series = np.column_stack(
                [intercept + slope * (low + high) / 2, slope * (high - low) / 2]
            )
            yield {name: to_vector(rows[name]) for name in _INTERVAL_KEY} | {
                "score": -loadings @ gradient,
                "series": series,
            }

    return map_batches(
        pending.where(_is_in_models(moments)), summarise, _PARTIAL_LIKELIHOOD_SCHEMA
    )


def _compute_carrier_corrections(
    pending: DataFrame, n_pending: int, calls: DataFrame, n_calls: int, null: NullModels
) -> DataFrame:
    """Compute the corrections that the stored calls add to :func:`_baselines`."""
    tiles = null.tiles
    models = _get_fits_by_convergence(null)

    def summarise(tile: SimpleNamespace, tile_calls: pa.Table) -> Output:
        for (trait, stratum), model_calls in _group_by_model(
            tile_calls.filter(
                locate_samples(tile.sample_idx, to_vector(tile_calls["sample_idx"]))[0]
            )
        ):
            for rows in model_calls.to_batches(_BATCH_CALLS):
                _, sample_pos = locate_samples(
                    tile.sample_idx, to_vector(rows["sample_idx"])
                )
                basis, offset, residual = _get_model_inputs(
                    tile, models[trait, stratum], stratum, sample_pos
                )
                dosage = to_vector(rows["dosage"]) * tile.has[sample_pos, trait]
                baseline = -(
                    to_matrix(rows["loadings"])[:, : len(basis)] * basis.T
                ).sum(axis=1)
                starts = np.unique(to_vector(rows["column_id"]), return_index=True)[1]
                interval = to_vector(rows["low"]), to_vector(rows["high"])
                yield {
                    name: to_vector(rows[name])[starts] for name in _INTERVAL_KEY
                } | {
                    "score": np.add.reduceat(dosage * residual, starts),
                    "series": carrier_series(
                        dosage, baseline, offset, *interval, starts
                    ),
                }

    derived_cols = {
        "dosage": F.coalesce("dosage", "fill"),
        "tile": hashed_tile(tiles.count),
    }
    row_bytes = 96 + 8 * len(tiles.terms)
    requests = pending.select(*_INTERVAL_KEY, "stratum", "loadings", "fill")
    rows = (
        calls.join(broadcast_if_small(requests, row_bytes * n_pending), "column_id")
        .withColumns(derived_cols)
        .drop("fill")
    )
    shards = tiles.shards(n_calls * row_bytes // _CALL_BYTES)
    return tiles.meet(
        rows, F.xxhash64("column_id"), shards, summarise, _PARTIAL_LIKELIHOOD_SCHEMA
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch by coefficient count. Columns have one series per tile, so larger cohorts get smaller chunks."""
    n_coefficients = len(pc.list_flatten(pc.list_flatten(batch["series"])))
    chunk_size = num_chunks(len(batch), num_chunks(n_coefficients, _BATCH_COEFFICIENTS))
    return (
        batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
    )


def _maximise_likelihoods(batches: Iterator[pa.RecordBatch]) -> Output:
    for batch in (
        chunk for input_batch in batches for chunk in _split_batch(input_batch)
    ):
        partial_series = pc.list_flatten(batch["series"])
        lengths = to_vector(pc.list_value_length(partial_series))
        degree = np.arange(lengths.sum()) - np.repeat(
            lengths.cumsum() - lengths, lengths
        )
        row_idx = np.repeat(to_vector(pc.list_parent_indices(batch["series"])), lengths)
        series = np.zeros((lengths.max(), len(batch)))
        np.add.at(series, (degree, row_idx), to_vector(pc.list_flatten(partial_series)))
        beta, se, chisq = maximise_penalised(
            series, *(to_vector(batch[name]) for name in ("score", "low", "high"))
        )
        yield {
            "trait": batch["trait"],
            "column_id": batch["column_id"],
            "beta": beta,
            "se": se,
            "chisq": chisq,
        }
