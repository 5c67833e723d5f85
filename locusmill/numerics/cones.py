"""Joint score test for effects constrained to have the same sign (Ziyatdinov et al. 2024).

The statistic comes from a non-negative least-squares fit, and its null distribution is a chi-squared mixture (Kudo
1963). The weight for k degrees of freedom is the probability that exactly k effects are positive: a sum of orthant
probabilities over all subsets of k effects. Each weight is integrated separately, using stratified sampling of
subsets and Genz's (1992) separation of variables, so a weight of 2^-20 has the same relative error as a weight of
1/2. Points are added until the p-value itself converges. For independent scores the result is exact.

The first axis of each array indexes genes.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from locusmill.numerics.normal import (
    LN10,
    log_chi2_tails,
    log_normal_tail,
    upper_quantile,
)

# A score is kept if more than this fraction of its variance remains after regressing on previously kept scores.
INDEPENDENCE_TOLERANCE = 1e-8
# (atol, rtol): integration stops once the standard error of -log10 p is at most atol + rtol * (-log10 p).
STANDARD_ERROR = (0.01, 0.005)
# The error is estimated from independent replicates. Points per replicate double from FIRST_POINTS to MOST_POINTS.
REPLICATES = 8
FIRST_POINTS = 32
MOST_POINTS = 1 << 14
# Eigenvalue floor for the score correlation matrix, so that every face's matrix can be factorised.
MIN_VARIANCE = 1e-10
# Element budget for one batch of intermediate matrices.
_BATCH_ELEMENTS = 1_000_000


class SameSignTest(NamedTuple):
    """The ``statistics`` for positive and negative effects, their combined ``log10p`` and its standard ``error``."""

    statistics: np.ndarray
    log10p: np.ndarray
    error: np.ndarray


def independent_scores(covariance: np.ndarray) -> np.ndarray:
    """Return a mask of the scores that, taken in order, are linearly independent of those already selected."""
    residual_cov = covariance.copy()
    selected = np.zeros(covariance.shape[:2], bool)
    for i in range(covariance.shape[1]):
        row = residual_cov[:, i].copy()
        selected[:, i] = row[:, i] > INDEPENDENCE_TOLERANCE * covariance[:, i, i]
        residual_cov -= (
            row[:, :, None]
            * (row / np.where(selected[:, i], row[:, i], np.inf)[:, None])[:, None, :]
        )
    return selected


def same_sign_test(scores: np.ndarray, covariance: np.ndarray) -> SameSignTest:
    """Test genes with the same number of linearly independent scores. No gene's result depends on the others."""
    std = np.sqrt(np.diagonal(covariance, axis1=1, axis2=2))
    scores, correlation = scores / std, covariance / std[:, :, None] / std[:, None, :]
    statistics = np.stack(
        [
            (signed * nonnegative_fit(signed, correlation)).sum(1)
            for signed in (scores, -scores)
        ],
        1,
    )
    result = SameSignTest(np.abs(statistics), *np.zeros((2, len(scores))))
    log_tails = log_chi2_tails(result.statistics, scores.shape[1])

    weight_sums = np.zeros((len(scores), REPLICATES, scores.shape[1] + 1))
    n_points = 0
    unconverged = np.arange(len(scores))
    while len(unconverged) and n_points < MOST_POINTS:
        n_new_points = n_points or FIRST_POINTS
        # Deduplicate the matrices: a gene has the same correlations for traits with the same samples.
        unique_corr, corr_indices = np.unique(
            correlation[unconverged], axis=0, return_inverse=True
        )
        weight_sums[unconverged] += (
            n_new_points
            * mixture_weights(unique_corr, n_new_points, seed=n_points)[corr_indices]
        )
        n_points += n_new_points
        replicate_log10p = _combined_log10p(
            weight_sums[unconverged], log_tails[unconverged, None]
        )
        result.log10p[unconverged] = _combined_log10p(
            weight_sums[unconverged].sum(axis=1), log_tails[unconverged]
        )
        sum_squares = ((replicate_log10p - result.log10p[unconverged, None]) ** 2).sum(
            axis=1
        )
        result.error[unconverged] = np.sqrt(
            sum_squares / (REPLICATES * (REPLICATES - 1))
        )
        unconverged = np.flatnonzero(
            result.error > STANDARD_ERROR[0] + STANDARD_ERROR[1] * result.log10p
        )
    return result


def nonnegative_fit(scores: np.ndarray, correlation: np.ndarray) -> np.ndarray:
    """Find the b >= 0 that maximises 2 b's - b'Rb by block principal pivoting, falling back to single pivots."""
    size = scores.shape[1]
    effects = np.zeros_like(scores)
    is_free = np.zeros(scores.shape, bool)
    unsolved = np.arange(len(scores))
    for iteration in range(100 * size):
        s = scores[unsolved]
        r = correlation[unsolved]
        f = is_free[unsolved]
        b = np.linalg.solve(
            np.where(f[:, :, None] & f[:, None, :], r, np.eye(size)),
            (s * f)[:, :, None],
        )
        infeasible = np.where(f, b[:, :, 0] < 0, s - (r @ b)[:, :, 0] > 1e-12)
        effects[unsolved] = b[:, :, 0]
        is_free[unsolved] ^= (
            infeasible
            if iteration < size
            else infeasible & (infeasible.cumsum(axis=1) == 1)
        )
        unsolved = unsolved[infeasible.any(axis=1)]
        if not len(unsolved):
            break
    return effects


def mixture_weights(
    correlation: np.ndarray, n_points: int, seed: int = 0
) -> np.ndarray:
    """Return unbiased estimates of the null probability of 0, 1, 2, ... positive effects.

    The result has shape (genes, replicates, counts).
    """
    size = correlation.shape[1]
    eigvals, eigvecs = np.linalg.eigh(correlation)
    corr, inv_corr = (
        eigvecs * eigvals.clip(MIN_VARIANCE)[:, None] ** power @ eigvecs.mT
        for power in (1, -1)
    )
    rng = np.random.default_rng([size, seed])
    weights = np.empty((len(correlation), REPLICATES, size + 1))
    for k in range(size + 1):
        points = _latin_hypercubes(rng, n_points, size + 1)
        faces, face_indices = _unrank_subsets(points[0], size, k)
        free_mask = faces[:, :, None] & faces[:, None, :]
        bound_mask = ~(faces[:, :, None] | faces[:, None, :])
        batch_size = max(1, _BATCH_ELEMENTS // max(free_mask.size, points.size))
        for genes in (
            slice(start, start + batch_size)
            for start in range(0, len(correlation), batch_size)
        ):
            # The positive effects are independent of the gradients for the effects constrained to zero.
            precision = (
                corr[genes, None] * free_mask + inv_corr[genes, None] * bound_mask
            )
            probs = _orthant_terms(
                np.linalg.cholesky(precision), face_indices, points[1:]
            )
            weights[genes, :, k] = math.comb(size, k) * probs.reshape(
                -1, REPLICATES, n_points
            ).mean(axis=2)
    return weights


def _latin_hypercubes(
    rng: np.random.Generator, n_points: int, n_dims: int
) -> np.ndarray:
    """Draw one Latin hypercube sample per replicate, returned together with shape (dimensions, points).

    In each dimension, each replicate has one point in each of ``n_points`` equal strata.
    """
    strata = rng.permuted(
        np.broadcast_to(np.arange(n_points), (n_dims, REPLICATES, n_points)), axis=2
    )
    return ((strata + rng.random(strata.shape)) / n_points).reshape(n_dims, -1)


def _unrank_subsets(
    ranks: np.ndarray, size: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map fractional ranks in [0, 1) to the lexicographically ordered ``k``-subsets of ``size`` elements.

    Return the distinct subsets as masks, and the subset index for each rank.
    """
    ranks, rank_indices = np.unique(ranks, return_inverse=True)
    subsets = np.zeros((len(ranks), size), bool)
    n_needed = np.full(len(ranks), k)
    for i in range(size):
        prob = n_needed / (size - i)
        subsets[:, i] = chosen = (ranks < prob) | (prob == 1)
        ranks = np.where(chosen, ranks, ranks - prob) / np.where(chosen, prob, 1 - prob)
        n_needed = n_needed - chosen
    is_new = np.append(True, (subsets[1:] != subsets[:-1]).any(axis=1))
    return subsets[is_new], is_new.cumsum()[rank_indices] - 1


def _orthant_terms(
    factors: np.ndarray, face_indices: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return terms of shape (genes, points) whose mean estimates a normal vector's positive orthant probability.

    ``factors`` holds the Cholesky factor of the precision matrix for each gene and face. Each coordinate is sampled
    conditional on the later ones and truncated to be positive. A term is the product of the conditional
    probabilities of being positive.
    """
    draws = np.zeros((len(factors), len(face_indices), len(points)))
    log_terms = np.zeros(draws.shape[:2])
    for i in reversed(range(len(points))):
        column = factors[:, :, i:, i][:, face_indices]
        lower_bound = np.einsum("gpi,gpi->gp", column[:, :, 1:], draws[:, :, i + 1 :])
        log_prob = log_normal_tail(lower_bound)
        log_terms += log_prob
        draws[:, :, i] = (
            upper_quantile(points[i] * np.exp(log_prob)) - lower_bound
        ).clip(0) / column[:, :, 0]
    return np.exp(log_terms)


def _combined_log10p(weights: np.ndarray, log_tails: np.ndarray) -> np.ndarray:
    """Return -log10 of the Cauchy combination of both signs' p-values.

    The combination is sensitive to relative error in both p and 1 - p.
    """
    weights = weights.clip(np.finfo(float).tiny)
    # The weights for even degrees of freedom sum to one half, as do those for odd degrees.
    for parity_weights in (weights[..., ::2], weights[..., 1::2]):
        parity_weights /= 2 * parity_weights.sum(axis=-1, keepdims=True)
    log_p = np.logaddexp.reduce(np.log(weights[..., None, 1:]) + log_tails, axis=-1)
    one_minus_p = weights[..., None, 0] - (
        weights[..., None, 1:] * np.expm1(log_tails.clip(max=0))
    ).sum(axis=-1)

    # Scale the cotangents by the smaller p-value to avoid underflow.
    min_log_p = log_p.min(axis=-1, keepdims=True)
    p = np.exp(log_p).clip(max=0.5)
    small_p_cot = np.exp(min_log_p - log_p) * np.cos(np.pi * p) / (np.pi * np.sinc(p))
    mean_cot = np.where(
        one_minus_p > 0.5, small_p_cot, -np.exp(min_log_p) / np.tan(np.pi * one_minus_p)
    ).mean(axis=-1)
    log_scale = min_log_p[..., 0].clip(-200)
    return (
        np.abs(
            np.log(np.arctan2(np.exp(log_scale), mean_cot) / np.pi)
            + min_log_p[..., 0]
            - log_scale
        )
        / LN10
    )
