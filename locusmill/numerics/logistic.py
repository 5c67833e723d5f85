"""Unpenalised and penalised logistic likelihoods, expressed as sums over samples."""

from __future__ import annotations

import numpy as np

from locusmill.numerics.algebra import inverse_cholesky


def expit(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(log_odds, -700)))


def bernoulli_variance(log_odds: np.ndarray) -> np.ndarray:
    odds = np.exp(-np.abs(log_odds))
    return odds / (1 + odds) ** 2


def log_likelihood(y: np.ndarray, log_odds: np.ndarray) -> float:
    return -np.logaddexp(0, (1 - 2 * y) * log_odds).sum()


def score_sums(x: np.ndarray, y: np.ndarray, log_odds: np.ndarray) -> tuple:
    """Return the log likelihood of the given samples and its gradient."""
    return log_likelihood(y, log_odds), (y - expit(log_odds)) @ x


def likelihood_sums(x: np.ndarray, y: np.ndarray, log_odds: np.ndarray) -> tuple:
    """Return the results of :func:`score_sums` and the Fisher information matrix."""
    weighted_x = x * np.sqrt(bernoulli_variance(log_odds))[:, None]
    return *score_sums(x, y, log_odds), weighted_x.T @ weighted_x


def penalty_sums(
    x: np.ndarray,
    outer_products: np.ndarray,
    log_odds: np.ndarray,
    inv_info: np.ndarray,
) -> tuple:
    """Return the sums needed, in addition to :func:`likelihood_sums`, for the derivatives of Firth's penalty.

    ``outer_products`` holds each sample's flattened outer product. ``inv_info`` is the inverse information from the
    previous iteration; it affects only the curvature, so the maximum is exact despite the lag.
    """
    weight = bernoulli_variance(log_odds)
    d_weight = weight * (1 - 2 * expit(log_odds))
    curvature_weight = weight * (1 - 6 * weight) * (outer_products @ inv_info.ravel())
    return (x.T * d_weight) @ outer_products, (x.T * curvature_weight) @ x


def penalised(
    loglik: float,
    score: np.ndarray,
    info: np.ndarray,
    d_info: np.ndarray,
    d2_trace: np.ndarray,
) -> tuple:
    """Add Firth's (1993) penalty, half the log determinant of the information, to sums over all samples.

    With few cases the penalised likelihood may not be concave. Its curvature is therefore kept positive, and large
    enough to limit a step along a flat direction to about one standard error.
    """
    size = len(score)
    inv_factor = inverse_cholesky(info)
    scaled_d_info = inv_factor.T @ inv_factor @ d_info.reshape(size, size, size)
    gradient = score + np.trace(scaled_d_info, axis1=1, axis2=2) / 2
    curvature = (
        info - (d2_trace - np.einsum("aij,bji->ab", scaled_d_info, scaled_d_info)) / 2
    )
    eigvals, eigvecs = np.linalg.eigh(inv_factor @ curvature @ inv_factor.T)
    eigvals = np.maximum(
        np.abs(eigvals), np.linalg.norm(inv_factor @ gradient).clip(1e-4, 1)
    )
    eigvecs = info @ inv_factor.T @ eigvecs
    return (
        loglik - np.log(np.diagonal(inv_factor)).sum(),
        gradient,
        eigvecs * eigvals @ eigvecs.T,
    )
