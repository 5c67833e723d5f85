"""Normal and chi-squared log tail probabilities, approximated by polynomials that NumPy and Spark can both evaluate.

The polynomials are fitted to the standard library's functions at import time.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

import numpy as np
from numpy.polynomial import chebyshev

LN10 = math.log(10)

# -ln erfc(x) = x^2 + log1p(x * P(u)), with u = (x - TAIL_PIVOT) / (x + TAIL_PIVOT), for every x >= 0.
TAIL_PIVOT = 2.5
# quantile(p) = (2p - 1) * sqrt(w) * P(u), with w = QUANTILE_SHIFT - ln(4p(1 - p)) and
# u = 2 ln(w / QUANTILE_SHIFT) / QUANTILE_SPAN - 1, for p down to 1e-15.
QUANTILE_SHIFT = 4.0
QUANTILE_SPAN = 2.3


def _fit_polynomial(func: Callable[[float], float], degree: int) -> tuple[float, ...]:
    """Return the coefficients, highest power first, of the polynomial that interpolates ``func`` on [-1, 1]."""
    series = chebyshev.chebinterpolate(np.vectorize(func), degree)
    return tuple(
        float(coefficient) for coefficient in chebyshev.cheb2poly(series)[::-1]
    )


def _tail_factor(u: float) -> float:
    x = TAIL_PIVOT * (1 + u) / (1 - u)
    if x < 4:
        return (
            math.expm1(-x * x) + math.erf(x)
            if x < 1
            else math.exp(-x * x) - math.erfc(x)
        ) / (x * math.erfc(x))
    continued_fraction = x
    for term in range(80, 0, -1):
        continued_fraction = x + term / 2 / continued_fraction
    return (math.sqrt(math.pi) * continued_fraction - 1) / x


def _quantile_factor(u: float) -> float:
    unshifted_w = QUANTILE_SHIFT * math.expm1((u + 1) * QUANTILE_SPAN / 2)
    central_prob = math.sqrt(-math.expm1(-unshifted_w))
    lower_tail = math.exp(-unshifted_w) / (2 * (1 + central_prob))
    return -NormalDist().inv_cdf(lower_tail) / (
        central_prob * math.sqrt(unshifted_w + QUANTILE_SHIFT)
    )


TAIL_POLYNOMIAL = _fit_polynomial(_tail_factor, 22)
QUANTILE_POLYNOMIAL = _fit_polynomial(_quantile_factor, 30)


def log_chi2_tail(chisq: np.ndarray) -> np.ndarray:
    """Return ln P(X > chisq) for one degree of freedom."""
    x = np.sqrt(chisq / 2)
    return -chisq / 2 - np.log1p(
        x * np.polyval(TAIL_POLYNOMIAL, (x - TAIL_PIVOT) / (x + TAIL_PIVOT))
    )


def log_normal_tail(z: np.ndarray) -> np.ndarray:
    """Return ln P(Z > z) for a standard normal Z."""
    log_smaller_tail = log_chi2_tail(z * z) - math.log(2)
    return np.where(z > 0, log_smaller_tail, np.log1p(-np.exp(log_smaller_tail)))


def upper_quantile(tail_prob: np.ndarray) -> np.ndarray:
    """Return the z such that P(Z > z) = ``tail_prob``, for probabilities down to 1e-15."""
    tail_prob = tail_prob.clip(1e-15, 1 - 1e-15)
    w = QUANTILE_SHIFT - np.log(4 * tail_prob * (1 - tail_prob))
    u = 2 * np.log(w / QUANTILE_SHIFT) / QUANTILE_SPAN - 1
    return (1 - 2 * tail_prob) * np.sqrt(w) * np.polyval(QUANTILE_POLYNOMIAL, u)


def log_chi2_tails(chisq: np.ndarray, max_dof: int) -> np.ndarray:
    """Return ln P(X > chisq) for 1 to ``max_dof`` degrees of freedom, along a new last axis."""
    half_chisq = np.maximum(chisq / 2, np.finfo(float).tiny)
    log_tails = [log_chi2_tail(chisq), -half_chisq]
    for dof in range(1, max_dof - 1):
        log_term = dof / 2 * np.log(half_chisq) - half_chisq - math.lgamma(dof / 2 + 1)
        log_tails.append(np.logaddexp(log_tails[dof - 1], log_term))
    return np.stack(log_tails[:max_dof], axis=-1)
