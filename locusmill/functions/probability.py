"""Column expressions for p-values, represented as -log10 p throughout to avoid underflow."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from locusmill.functions.text import ColumnOrName, as_column
from locusmill.numerics.normal import (
    LN10,
    QUANTILE_POLYNOMIAL,
    QUANTILE_SHIFT,
    QUANTILE_SPAN,
    TAIL_PIVOT,
    TAIL_POLYNOMIAL,
)

# -log10 of 5e-8, the usual genome-wide significance level.
GENOME_WIDE_LOG10P = 7.30103
# Above this -log10 p, tan((0.5 - p) * pi) and 1 / (p * pi) are equal in double precision.
FAR_TAIL_THRESHOLD = 15.0


def _evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    coeff_array = F.expr(f"array({', '.join(f'{value!r}D' for value in coefficients)})")
    # Wrap ``x`` in an array so it is evaluated once rather than once per coefficient.
    return F.transform(
        F.array(x),
        lambda u: F.aggregate(coeff_array, F.lit(0.0), lambda acc, c: acc * u + c),
    )[0]


def chi2_log10p(chisq: ColumnOrName) -> Column:
    """Return -log10 of the chi-squared upper-tail probability (one degree of freedom), finite for any finite input."""
    half_chisq = as_column(chisq) / 2
    x = F.sqrt(half_chisq)
    return (
        half_chisq
        + F.log1p(
            x
            * _evaluate_polynomial(
                TAIL_POLYNOMIAL, 1 - 2 * TAIL_PIVOT / (x + TAIL_PIVOT)
            )
        )
    ) / LN10


def chi2_critical_value(p: float) -> float:
    """Return the chi-squared critical value (one degree of freedom) for upper-tail probability ``p``."""
    return NormalDist().inv_cdf(p / 2) ** 2


def normal_quantile(p: ColumnOrName) -> Column:
    """Return the standard normal quantile of ``p``, which must be at least 1e-15 away from 0 and 1."""
    p = as_column(p)
    log_term = QUANTILE_SHIFT - F.log(4 * p * (1 - p))
    x = F.log(log_term / QUANTILE_SHIFT) * (2 / QUANTILE_SPAN) - 1
    return (2 * p - 1) * F.sqrt(log_term) * _evaluate_polynomial(QUANTILE_POLYNOMIAL, x)


def cauchy_term(log10p: ColumnOrName, scale: ColumnOrName) -> Column:
    """Compute tan((0.5 - p) * pi) / 10^scale. Pass the maximum ``log10p`` as ``scale`` to avoid overflow."""
    log10p = as_column(log10p)
    scale = as_column(scale)
    small_p_term = F.cot(F.pow(10.0, -log10p) * math.pi)
    large_p_term = F.cot(F.expm1(log10p * -LN10) * math.pi)
    return (
        F.when(log10p > FAR_TAIL_THRESHOLD, F.pow(10.0, log10p - scale) / math.pi)
        .when(log10p < 1e-300, float("-inf"))
        .otherwise(
            F.when(log10p > 0.3, small_p_term).otherwise(large_p_term)
            * F.pow(10.0, -scale)
        )
    )


def cauchy_log10p(mean_term: ColumnOrName, scale: ColumnOrName) -> Column:
    """Compute the combined -log10 p from a weighted or unweighted mean of :func:`cauchy_term` values."""
    mean_term = as_column(mean_term)
    scale = as_column(scale)
    far_tail_log10p = F.log10(mean_term * math.pi) + scale
    tail_prob = (
        F.atan2(1.0, F.abs(mean_term) * F.pow(10.0, F.least(scale, F.lit(300.0))))
        / math.pi
    )
    return (
        F.when(far_tail_log10p > FAR_TAIL_THRESHOLD, far_tail_log10p)
        .when(mean_term > 0, -F.log10(tail_prob))
        .otherwise(F.abs(F.log1p(-tail_prob)) / LN10)
    )


def cauchy_combination(log10ps: ColumnOrName) -> Column:
    """Combine a short array of -log10 p with equal weights under arbitrary dependence (Liu et al. 2019).

    The array must be non-empty and contain no nulls. The result is clamped between its minimum and maximum.
    """
    min_log10p = F.array_min(log10ps)
    max_log10p = F.array_max(log10ps)
    combined = F.aggregate(
        log10ps,
        F.lit(0.0),
        lambda acc, log10p: acc + cauchy_term(log10p, max_log10p),
        lambda acc: cauchy_log10p(acc / F.size(log10ps), max_log10p),
    )
    return F.greatest(min_log10p, F.least(max_log10p, combined))
