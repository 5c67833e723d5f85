"""Validate the NumPy kernels against closed-form solutions, brute-force search and simulation."""

import math
from itertools import product

import numpy as np
import pytest

from locusmill.numerics import algebra, cones, logistic, normal, optimise
from tests.dense_study import cauchy, chi2_log10p


def random_covariance(rng, size, shared_loading):
    loadings = rng.normal(size=(size, size + 2)) * rng.lognormal(size=(size, 1)) ** 0.5
    loadings[:, 0] += shared_loading
    return loadings @ loadings.T


def test_chi2_tail_keeps_relative_accuracy_at_extremes():
    small = np.logspace(-20, 0, 50)
    large = np.logspace(0, 3, 50)
    expected_small = [math.log1p(-math.erf((v / 2) ** 0.5)) for v in small]
    assert normal.log_chi2_tail(small) == pytest.approx(
        expected_small, rel=1e-12, abs=0
    )
    assert normal.log_chi2_tail(large) == pytest.approx(
        [math.log(math.erfc((v / 2) ** 0.5)) for v in large], 1e-12
    )
    assert normal.log_chi2_tail(np.array([2e6])) == pytest.approx(
        -1e6 - math.log(1e3 * math.sqrt(math.pi))
    )


def test_chi2_tails_for_higher_degrees_of_freedom():
    # The 5% critical values for one to five degrees of freedom.
    critical_values = np.array([3.841459, 5.991465, 7.814728, 9.487729, 11.070498])
    assert np.exp(
        np.diagonal(normal.log_chi2_tails(critical_values, 5))
    ) == pytest.approx(0.05, rel=1e-5)


def test_nonnegative_fit_matches_exhaustive_subset_search():
    rng = np.random.default_rng(2)
    covariances = np.stack(
        [
            random_covariance(rng, 5, shared_loading)
            for shared_loading in rng.uniform(0, 20, 200)
        ]
    )
    scores = np.stack(
        [rng.multivariate_normal(np.zeros(5), covariance) for covariance in covariances]
    )
    for s, k, b in zip(
        scores, covariances, cones.nonnegative_fit(scores, covariances), strict=True
    ):
        subsets = [np.flatnonzero(mask) for mask in product([0, 1], repeat=5)]
        fits = [
            (np.linalg.solve(k[np.ix_(subset, subset)], s[subset]), s[subset])
            for subset in subsets
        ]
        assert b @ s == pytest.approx(
            max(fit @ subset_scores for fit, subset_scores in fits if (fit >= 0).all())
        )


@pytest.mark.parametrize("size", [1, 4, 9, 11, 20, 40])
def test_independent_scores_have_binomial_mixture_weights(size):
    expected = [math.comb(size, count) / 2**size for count in range(size + 1)]
    assert cones.mixture_weights(np.eye(size)[None], 4)[0, 0] == pytest.approx(
        expected, rel=1e-9, abs=0
    )


def equicorrelated_orthant(size, correlation):
    """Compute the orthant probability of equicorrelated normal variables.

    Integrates Plackett's identity from zero correlation. Given a pair, the partial correlations are r / (1 + 2r).
    """
    if size < 2:
        return 0.5**size
    grid = np.linspace(0, correlation, 4001)
    probabilities = np.full(len(grid), 0.5 ** (size % 2))
    for dim in range(2 + size % 2, size + 1, 2):
        angle_steps = np.diff(np.arcsin(grid / (1 + (size - dim) * grid)))
        increments = (
            math.comb(dim, 2)
            * angle_steps
            * (probabilities[1:] + probabilities[:-1])
            / (4 * math.pi)
        )
        probabilities = 0.5**dim + np.append(0, increments.cumsum())
    return probabilities[-1]


@pytest.mark.parametrize("correlation", [0, 0.1, 0.5])
@pytest.mark.parametrize("size", [2, 10, 11, 12, 15, 20])
def test_same_sign_p_values_are_accurate_when_cauchy_terms_cancel(size, correlation):
    weights = [
        math.comb(size, count)
        * equicorrelated_orthant(
            count, -correlation / (1 + max(count - 2, 0) * correlation)
        )
        * equicorrelated_orthant(size - count, correlation / (1 + count * correlation))
        for count in range(size + 1)
    ]
    z_scores = np.arange(0.8, 2.31, 0.05)
    statistics = size * z_scores**2 / (1 + (size - 1) * correlation)
    p_values_up = np.exp(normal.log_chi2_tails(statistics, size)) @ weights[1:]
    expected = [
        cauchy([-math.log10(p), -math.log1p(-weights[0]) / normal.LN10])
        for p in p_values_up
    ]

    covariance = np.broadcast_to(
        correlation + (1 - correlation) * np.eye(size), (len(z_scores), size, size)
    )
    result = cones.same_sign_test(np.outer(z_scores, np.ones(size)), covariance)
    np.testing.assert_allclose(
        result.statistics, np.column_stack([statistics, 0 * statistics])
    )
    np.testing.assert_allclose(result.log10p, expected, atol=0.05, rtol=0.025)


def test_same_sign_p_values_do_not_underflow():
    (log10p,) = cones.same_sign_test(np.array([[100.0]]), np.ones((1, 1, 1))).log10p
    assert log10p == pytest.approx(chi2_log10p(100.0**2))


@pytest.mark.parametrize(("size", "rank"), [(3, 3), (6, 6), (7, 4), (9, 6)])
def test_mixture_weights_match_simulation_even_when_nearly_singular(size, rank):
    rng = np.random.default_rng(size)
    loadings = np.column_stack(
        [rng.uniform(size=(size, rank)) ** 3, 3e-4 * np.eye(size)]
    )
    loadings /= np.linalg.norm(loadings, axis=1, keepdims=True)
    correlation = loadings @ loadings.T
    draws = rng.normal(size=(60_000, size + rank)) @ loadings.T
    n_positive = (
        cones.nonnegative_fit(
            draws, np.broadcast_to(correlation, (len(draws), size, size))
        )
        > 0
    ).sum(1)
    simulated = np.bincount(n_positive, minlength=size + 1) / len(draws)
    assert cones.mixture_weights(correlation[None], cones.MOST_POINTS)[0].mean(
        0
    ) == pytest.approx(simulated, abs=0.007)


def test_dependent_scores_are_skipped_in_order():
    columns = np.array([[1, 0, 0], [2, 0, 0], [0, 1, 0], [1, 1, 0], [1, 1, 1e-3]])
    assert cones.independent_scores((columns @ columns.T)[None]).tolist() == [
        [True, False, True, False, True]
    ]


@pytest.mark.parametrize("size", [1, 64, 65, 300])
def test_inverts_positive_definite_matrix(size):
    matrix = random_covariance(np.random.default_rng(size), size, 1)
    np.testing.assert_allclose(algebra.invert(matrix) @ matrix, np.eye(size), atol=1e-8)


def test_newton_converges_in_one_pass_after_quasi_newton_warm_start():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(500, 40)) + rng.normal(size=(500, 1))
    y = 1 * (rng.uniform(size=500) < logistic.expit(x[:, :6].sum(axis=1)))
    points_per_pass = []

    def evaluate(points):
        points_per_pass.append(len(points))
        sums = {
            ridge: logistic.likelihood_sums(x, y, x @ b) for ridge, b in points.items()
        }
        penalties = {
            ridge: (-ridge * b @ b / 2, -ridge * b, ridge * np.eye(40))
            for ridge, b in points.items()
        }
        return {
            key: optimise.Evaluation(
                *((a + b) / 500 for a, b in zip(sums[key], penalties[key]))
            )
            for key in sums
        }

    starts = {1.0: np.zeros(40), 300.0: np.zeros(40)}
    at_zero = evaluate(starts)
    expected = optimise.maximise(starts, evaluate)
    warm_starts = optimise.maximise_quasi_newton(
        starts,
        evaluate,
        lambda key, grad: algebra.invert(at_zero[key].curvature) @ grad,
        100,
    )
    points_per_pass.clear()
    for ridge, optimum in optimise.maximise(warm_starts, evaluate).items():
        assert optimum.point == pytest.approx(expected[ridge].point, abs=1e-7)
    assert points_per_pass == [2]
