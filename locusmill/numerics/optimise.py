"""Batched maximisation of multiple objectives, using one pass over the data per iteration for all of them."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import partial
from typing import NamedTuple

import numpy as np

from locusmill.numerics.algebra import invert

MAX_ITERATIONS = 100
# A fit has converged once a full step would increase its objective by less than this.
GAIN_TOLERANCE = 1e-19
# A step is halved if it decreases the objective by more than this allowance for floating-point error.
NOISE_TOLERANCE = 1e-12

type Points = dict[Hashable, np.ndarray]


class Evaluation(NamedTuple):
    """A per-sample objective evaluated at one point. ``curvature`` is the negative Hessian.

    If the Hessian is too large to transfer, the Newton ``step`` is provided instead.
    """

    value: float
    gradient: np.ndarray
    curvature: np.ndarray | None = None
    step: np.ndarray | None = None


class Maximum(NamedTuple):
    """A converged point with its objective value and, if the curvature was provided, its inverse curvature."""

    point: np.ndarray
    value: float
    inverse: np.ndarray | None


def maximise(
    initial_points: Points,
    evaluate: Callable[[Points], dict[Hashable, Evaluation]],
    min_curvature: float = 0.0,
) -> dict[Hashable, Maximum]:
    """Maximise each objective using Newton's method with step halving.

    A fit is omitted from the result if it does not converge, or if its curvature falls below
    ``min_curvature``, which indicates a likelihood with no finite maximum.
    """
    candidates = initial_points
    accepted = {}
    converged = {}
    for _ in range(MAX_ITERATIONS):
        if not candidates:
            break
        evaluations = evaluate(candidates)
        points = candidates
        candidates = {}
        for key, point in points.items():
            current = evaluations[key]
            previous = accepted.get(key)
            if previous and not current.value >= previous.value - NOISE_TOLERANCE:
                candidates[key] = (point + previous.point) / 2
            elif (
                not min_curvature
                or np.linalg.eigvalsh(current.curvature)[0] >= min_curvature
            ):
                inverse = invert(current.curvature) if current.step is None else None
                accepted[key] = Maximum(point, current.value, inverse)
                step = current.step if inverse is None else inverse @ current.gradient
                if step @ current.gradient < GAIN_TOLERANCE:
                    converged[key] = accepted[key]
                else:
                    candidates[key] = point + step
    return converged


def maximise_quasi_newton(
    initial_points: Points,
    evaluate: Callable[[Points], dict[Hashable, Evaluation]],
    precondition: Callable[[Hashable, np.ndarray], np.ndarray],
    max_iterations: int,
) -> Points:
    """Maximise concave objectives using quasi-Newton steps, which do not require the Hessian.

    ``precondition`` applies an approximate inverse curvature. Returns the best point found for each fit.
    """
    candidates = initial_points
    histories = {key: [] for key in initial_points}
    for _ in range(max_iterations):
        if not candidates:
            break
        evaluations = evaluate(candidates)
        points = candidates
        candidates = {}
        for key, point in points.items():
            current, history = evaluations[key], histories[key]
            if history and not current.value >= history[-1][1].value - NOISE_TOLERANCE:
                candidates[key] = (point + history[-1][0]) / 2
                continue
            history.append((point, current))
            step = _quasi_newton_step(history, partial(precondition, key))
            if step @ current.gradient >= GAIN_TOLERANCE / 10:
                candidates[key] = point + step
    return {
        key: history[-1][0] if history else initial_points[key]
        for key, history in histories.items()
    }


def _quasi_newton_step(
    history: list[tuple[np.ndarray, Evaluation]], precondition: Callable
) -> np.ndarray:
    """Compute the next step with the BFGS two-loop recursion (Nocedal 1980) over the full history."""
    point_deltas = np.diff([point for point, _ in history], axis=0)
    gradient_deltas = -np.diff(
        [evaluation.gradient for _, evaluation in history], axis=0
    )
    pairs = [
        (s, y) for s, y in zip(point_deltas, gradient_deltas, strict=True) if s @ y > 0
    ]
    step, alphas = history[-1][1].gradient, []
    for s, y in reversed(pairs):
        alphas.append(s @ step / (s @ y))
        step = step - alphas[-1] * y
    step = precondition(step)
    for s, y in pairs:
        step = step + (alphas.pop() - y @ step / (s @ y)) * s
    return step
