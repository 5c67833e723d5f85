"""Inversion of positive definite matrices.

These routines deliberately use the Cholesky factor. The multithreaded LU behind ``numpy.linalg.inv`` and ``solve``
can deadlock in a process that has forked (OpenBLAS 0.3.30), and PySpark forks to start its JVM.
"""

from __future__ import annotations

import numpy as np

# Matrices up to this size are factorised on one thread.
_SINGLE_THREAD_SIZE = 64


def inverse_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Return the lower triangular W such that W @ matrix @ W.T is the identity."""
    return _invert_lower(np.linalg.cholesky(matrix))


def invert(matrix: np.ndarray) -> np.ndarray:
    inv_factor = inverse_cholesky(matrix)
    return inv_factor.T @ inv_factor


def _invert_lower(factor: np.ndarray) -> np.ndarray:
    if len(factor) <= _SINGLE_THREAD_SIZE:
        return np.linalg.inv(factor)
    mid = len(factor) // 2
    inv_top = _invert_lower(factor[:mid, :mid])
    inv_bottom = _invert_lower(factor[mid:, mid:])
    return np.block(
        [
            [inv_top, factor[:mid, mid:]],
            [-inv_bottom @ factor[mid:, :mid] @ inv_top, inv_bottom],
        ]
    )
