"""Eigendecomposition of a scatter matrix with high relative accuracy (Veselic and Hari, 1989).

Pivoted Cholesky factors the matrix as L L^T, stopping at its numerical rank. Jacobi rotations of L's columns preserve
that product. Once the columns are orthogonal, their squared norms are the eigenvalues and their directions are the
eigenvectors.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(np.float64).eps
MAX_SWEEPS = 60

# A dimension is treated as linearly dependent on earlier pivots when its residual variance, as a fraction of its
# original variance, is at most this tolerance times the number of dimensions.
RANK_TOLERANCE = 16 * EPSILON


def principal_axes(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    columns = orthogonalise_columns(pivoted_cholesky(scatter))
    norms = np.linalg.norm(columns, axis=0)
    order = np.argsort(-norms, kind="stable")
    signs = np.where(
        columns.max(axis=0, initial=0) >= -columns.min(axis=0, initial=0), 1, -1
    )
    return norms[order] ** 2, (columns * signs / norms)[:, order]


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Return the Cholesky factor L with one column per pivot. L is lower triangular with its rows in pivot order."""
    size = len(matrix)
    residual_diag = matrix.diagonal().copy()
    factor = np.zeros((size, size))
    noise_floor = RANK_TOLERANCE * size * matrix.diagonal()
    is_active = np.ones(size, bool)
    for rank in range(size):
        candidates = np.where(
            is_active & (residual_diag > noise_floor), residual_diag, 0
        )
        if not candidates.any():
            return factor[:, :rank]
        pivot = candidates.argmax()
        column = (matrix[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]) / np.sqrt(
            residual_diag[pivot]
        )
        factor[is_active, rank] = column[is_active]
        residual_diag -= factor[:, rank] ** 2
        is_active[pivot] = False
    return factor


def orthogonalise_columns(factor: np.ndarray) -> np.ndarray:
    """Orthogonalise columns with one-sided Jacobi, using round-robin ordering to rotate disjoint pairs at once."""
    columns = factor.T.copy()
    n_columns = factor.shape[1]
    indices = np.arange(n_columns + n_columns % 2)
    tolerance = EPSILON * max(np.sqrt(len(factor)), 4)
    for _ in range(MAX_SWEEPS):
        n_rotated = 0
        for _ in range(len(indices) - 1):
            left_idx = indices[: len(indices) // 2]
            right_idx = indices[len(indices) // 2 :][::-1]
            is_valid_pair = np.maximum(left_idx, right_idx) < n_columns
            n_rotated += _apply_jacobi_rotations(
                columns, left_idx[is_valid_pair], right_idx[is_valid_pair], tolerance
            )
            indices[1:] = np.roll(indices[1:], 1)
        if not n_rotated:
            return columns.T
    raise ArithmeticError(f"the columns are not orthogonal after {MAX_SWEEPS} sweeps")


def _apply_jacobi_rotations(
    vectors: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray, tolerance: float
) -> int:
    """Orthogonalise the given disjoint row pairs in place and return the number of pairs rotated."""
    left = vectors[left_idx]
    right = vectors[right_idx]
    left_sq = np.vecdot(left, left)
    right_sq = np.vecdot(right, right)
    dot = np.vecdot(left, right)
    needs_rotation = np.abs(dot) > tolerance * np.sqrt(left_sq) * np.sqrt(right_sq)
    # Several angles orthogonalise a pair; choose the one within 45 degrees of zero.
    angle = np.where(
        needs_rotation,
        np.arctan2(
            2 * dot * np.where(right_sq < left_sq, -1, 1), np.abs(right_sq - left_sq)
        )
        / 2,
        0,
    )
    cosine = np.cos(angle)[:, None]
    sine = np.sin(angle)[:, None]
    vectors[left_idx], vectors[right_idx] = (
        cosine * left - sine * right,
        sine * left + cosine * right,
    )
    return int(needs_rotation.sum())
