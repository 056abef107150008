"""Symmetric eigendecomposition, solved in single precision and refined to double precision.

Uses the method of Ogita and Aishima ("Iterative refinement for symmetric eigenvalue
decomposition", 2018, and part II on clustered eigenvalues, 2019). Each iteration consists of
matrix products and doubles the number of correct digits.
"""

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_MAX_ITERATIONS = 20


def symmetric_eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the orthonormal eigenvectors as columns.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary basis
    of their eigenspace.
    """
    vectors = _solve_eigenvectors(matrix)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    return values[order], (vectors * signs)[:, order]


def refine_eigenvectors(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run one refinement step; return the vectors and the indices of each eigenvalue cluster.

    A cluster holds eigenvalues too close to distinguish. Its vectors become orthonormal and span
    the correct subspace, but are not resolved into individual eigenvectors.
    """
    gram_residual = np.eye(len(matrix)) - vectors.T @ vectors
    projected = _symmetrise(vectors.T @ matrix @ vectors)
    values = np.diag(projected) / (1 - np.diag(gram_residual))
    spectral_radius = np.abs(values).max()
    error = np.linalg.norm(
        projected - np.diag(values)
    ) + spectral_radius * np.linalg.norm(gram_residual)
    # Corrections scale as error / eigengap. The margin keeps the first-order approximation valid.
    min_gap = 200 * max(error, spectral_radius * _EPSILON)

    order = np.argsort(values)
    labels = np.empty(len(values), int)
    labels[order] = np.cumsum(np.diff(values[order], prepend=-np.inf) > min_gap)
    correction = np.divide(
        projected + values * gram_residual,
        values - values[:, None],
        out=gram_residual / 2,
        where=labels != labels[:, None],
    )
    shared_labels = np.flatnonzero(np.bincount(labels) > 1)
    return vectors + vectors @ correction, [
        np.flatnonzero(labels == label) for label in shared_labels
    ]


def _solve_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    # Shifting and scaling preserve the eigenvectors and let the limited float32 precision
    # resolve the differences between the eigenvalues.
    shifted = matrix - np.mean(np.diag(matrix)) * np.eye(len(matrix))
    if _is_diagonal(shifted, 0):
        return np.eye(len(matrix))
    shifted /= np.abs(shifted).max()
    vectors = np.linalg.eigh(shifted.astype(np.float32)).eigenvectors.astype(np.float64)
    rel_tol = 8 * np.sqrt(len(matrix)) * _EPSILON
    abs_tol = rel_tol * np.linalg.norm(shifted)
    for _ in range(_MAX_ITERATIONS):
        vectors, clusters = refine_eigenvectors(shifted, vectors)
        for indices in clusters:
            block = _symmetrise(vectors[:, indices].T @ shifted @ vectors[:, indices])
            if len(indices) < len(matrix) and not _is_diagonal(block, abs_tol):
                vectors[:, indices] = vectors[:, indices] @ _solve_eigenvectors(block)
        is_orthonormal = (
            np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() <= rel_tol
        )
        if is_orthonormal and _is_diagonal(vectors.T @ shifted @ vectors, abs_tol):
            return vectors
    raise ArithmeticError("The eigenvectors did not reach double precision")


def _symmetrise(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2


def _is_diagonal(matrix: np.ndarray, tolerance: float) -> bool:
    return np.abs(matrix - np.diag(np.diag(matrix))).max() <= tolerance
