"""Linear algebra for upper triangular matrices, built on matrix products so that thousands of columns take seconds."""

import numpy as np

_BASE_CASE_SIZE = 64


def column_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each column, avoiding overflow."""
    max_abs = np.abs(matrix).max(axis=0, initial=0.0)
    return max_abs * np.linalg.norm(matrix / np.where(max_abs > 0, max_abs, 1), axis=0)


def normalize_columns(matrix: np.ndarray) -> np.ndarray:
    """Scale each column to unit norm, leaving all-zero columns unchanged."""
    norms = column_norms(matrix)
    return matrix / np.where(norms > 0, norms, 1)


def compute_r_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the R factor of the QR decomposition, padded with zero rows to be square."""
    r_factor = np.linalg.qr(matrix, mode="r")
    return np.pad(r_factor, [(0, matrix.shape[1] - len(r_factor)), (0, 0)])


def invert_triangular(matrix: np.ndarray) -> np.ndarray:
    """Invert an upper triangular matrix with no zeros on its diagonal."""
    if len(matrix) <= _BASE_CASE_SIZE:
        return np.linalg.inv(matrix)
    half = len(matrix) // 2
    inverse = np.zeros(matrix.shape)
    inverse[:half, :half], inverse[half:, half:] = invert_triangular(
        matrix[:half, :half]
    ), invert_triangular(matrix[half:, half:])
    inverse[:half, half:] = (
        -inverse[:half, :half] @ matrix[:half, half:] @ inverse[half:, half:]
    )
    return inverse


def singular_values_exceed(r_factor: np.ndarray, threshold: float) -> bool:
    """Return whether all singular values exceed ``threshold``, i.e. threshold × the inverse has spectral norm < 1."""
    if (np.abs(np.diag(r_factor)) <= threshold).any():
        return False
    with np.errstate(over="ignore", invalid="ignore"):
        scaled_inverse = threshold * invert_triangular(r_factor)
    if not np.abs(scaled_inverse).max(initial=0.0) < 1:
        return False
    if np.linalg.norm(scaled_inverse) < 1:
        return True
    try:
        np.linalg.cholesky(
            np.eye(len(scaled_inverse)) - scaled_inverse @ scaled_inverse.T
        )
    except np.linalg.LinAlgError:
        return False
    return True
