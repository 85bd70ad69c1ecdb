"""Sparse matrices in coordinate (COO) format, used for batches of rows within a task and for label graphs."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class CooMatrix:
    """A sparse matrix stored as three equal-length arrays. Entries with duplicate coordinates are implicitly summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_batch(cls, batch: pa.RecordBatch) -> Self:
        """Build a matrix from a batch of sparse rows with ``indices`` and ``values`` columns."""
        rows = np.repeat(
            np.arange(batch.num_rows), batch["indices"].value_lengths().to_numpy()
        )
        return cls(
            rows,
            batch["indices"].flatten().to_numpy(),
            batch["values"].flatten().to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.values)

    def __getitem__(self, key: np.ndarray | slice) -> Self:
        return type(self)(self.rows[key], self.columns[key], self.values[key])

    def __abs__(self) -> Self:
        return type(self)(self.rows, self.columns, np.abs(self.values))

    def __add__(self, other: Self) -> Self:
        return type(self)(*map(np.append, vars(self).values(), vars(other).values()))

    @property
    def transposed(self) -> Self:
        """The transpose of this matrix."""
        return type(self)(self.columns, self.rows, self.values)

    def renumbered(self, index_map: np.ndarray) -> Self:
        """Remap the row and column indices of a square matrix through ``index_map``."""
        return type(self)(index_map[self.rows], index_map[self.columns], self.values)

    def summed(self, n_columns: int) -> Self:
        """Return an equivalent matrix with duplicate entries summed into one."""
        flat_indices, group_ids = np.unique(
            self.rows * n_columns + self.columns, return_inverse=True
        )
        return type(self)(
            flat_indices // n_columns,
            flat_indices % n_columns,
            np.bincount(group_ids, self.values).astype(float),
        )

    def times(self, vectors: np.ndarray, n_rows: int) -> np.ndarray:
        """Multiply by a dense matrix, giving a result with ``n_rows`` rows."""
        product = np.zeros((n_rows, vectors.shape[1]), order="F")
        for j in range(vectors.shape[1] if len(self) else 0):
            product[:, j] = np.bincount(
                self.rows, self.values * vectors[self.columns, j], n_rows
            )
        return product

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all ordered pairs of entries in the same row, including self-pairs. Rows must be sorted."""
        starts = np.searchsorted(self.rows, self.rows)
        ends = np.searchsorted(self.rows, self.rows, "right")
        first = np.repeat(np.arange(len(self)), ends - starts)
        return first, np.arange(len(first)) + (ends - np.cumsum(ends - starts))[first]


def unit_vectors(size: int, indices: np.ndarray) -> np.ndarray:
    """Return the columns of the identity matrix at the given indices."""
    vectors = np.zeros((size, len(indices)))
    vectors[indices, np.arange(len(indices))] = 1
    return vectors


def split_into_blocks(
    indices: np.ndarray, vector_length: int, min_block_size: int = 1
) -> list[np.ndarray]:
    """Split vector indices into blocks whose vectors take at most 16 MB, unless ``min_block_size`` requires more."""
    block_size = max(2**21 // max(vector_length, 1), min_block_size)
    return [
        indices[start : start + block_size]
        for start in range(0, len(indices), block_size)
    ]
