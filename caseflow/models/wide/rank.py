"""Compute the numerical rank of a wide design, and the columns to drop for full rank, without a full SVD.

The number of singular values of X at or below a tolerance equals the number of non-positive eigenvalues of
X^T X - tolerance^2 I. By inertia additivity (Haynsworth, 1968), that is the sum of the counts for the label block and
for its Schur complement on the narrow border.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np

from caseflow.models.triangles import invert_triangular, compute_r_factor
from caseflow.models.wide.design import BorderedFactor
from caseflow.models.wide.entries import split_into_blocks

# Ensures that a singular value equal to the tolerance never counts towards the rank, regardless of rounding.
_ROUNDING_TOLERANCE = 1e-13


class RankTest:
    """A numerical rank test for selected columns of a design, at a positive absolute tolerance.

    Attributes:
        nullity: The number of singular values at or below the tolerance.
        rank: The number of singular values above the tolerance.
    """

    def __init__(
        self, factor: BorderedFactor, columns: Sequence[int], tolerance: float
    ) -> None:
        shift = tolerance**2 * (1 + _ROUNDING_TOLERANCE)
        self._reduction = reduction = factor.reduce(columns, shift)
        # The Schur complement is E^T E - shift * Z^T Z, where E = XZ for the basis Z. Once Z is orthonormal, the
        # eigenvalue signs follow from the singular values of E, which avoids squaring large columns.
        r_inverse = invert_triangular(compute_r_factor(reduction.basis))
        _, sigma, vt = np.linalg.svd(reduction.triangle @ r_inverse)
        self._border_diagonal = (reduction.basis @ (r_inverse @ vt.T)) ** 2 @ (
            1 / (sigma**2 - shift)
        )
        self.nullity = reduction.factor.nullity + int(
            np.count_nonzero(sigma**2 <= shift)
        )
        self.rank = len(columns) - self.nullity

    def redundant_from_last(self, protected: int = 0) -> Iterator[int]:
        """Yield the positions of columns whose removal preserves the rank, last first, except the first ``protected``.

        These columns have a negative diagonal entry in inv(X^T X - tolerance^2 I), so they contribute to the null space.
        """
        reduction = self._reduction
        positions = np.flatnonzero(
            reduction.label_diagonal(exact=False) + self._border_diagonal < 0
        )[::-1]
        for block in split_into_blocks(
            positions[positions >= protected], reduction.n_labels
        ):
            if not reduction.factor.is_direct:
                block = block[
                    reduction.label_diagonal_at(block) + self._border_diagonal[block]
                    < 0
                ]
            yield from block.tolist()


def find_dependent_columns(
    factor: BorderedFactor, columns: Sequence[int], tolerance: float, protected: int = 0
) -> tuple[list[int], int]:
    """Return the positions of the columns that ``reduce_to_full_rank`` drops, last first, and the remaining rank."""
    rank_test = RankTest(factor, columns, tolerance)
    redundant, dropped = rank_test.redundant_from_last(protected), []

    def run_test_after_dropping(count: int) -> RankTest:
        return RankTest(factor, np.delete(columns, dropped[:count]), tolerance)

    # Dropping a column reduces the nullity by at most one, and a subset of full-rank columns also has full rank. So
    # double the count until the rank is full, then binary search for the minimum.
    lower_bound = 0
    while rank_test.nullity and (
        batch := list(islice(redundant, max(rank_test.nullity, len(dropped))))
    ):
        lower_bound = len(dropped) + rank_test.nullity
        dropped += batch
        rank_test = run_test_after_dropping(len(dropped))
    if rank_test.nullity:
        return dropped, rank_test.rank
    count = bisect_left(
        range(len(dropped)),
        True,
        lower_bound,
        key=lambda count: not run_test_after_dropping(count).nullity,
    )
    return dropped[:count], len(columns) - count
