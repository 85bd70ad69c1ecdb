"""Exact top-k inner product search over sparse, non-negative vectors (Ding and Suel, 2011)."""

import numpy as np

from caseflow.llm.arrays import mark_key_changes, expand_ranges, offsets_to_row_ids


class BlockMaxIndex:
    """An inverted index that stores the maximum weight of each term in each block of rows.

    The maxima give an upper bound on the score of every row in a block. A search scans blocks in descending order of
    that bound and skips those that cannot reach the k-th best score. Bounds are tightest if similar rows are adjacent.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        n_terms: int,
        block_rows: int = 32,
    ) -> None:
        order = np.argsort(terms, kind="stable")
        self._rows = offsets_to_row_ids(offsets)[order]
        self._weights = weights[order]
        self._n_blocks = (len(offsets) - 1) // block_rows + 1
        # A segment holds the postings of one term in one block.
        segment_starts = np.flatnonzero(
            mark_key_changes(terms[order], self._rows // block_rows)
        )
        self._segment_bounds = np.append(segment_starts, len(order))
        self._segment_blocks = self._rows[segment_starts] // block_rows
        self._segment_maxima = np.maximum.reduceat(self._weights, segment_starts)
        self._term_bounds = np.searchsorted(
            terms[order][segment_starts], np.arange(n_terms + 1)
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows with positive scores, and their scores. Ties are broken by lowest row index."""
        term_indices, segments = expand_ranges(
            self._term_bounds[terms], self._term_bounds[terms + 1]
        )
        blocks = self._segment_blocks[segments]
        query_weights = weights[term_indices]
        upper_bounds = np.bincount(
            blocks, query_weights * self._segment_maxima[segments], self._n_blocks
        )
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = 8
        while len(pending):
            block_mask = np.zeros(self._n_blocks, bool)
            block_mask[pending[:batch_size]] = True
            segment_mask = block_mask[blocks]
            new_rows, new_scores = self._score(
                segments[segment_mask], query_weights[segment_mask]
            )
            rows = np.concatenate([rows, new_rows])
            scores = np.concatenate([scores, new_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = batch_size * 4
            if len(rows) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return rows, scores

    def _score(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        segment_indices, postings = expand_ranges(
            self._segment_bounds[segments], self._segment_bounds[segments + 1]
        )
        rows, inverse = np.unique(self._rows[postings], return_inverse=True)
        return rows, np.bincount(
            inverse, query_weights[segment_indices] * self._weights[postings]
        )
