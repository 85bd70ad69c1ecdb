"""Verify LSH candidate pairs using sequential Bayesian pruning (Satuluri and Parthasarathy, 2012).

Each MinHash value of two sets matches with probability equal to their Jaccard similarity. Signatures are compared
in batches, and a candidate is pruned as soon as its posterior probability of reaching the threshold is negligible.
Exact Jaccard similarity is only computed for candidates that pass every batch.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd

from caseflow.llm.arrays import mark_key_changes, expand_ranges
from caseflow.llm.minhash import Banding, compute_signatures


@dataclass(frozen=True)
class SimilaritySpec:
    """Similarity threshold and recall settings for near-duplicate detection."""

    shingle_words: int = 5
    threshold: float = 0.8
    #: Upper bound on the probability that a similar pair shares no band, and on the posterior probability that a
    #: pruned candidate is similar.
    miss_probability: float = 1e-6
    band_rows: int = 6
    batch_hashes: int = 64
    batches: int = 4

    @property
    def banding(self) -> Banding:
        return Banding.catching(self.threshold, self.miss_probability, self.band_rows)


def min_matching_hashes(
    n_hashes: int, threshold: float, miss_probability: float
) -> int:
    """Return how many hashes must match for the posterior P(similarity >= threshold) to reach ``miss_probability``.

    Under a uniform prior the posterior is a beta distribution, whose tail is a binomial sum.
    """
    trials = n_hashes + 1
    terms = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(n_hashes)
    )
    return next(
        (m for m, tail in enumerate(accumulate(terms)) if tail >= miss_probability),
        n_hashes,
    )


class SimilarityVerifier:
    """Clusters similar shingle sets within a size-bounded block of documents."""

    def __init__(self, spec: SimilaritySpec) -> None:
        self._banding = spec.banding
        self._batch_hashes = spec.batch_hashes
        self._threshold = Fraction(spec.threshold).limit_denominator()
        self._floors = [
            min_matching_hashes(
                batch * spec.batch_hashes, spec.threshold, spec.miss_probability
            )
            for batch in range(1, spec.batches + 1)
        ]
        # Use separate permutations: reusing the hashes that generated a candidate pair would bias its posterior.
        start = self._banding.permutations.stop
        self._permutations = range(start, start + spec.batches * spec.batch_hashes)

    def merge(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Merge the components of similar sets, assigning each merged component its minimum label.

        Set ``i`` is compared with the first ``limits[i]`` sets. Sets that already share a label are skipped, so a
        cluster of duplicates needs only one exact comparison per member.
        """
        keys = self._banding.keys(hashes, offsets)
        signatures = compute_signatures(hashes, offsets, self._permutations)
        comparator = _ExactSetComparator(hashes, offsets, self._threshold)
        labels = labels.copy()
        for row in np.flatnonzero(limits * np.diff(offsets)).tolist():
            unmerged_rows = np.flatnonzero(labels[: limits[row]] != labels[row])
            candidates = unmerged_rows[(keys[unmerged_rows] == keys[row]).any(axis=1)]
            if not len(candidates):
                continue
            remaining, match_counts = self._prune(signatures, row, candidates)
            remaining = remaining[np.lexsort((-match_counts, labels[remaining]))]
            is_best_in_component = mark_key_changes(labels[remaining])
            for rows_to_check in (
                remaining[is_best_in_component],
                remaining[~is_best_in_component],
            ):
                similar_rows = comparator.similar(
                    row, rows_to_check[labels[rows_to_check] != labels[row]]
                )
                if len(similar_rows):
                    labels_to_merge = np.append(labels[similar_rows], labels[row])
                    labels[np.isin(labels, labels_to_merge, kind="sort")] = (
                        labels_to_merge.min()
                    )
        return labels

    def _prune(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        match_counts = np.zeros(len(candidates), np.int64)
        for batch, min_matches in enumerate(self._floors):
            columns = slice(
                batch * self._batch_hashes, (batch + 1) * self._batch_hashes
            )
            match_counts += (
                signatures[candidates, columns] == signatures[row, columns]
            ).sum(axis=1)
            keep_mask = match_counts >= min_matches
            candidates = candidates[keep_mask]
            match_counts = match_counts[keep_mask]
        return candidates, match_counts


class _ExactSetComparator:
    """Checks the exact Jaccard similarity of one set against many, using integer arithmetic."""

    def __init__(
        self, hashes: np.ndarray, offsets: np.ndarray, threshold: Fraction
    ) -> None:
        self._members, unique_hashes = pd.factorize(hashes)
        self._bounds = offsets
        self._sizes = np.diff(offsets)
        self._threshold = threshold
        self._last_holder = np.full(len(unique_hashes), -1, np.int32)

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        if not len(candidates):
            return candidates
        self._last_holder[self._members[self._bounds[row] : self._bounds[row + 1]]] = (
            row
        )
        set_ids, indices = expand_ranges(
            self._bounds[candidates], self._bounds[candidates + 1]
        )
        intersection = np.bincount(
            set_ids[self._last_holder[self._members[indices]] == row],
            minlength=len(candidates),
        )
        union = self._sizes[candidates] + self._sizes[row] - intersection
        return candidates[
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        ]
