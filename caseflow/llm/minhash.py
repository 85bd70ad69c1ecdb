"""MinHash signatures and LSH banding with a configurable collision probability for similar sets."""

import math
from dataclasses import dataclass

import numpy as np

from caseflow.llm.arrays import mix64

_CELLS_PER_BATCH = 1 << 17


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, permutations: range
) -> np.ndarray:
    """Return each row's minimum hash under each of the given permutations. Empty rows get zeros."""
    values = (hashes >> 32).astype(np.uint32) | 1
    multipliers = mix64(np.array(permutations) + 1).astype(np.uint32) | 1
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(multipliers), len(offsets) - 1), np.uint32)
    batch_size = max(_CELLS_PER_BATCH // (len(values) + 1), 1)
    for start in range(0, len(multipliers), batch_size):
        permuted = multipliers[start : start + batch_size, None] * values
        signatures[start : start + batch_size, nonempty_rows] = np.minimum.reduceat(
            permuted, offsets[nonempty_rows], axis=1
        )
    return np.ascontiguousarray(signatures.T)


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets collide if their signatures match on all ``rows`` of at least one band."""

    rows: int
    bands: int

    @classmethod
    def catching(
        cls, similarity: float, miss_probability: float, rows: int
    ) -> "Banding":
        """Choose the fewest bands with a false negative rate of at most ``miss_probability`` at this Jaccard similarity."""
        if similarity >= 1:
            return cls(rows, 1)
        return cls(
            rows,
            math.ceil(math.log(miss_probability) / math.log1p(-(similarity**rows))),
        )

    @property
    def permutations(self) -> range:
        """Indices of the permutations used by the bands."""
        return range(self.rows * self.bands)

    def keys(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one 64-bit bucket key per set and band. Different bands produce different keys."""
        signatures = compute_signatures(hashes, offsets, self.permutations).reshape(
            len(offsets) - 1, self.bands, self.rows
        )
        keys = mix64(np.arange(1, self.bands + 1))
        for row in range(self.rows):
            keys = mix64(keys + signatures[:, :, row])
        return keys.view(np.int64)
