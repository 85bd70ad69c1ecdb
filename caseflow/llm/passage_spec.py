"""Thresholds that define a repeated passage, and lower bounds on the k-mers it shares with its source."""

import math
from dataclasses import dataclass
from functools import cached_property

from caseflow.llm.chaining import Alignment

#: Floating-point tolerance, so that values exactly on a threshold are not rejected.
EPSILON = 1e-6


@dataclass(frozen=True)
class PassageSpec:
    """Length and identity thresholds for a repeated passage, which must start and end on words matching its source."""

    min_words: int = 50
    #: Minimum fraction of a passage's words that need no edit.
    min_identity: float = 0.8

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.min_identity < 1:
            raise ValueError(
                "the shortest passage must hold a word, and its identity lie between 0 and 1"
            )

    def admits(self, alignment: Alignment) -> bool:
        """Return whether an alignment meets the length and identity thresholds. Works element-wise on arrays."""
        return (alignment.length >= self.min_words) & (
            alignment.edits <= (1 - self.min_identity) * alignment.length + EPSILON
        )

    def intact_share(self, k: int) -> float:
        """Return the minimum fraction of k-mers left intact, given that each edit breaks up to ``k`` of them.

        A passage of ``n`` words shares at least ``intact_share * n - k + 1`` k-mers with its source.
        """
        return 1 - k * (1 - self.min_identity)

    def least_shared(self, k: int) -> int:
        """Return the minimum number of k-mers of ``k`` words that any passage shares with its source."""
        return math.ceil(self.intact_share(k) * self.min_words - k + 1 - EPSILON)

    @cached_property
    def seed_words(self) -> int:
        """The largest k for which every passage shares two non-overlapping k-mers. Used for the corpus-wide join."""
        return max(
            (k for k in range(1, self.min_words + 1) if self.least_shared(k) > k),
            default=1,
        )

    @cached_property
    def match_words(self) -> int:
        """The largest k for which a passage shares one k-mer per four words. Used for pairwise matching."""
        k_values = range(1, self.min_words + 1)
        return max(
            (k for k in k_values if 4 * self.least_shared(k) >= self.min_words),
            default=1,
        )

    @property
    def shortest_source(self) -> int:
        """Minimum source length in words. Insertions in the copy can make the source shorter than the passage."""
        return math.ceil(self.min_identity * self.min_words - EPSILON)

    @property
    def spread(self) -> float:
        """Maximum ratio of source length to passage length. Deletions from the copy can make the source longer."""
        return 2 - self.min_identity

    @property
    def margin(self) -> int:
        """Maximum source length for a passage of ``2 * min_words`` words. Any longer passage contains one within that limit."""
        return math.ceil(2 * self.min_words * self.spread)
