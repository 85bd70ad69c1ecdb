"""Backward elimination with a cost per round that is nearly independent of the number of terms.

The covariance is diag(own) + G G^T, where G has few columns. Dropping terms changes all estimates by G @ shift and can
only reduce their variances. A term therefore can't become insignificant until the shift reaches a certain norm, and
until then only a shortlist needs updating. Long shortlists are shortlisted recursively. The elimination order is exactly
the same as when refitting after every round.
"""

import math
from collections.abc import Callable, Generator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from caseflow.models.fits import TIE_TOLERANCE, find_least_significant
from caseflow.models.wide.entries import split_into_blocks

# Up to _FOLLOWED terms are updated in every round. Above that, one in eight is shortlisted, and a third of the shortlist
# is eligible for elimination.
_FOLLOWED, _NARROWING, _RESERVE = 512, 8, 3

# Yields the index and t statistic of each dropped term. Returns the mask of remaining terms, the shift, and the matrix
# by which to right-multiply G.
EliminationRounds = Generator[
    tuple[int, float], None, tuple[np.ndarray, np.ndarray, np.ndarray]
]


class TermSubset(NamedTuple):
    """A subset of a fit's terms, with indices in ``places`` and rows of G in ``directions``.

    Variances are not scaled by the residual variance.
    """

    places: np.ndarray
    estimates: np.ndarray
    own: np.ndarray
    directions: np.ndarray


@dataclass
class RefitState:
    """The latest fit's residual sum of squares (positive) and degrees of freedom, and a name lookup to break ties."""

    unexplained: float
    degrees: int
    name_of: Callable[[int], str]

    def drop(
        self,
        terms: TermSubset,
        max_score: float = math.inf,
        max_shift: float = math.inf,
    ) -> EliminationRounds:
        """Drop terms that score below ``max_score``, until the norm of the shift exceeds ``max_shift``.

        A term's score is its absolute t statistic times the residual standard error. Within ``max_shift``, no term
        outside ``terms`` scores below ``max_score``.
        """
        rank = terms.directions.shape[1]
        is_active, shift, transform = (
            np.ones(len(terms.places), bool),
            np.zeros(rank),
            np.eye(rank),
        )
        while is_active.any() and (slack := max_shift - math.sqrt(shift @ shift)) >= 0:
            active, estimates = (
                np.flatnonzero(is_active),
                terms.estimates - terms.directions @ shift,
            )
            transformed_blocks = (
                terms.directions[block] @ transform
                for block in split_into_blocks(active, rank)
            )
            low_rank_variances = np.concatenate(
                [np.einsum("ij,ij->i", rows, rows) for rows in transformed_blocks]
            )
            std_devs = np.sqrt(terms.own[active] + low_rank_variances)
            scores = np.abs(estimates[active]) / std_devs
            is_selected, threshold, safe_shift = self._shortlist(
                scores, np.sqrt(low_rank_variances) / std_devs
            )
            selected = active[is_selected]
            subset = TermSubset(
                terms.places[selected],
                estimates[selected],
                terms.own[selected],
                terms.directions[selected] @ transform,
            )
            eliminate = (
                self.drop
                if _FOLLOWED < len(selected) <= len(active) // 2
                else self._follow
            )
            is_active[selected], sub_shift, sub_transform = yield from eliminate(
                subset, min(max_score, threshold), min(slack, safe_shift)
            )
            if is_active[selected].all():
                break
            shift, transform = shift + transform @ sub_shift, transform @ sub_transform
        return is_active, shift, transform

    @property
    def _spread(self) -> float:
        return math.sqrt(self.unexplained / self.degrees)

    def _shortlist(
        self, scores: np.ndarray, sensitivities: np.ndarray
    ) -> tuple[np.ndarray, float, float]:
        """Return a shortlist mask, a lower bound on all other scores, and the shift norm up to which the bound holds."""
        if len(scores) <= _FOLLOWED:
            return np.ones(len(scores), bool), math.inf, math.inf
        size = max(len(scores) // _NARROWING, _FOLLOWED // 2)
        threshold = np.partition(scores, size // _RESERVE)[size // _RESERVE]
        threshold += 2 * TIE_TOLERANCE * (self._spread + threshold)
        with np.errstate(divide="ignore", invalid="ignore"):
            safe_shifts = np.where(
                scores > threshold, (scores - threshold) / sensitivities, -1
            )
        is_selected = (safe_shifts < np.partition(safe_shifts, size)[size]) | (
            safe_shifts < 0
        )
        return is_selected, threshold, safe_shifts[~is_selected].min(initial=math.inf)

    def _follow(
        self, terms: TermSubset, max_score: float, max_shift: float
    ) -> EliminationRounds:
        """Like ``drop``, but downdate every term in each round, in square-root form (Potter and Stern, 1963)."""
        indices, estimates, diagonal, low_rank = terms
        rank = low_rank.shape[1]
        variances = diagonal + np.einsum("ij,ij->i", low_rank, low_rank)
        is_active = np.ones(len(indices), bool)
        shift = np.zeros(rank)
        transform = np.eye(rank)
        for _ in indices:
            active, residual_std = is_active.nonzero()[0], self._spread
            t_stats = (
                estimates[active]
                / np.sqrt(np.where(variances > 0, variances, np.nan)[active])
                / residual_std
            )
            if (
                np.abs(t_stats).min() + TIE_TOLERANCE
            ) * residual_std >= max_score or math.sqrt(shift @ shift) > max_shift:
                break
            position = find_least_significant(
                t_stats, lambda i, active=active: self.name_of(indices[active[i]])
            )
            term = active[position]
            yield indices[term], t_stats[position]

            transformed_row = low_rank[term] @ transform
            direction = transform @ transformed_row
            variance = diagonal[term] + transformed_row @ transformed_row
            cov_column, step, is_active[term] = (
                low_rank @ direction,
                estimates[term] / variance,
                False,
            )
            self.unexplained += estimates[term] * step
            self.degrees += 1
            estimates = estimates - cov_column * step
            variances = variances - cov_column**2 / variance
            shift = shift + direction * step
            transform -= (
                direction / (variance + math.sqrt(variance * diagonal[term]))
            )[:, None] * transformed_row
        return is_active, shift, transform
