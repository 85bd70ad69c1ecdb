"""A generalised suffix automaton (Blumer et al., 1985) that recognises every substring of a set of sequences."""

from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd

from caseflow.llm.arrays import expand_ranges

_SYMBOLS_PER_LANE = 64


class SuffixAutomaton:
    """A suffix automaton stored in flat arrays, with at most two states per input symbol; state 0 is the empty string.

    Each state represents the suffixes of one substring that are at most ``lengths[state]`` symbols long and longer
    than ``lengths[links[state]]``.
    """

    def __init__(self, sequences: Iterable[Sequence[int]], n_symbols: int) -> None:
        builder = _AutomatonBuilder()
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = builder.extend(state, symbol)
        self.lengths = np.array(builder.lengths)
        self.links = np.maximum(builder.links, 0)
        self._n_symbols = n_symbols
        keys = [
            state * n_symbols + symbol
            for state, transitions in enumerate(builder.moves)
            for symbol in transitions
        ]
        self._transitions = pd.Index(keys, dtype=np.int64)
        self._targets = np.array(
            [
                target
                for transitions in builder.moves
                for target in transitions.values()
            ],
            np.int64,
        )

    def stream(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, horizon: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each position, or zeros outside the ranges.

        All symbols in the ranges must occur in the sequences. Ranges are split into vectorized lanes, each with a
        warm-up prefix, so lengths are exact up to ``horizon`` and may be underestimated beyond it.
        """
        states = np.zeros(len(symbols), np.int64)
        match_lengths = np.zeros(len(symbols), np.int64)
        range_indices, lanes = expand_ranges(
            np.zeros_like(starts),
            (ends - starts + _SYMBOLS_PER_LANE - 1) // _SYMBOLS_PER_LANE,
        )
        lane_start = starts[range_indices] + lanes * _SYMBOLS_PER_LANE
        position, lane_end = np.maximum(
            lane_start - horizon + 1, starts[range_indices]
        ), np.minimum(lane_start + _SYMBOLS_PER_LANE, ends[range_indices])
        state, length = np.zeros_like(position), np.zeros_like(position)
        while len(position):
            transition = self._transitions.get_indexer(
                state * self._n_symbols + symbols[position]
            )
            # A lane with no matching transition follows its suffix link and retries the same symbol.
            has_transition = transition >= 0
            state = np.where(
                has_transition, self._targets[transition], self.links[state]
            )
            length = np.where(has_transition, length + 1, self.lengths[state])
            should_record = has_transition & (position >= lane_start)
            states[position[should_record]], match_lengths[position[should_record]] = (
                state[should_record],
                length[should_record],
            )
            position = position + has_transition
            is_active = position < lane_end
            position, lane_start, lane_end, state, length = (
                values[is_active]
                for values in (position, lane_start, lane_end, state, length)
            )
        return states, match_lengths

    def shorten(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Follow suffix links to the states of the suffixes with the given lengths, which must be positive."""
        states = states.copy()
        while len(
            too_long := np.flatnonzero(self.lengths[self.links[states]] >= lengths)
        ):
            states[too_long] = self.links[states[too_long]]
        return states


class _AutomatonBuilder:
    """Builds the automaton online; construction can restart from state 0 for each sequence."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.lengths, self.links = [0], [-1]

    def extend(self, last_state: int, symbol: int) -> int:
        if symbol in self.moves[last_state]:
            return self._solid_target(last_state, symbol)
        new_state = self._add(self.lengths[last_state] + 1, 0, {})
        state = last_state
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._solid_target(state, symbol)
        return new_state

    def _solid_target(self, state: int, symbol: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``symbol``, cloning the target if needed."""
        target = self.moves[state][symbol]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            self.lengths[state] + 1, self.links[target], dict(self.moves[target])
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone

    def _add(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.moves.append(transitions)
        self.lengths.append(length)
        self.links.append(link)
        return len(self.moves) - 1
