"""Build fuzzy passage matches from the seeds shared by two word sequences: extend, chain and align.

Seeds are extended into maximal exact matches. Matches that are in the same order in both sequences are chained, with
a cost for every word skipped (Abouelhoda and Ohlebusch, 2005). The gaps and the ends of a chain are then aligned by
the greedy furthest-reaching method with an X-drop (Zhang et al., 2000).
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from operator import ne
from typing import NamedTuple

import numpy as np

#: Chaining penalty per word skipped in either sequence, as a fraction of a matched word's score.
_GAP_COST = 0.1
#: Matches on both sides of an insertion can overlap. Chaining ignores up to this many words at each end.
_MAX_OVERLAP = 3
#: X-drop thresholds: alignment stops after about this many consecutive edits at a chain's end and inside a gap.
_END_PATIENCE, _GAP_PATIENCE = 5, 24
#: Exact matches are extended in blocks of this many words before falling back to one word at a time.
_STRIDE = 16
_UNREACHABLE = 1 << 20


class Alignment(NamedTuple):
    """Half-open word ranges in a text and in its source, and the number of edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int = 0

    @property
    def length(self) -> int:
        return self.end - self.start

    @property
    def diagonal(self) -> int:
        return self.source_start - self.start


class _Extension(NamedTuple):
    """The number of words an extension consumes from each sequence, and its edit count."""

    words: int
    source_words: int
    edits: int


class PrefixMaxTree:
    """A Fenwick tree for prefix-maximum queries."""

    def __init__(self, size: int, default: tuple) -> None:
        self._tree = [default] * (size + 1)

    def offer(self, position: int, entry: tuple) -> None:
        """Update the zero-based ``position`` with ``entry`` if it exceeds the current value."""
        position += 1
        while position < len(self._tree) and entry > self._tree[position]:
            self._tree[position] = entry
            position += position & -position

    def best(self, count: int) -> tuple:
        """Return the maximum entry among the first ``count`` positions."""
        best = self._tree[0]
        while count:
            best = max(best, self._tree[count])
            count -= count & -count
        return best


def find_exact_matches(
    words: Sequence[int],
    source: Sequence[int],
    anchors: Iterable[tuple[int, int]],
    seed_words: int,
) -> list[Alignment]:
    """Return the maximal exact matches around anchors (position, source position), skipping false positives."""
    matches, end_by_diagonal = [], {}
    for pos, source_pos in sorted(anchors):
        shift = source_pos - pos
        if pos < end_by_diagonal.get(shift, 0):
            continue
        start = pos
        end = pos
        min_start = max(0, -shift)
        max_end = min(len(words), len(source) - shift)
        while (next_end := end + _STRIDE) <= max_end and words[end:next_end] == source[
            end + shift : next_end + shift
        ]:
            end = next_end
        while end < max_end and words[end] == source[end + shift]:
            end += 1
        if end - pos >= seed_words:
            while start > min_start and words[start - 1] == source[start - 1 + shift]:
                start -= 1
            matches.append(Alignment(start, end, start + shift, end + shift))
            end_by_diagonal[shift] = end
    return matches


def chain(matches: Sequence[Alignment]) -> Iterator[list[Alignment]]:
    """Partition matches into collinear chains, highest score first. Match ends are trimmed to avoid overlaps.

    The gap cost is linear, so the best predecessor of a match maximizes ``score + cost * (end + source_end)`` among
    those that end before it in both sequences. It is found with a sweep line over one sequence and a prefix-maximum
    query over the other.
    """
    trimmed = [_trim_match(match) for match in matches]
    source_ends = sorted({match.source_end for match in trimmed})
    tree = PrefixMaxTree(len(source_ends), (float("-inf"), -1))
    events = [(m.start, True, i) for i, m in enumerate(trimmed)] + [
        (m.end, False, i) for i, m in enumerate(trimmed)
    ]
    scores = [float(match.length) for match in matches]
    predecessors = [-1] * len(matches)
    for _, is_start, i in sorted(events):
        match = trimmed[i]
        if is_start:
            priority, best = tree.best(bisect_right(source_ends, match.source_start))
            if (gain := priority - _GAP_COST * (match.start + match.source_start)) > 0:
                scores[i], predecessors[i] = scores[i] + gain, best
        else:
            priority = scores[i] + _GAP_COST * (match.end + match.source_end)
            tree.offer(bisect_left(source_ends, match.source_end), (priority, i))

    visited = {-1}
    for i in sorted(range(len(trimmed)), key=lambda i: -scores[i]):
        chained = []
        while i not in visited:
            visited.add(i)
            chained.append(trimmed[i])
            i = predecessors[i]
        if chained:
            yield chained[::-1]


def align_chain(
    words: list[int],
    source: list[int],
    matches: Sequence[Alignment],
    min_identity: float,
) -> Iterator[Alignment]:
    """Align a chain's gaps and extend its ends, splitting the chain at any gap of unrelated text."""
    penalty = 1 / (1 - min_identity)

    def extend_left(match: Alignment, min_start: int) -> Alignment:
        origin = (match.start - 1, match.source_start - 1)
        max_lengths = (match.start - min_start, match.source_start)
        length, source_length, edits = _extend_chain_end(
            words, source, origin, max_lengths, -1, penalty
        )
        return Alignment(
            match.start - length,
            match.end,
            match.source_start - source_length,
            match.source_end,
            edits,
        )

    passage = extend_left(matches[0], 0)
    for match in matches[1:]:
        max_lengths = match.start - passage.end, match.source_start - passage.source_end
        # Fast path for the most common gap: the trimmed ends of two matches around at most one substitution.
        if max_lengths[0] == max_lengths[1] <= 2 * _MAX_OVERLAP + 1:
            edits = sum(
                map(
                    ne,
                    words[passage.end : match.start],
                    source[passage.source_end : match.source_start],
                )
            )
            if edits <= 1:
                passage = _append_match(passage, match, edits)
                continue
        best, full_gap = _search_extension(
            words,
            source,
            (passage.end, passage.source_end),
            max_lengths,
            1,
            penalty,
            _GAP_PATIENCE,
        )
        if full_gap:
            passage = _append_match(passage, match, full_gap.edits)
        else:
            yield _apply_extension(passage, best)
            passage = extend_left(match, passage.end + best.words)
    max_lengths = len(words) - passage.end, len(source) - passage.source_end
    yield _apply_extension(
        passage,
        _extend_chain_end(
            words, source, (passage.end, passage.source_end), max_lengths, 1, penalty
        ),
    )


def mark_extendable_matches(
    codes: np.ndarray,
    source: np.ndarray,
    matches: Sequence[Alignment],
    min_words: int,
    min_identity: float,
) -> np.ndarray:
    """Return a mask of the matches that ``extend_matches`` could extend into a passage, as a cheap prefilter.

    Uses a lower bound on edits: a word must cost one if it equals no source word within the band of diagonals.
    """
    flank_size = 2 * min_words
    max_edit_rate = 1 - min_identity
    coords = _match_coordinates(matches)
    low_bits = codes.astype(np.int16), source.astype(np.int16)
    flanks, bands = _build_flank_bands(
        *low_bits, coords, flank_size, round(flank_size * max_edit_rate)
    )
    min_edits = np.cumulative_sum(
        (bands != flanks[:, None]).all(axis=1), axis=0, include_initial=True
    )
    lengths = coords[1] - coords[0]
    return (
        _best_scores_by_left_extension(
            min_edits, min_words - lengths, max_edit_rate
        ).max(axis=0)
        + max_edit_rate * lengths
        > -1e-6
    )


def extend_matches(
    codes: np.ndarray,
    source: np.ndarray,
    matches: Sequence[Alignment],
    min_words: int,
    min_identity: float,
) -> list[Alignment]:
    """Extend each match to its best-scoring alignment of at least ``min_words``, adding up to twice that per side.

    Unlike ``align_chain``, this also accepts ends that lower the score, which a short passage may need to reach the
    minimum length. If no such alignment exists, the result is too short or has far more edits than words.
    """
    starts, ends, source_starts, source_ends = coords = _match_coordinates(matches)
    max_edit_rate = 1 - min_identity
    words_needed = min_words - (ends - starts)
    left_cols = np.arange(len(matches))
    limits = 2 * min_words, round(2 * min_words * max_edit_rate)
    edits, shifts = _compute_banded_edit_distances(
        *_build_flank_bands(
            codes.astype(np.int64), source.astype(np.int64), coords, *limits
        )
    )
    lengths = np.arange(len(edits))[:, None]
    right_cols = left_cols + len(matches)
    left = _best_scores_by_left_extension(edits, words_needed, max_edit_rate).argmax(
        axis=0
    )
    right = np.where(
        lengths >= words_needed - left,
        max_edit_rate * lengths - edits[:, len(matches) :],
        -np.inf,
    ).argmax(axis=0)
    source_range = (
        source_starts - left - shifts[left, left_cols],
        source_ends + right + shifts[right, right_cols],
    )
    extended = np.array(
        [
            starts - left,
            ends + right,
            *source_range,
            edits[left, left_cols] + edits[right, right_cols],
        ]
    )
    return list(map(Alignment._make, extended.T.tolist()))


def _match_coordinates(matches: Sequence[Alignment]) -> np.ndarray:
    """Return the starts, ends, source starts and source ends of the matches as four rows."""
    return np.array(list(zip(*matches))[:4])


def _best_scores_by_left_extension(
    edits: np.ndarray, words_needed: np.ndarray, max_edit_rate: float
) -> np.ndarray:
    """Return the best two-sided score per left extension length and match, adding at least ``words_needed`` words.

    ``edits`` has one row per extension length; its last row also represents all greater lengths.
    """
    lengths = np.arange(len(edits))[:, None]
    n_matches = len(words_needed)
    scores = max_edit_rate * lengths - edits
    right_suffix_max = np.maximum.accumulate(scores[::-1, n_matches:])
    rows_from_end = np.minimum(
        np.maximum(lengths + (len(edits) - 1 - words_needed), 0), len(edits) - 1
    )
    return scores[:, :n_matches] + right_suffix_max.take(
        rows_from_end * n_matches + np.arange(n_matches)
    )


def _build_flank_bands(
    codes: np.ndarray,
    source: np.ndarray,
    coords: np.ndarray,
    flank_size: int,
    band: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words flanking each match, ordered outwards, as columns: all left flanks, then all right flanks.

    The second array holds, for each of those words, the source words at most ``band`` diagonals away.
    """
    flanks = _extract_flanks(codes, coords[:2], flank_size, 0, -1)
    source_flanks = _extract_flanks(source, coords[2:], flank_size, band, -2)
    shape = (flank_size, 2 * band + 1, flanks.shape[1])
    strides = (source_flanks.strides[0], *source_flanks.strides)
    return flanks, np.ndarray(
        shape, source_flanks.dtype, source_flanks, strides=strides
    )


def _extract_flanks(
    codes: np.ndarray, spans: np.ndarray, flank_size: int, band: int, pad_value: int
) -> np.ndarray:
    """Return both flanks of each span as columns, ordered outwards, with ``band`` extra words at either end."""
    (starts, ends), size, padding = (
        spans,
        flank_size + 2 * band,
        np.full(flank_size + band, pad_value, codes.dtype),
    )
    mirrored = np.concatenate([padding, codes[::-1], padding, codes, padding])
    windows = np.ndarray(
        (len(mirrored) - size + 1, size),
        codes.dtype,
        mirrored,
        strides=2 * mirrored.strides,
    )
    return np.ascontiguousarray(
        windows[
            np.concatenate([-starts, ends + len(padding)]) + (len(codes) + flank_size)
        ].T
    )


def _compute_banded_edit_distances(
    flanks: np.ndarray, bands: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per length and flank, the minimum edits of an extension ending in a matching word, and its diagonal.

    Fills the edit-distance tables for all flanks from ``_build_flank_bands`` at once, and is exact for up to ``band``
    edits. The last row of the result is an unreachable sentinel.
    """
    (flank_size, width, n_flanks), band = bands.shape, bands.shape[1] // 2
    max_cost = flank_size + 2 * width
    dtype = np.min_scalar_type(-4 * max_cost * width)
    diagonals = np.arange(-band, band + 1, dtype=dtype)[:, None].repeat(
        n_flanks, axis=1
    )
    # Each cell stores its edit count minus its diagonal, so skipping source words reduces to a running minimum.
    table = np.empty((flank_size + 1, width, n_flanks), dtype)
    mismatches = np.empty(bands.shape, dtype)
    n_rows = 0
    table[0], insertion_cost = (diagonals < 0) * max_cost, np.full(
        (width - 1, n_flanks), 2, dtype
    )
    while n_rows < flank_size and (table[n_rows] + diagonals).min() <= band:
        rows = slice(n_rows, n_rows := min((n_rows + 1) | 7, flank_size))
        mismatches[rows] = bands[rows] != flanks[rows, None]
        for row, substitution_cost, next_row in zip(
            table[rows], mismatches[rows], table[1:][rows]
        ):
            np.add(row, substitution_cost, out=next_row)
            np.minimum(next_row[:-1], row[1:] + insertion_cost, out=next_row[:-1])
            np.minimum.accumulate(next_row, out=next_row)
    packed_costs = (
        table[:n_rows] + diagonals + mismatches[:n_rows] * max_cost
    ) * width + (diagonals + band)
    min_edits, band_indices = np.divmod(
        packed_costs.min(axis=1).astype(np.int32), width
    )
    edits = np.full((n_rows + 2, n_flanks), _UNREACHABLE)
    shifts = np.zeros((n_rows + 2, n_flanks), np.int64)
    edits[0], edits[1:-1], shifts[1:-1] = (
        0,
        np.where(min_edits < max_cost - band, min_edits, _UNREACHABLE),
        band_indices - band,
    )
    return edits, shifts


def _trim_match(match: Alignment) -> Alignment:
    trim = min(_MAX_OVERLAP, (match.length - 1) // 2)
    return Alignment(
        match.start + trim,
        match.end - trim,
        match.source_start + trim,
        match.source_end - trim,
    )


def _apply_extension(alignment: Alignment, extension: _Extension) -> Alignment:
    end = alignment.end + extension.words
    source_end = alignment.source_end + extension.source_words
    return Alignment(
        alignment.start,
        end,
        alignment.source_start,
        source_end,
        alignment.edits + extension.edits,
    )


def _append_match(alignment: Alignment, match: Alignment, edits: int) -> Alignment:
    return Alignment(
        alignment.start,
        match.end,
        alignment.source_start,
        match.source_end,
        alignment.edits + edits,
    )


def _extend_chain_end(
    words: list[int],
    source: list[int],
    origin: tuple[int, int],
    max_lengths: tuple[int, int],
    direction: int,
    penalty: float,
) -> _Extension:
    """Return the best-scoring extension at one end of a chain.

    It takes ``penalty`` matching words to offset an edit. The lookahead window usually has fewer, in which case the
    search is skipped and the extension stops at the first mismatch.
    """
    (pos, source_pos), length, limit = origin, 0, min(max_lengths)
    while length < limit and words[pos] == source[source_pos]:
        pos = pos + direction
        source_pos = source_pos + direction
        length = length + 1
    lookahead = math.ceil(penalty + penalty * (_END_PATIENCE + 1) / (penalty - 1)) + 1
    low, high = (0, lookahead) if direction > 0 else (1 - lookahead, 1)
    window = words[max(pos + low, 0) : pos + high]
    source_window = set(source[max(source_pos + low, 0) : source_pos + high])
    if sum(map(source_window.__contains__, window)) < int(penalty):
        return _Extension(length, length, 0)
    return _search_extension(
        words, source, origin, max_lengths, direction, penalty, _END_PATIENCE
    )[0]


def _search_extension(
    words: list[int],
    source: list[int],
    origin: tuple[int, int],
    max_lengths: tuple[int, int],
    direction: int,
    penalty: float,
    x_drop: int,
) -> tuple[_Extension, _Extension | None]:
    """Return the best-scoring extension from ``origin``, and the one spanning all of ``max_lengths``, if reached.

    An extension scores its length minus ``penalty`` per edit, and is pruned once it falls more than ``x_drop``
    penalties below the best score. ``frontier`` maps each diagonal to the furthest word reachable on it with the
    current number of edits.
    """
    (pos, source_pos), (size, source_size) = origin, max_lengths
    frontier = {0: 0}
    edits = 0
    best = _Extension(0, 0, 0)
    best_score = 0.0
    while frontier:
        next_frontier, cost = {}, penalty * edits
        for diagonal, length in frontier.items():
            source_limit = source_size - diagonal
            source_origin = source_pos + direction * diagonal
            limit = size if size < source_limit else source_limit
            while (
                length < limit
                and words[pos + direction * length]
                == source[source_origin + direction * length]
            ):
                length += 1
            score = length + diagonal / 2 - cost
            if score > best_score:
                best = _Extension(length, length + diagonal, edits)
                best_score = score
            if length == size == source_limit:
                return best, _Extension(size, source_size, edits)
            if score >= best_score - penalty * x_drop:
                if length < size and next_frontier.get(diagonal - 1, -1) <= length:
                    next_frontier[diagonal - 1] = length + 1
                if length < limit and next_frontier.get(diagonal, -1) <= length:
                    next_frontier[diagonal] = length + 1
                if (
                    length < source_limit
                    and next_frontier.get(diagonal + 1, -1) < length
                ):
                    next_frontier[diagonal + 1] = length
        frontier, edits = next_frontier, edits + 1
    return best, None
