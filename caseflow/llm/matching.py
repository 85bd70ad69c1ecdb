"""Find all passages in a target text that duplicate excerpts of its source documents."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

from caseflow.llm.arrays import sizes_to_offsets, mark_key_changes, ranges_to_mask
from caseflow.llm.chaining import (
    Alignment,
    align_chain,
    chain,
    find_exact_matches,
    mark_extendable_matches,
    extend_matches,
)
from caseflow.llm.passage_spec import EPSILON, PassageSpec
from caseflow.llm.words import hash_ngrams

#: Number of matches extended per batch. Bounds the memory used by their alignment tables.
_MATCHES_PER_BATCH = 512
#: When few positions remain, each tries several source occurrences per batch, up to this many anchors in total.
_ANCHORS_PER_BATCH = 4096


class Passage(NamedTuple):
    """A half-open word range in a document, and the range it duplicates in an earlier document."""

    first_word: int
    end_word: int
    source_id: int
    source_first_word: int
    source_end_word: int
    edits: int


class TargetText:
    """An encoded text and the ``passages`` found so far. A passage is added only if it covers new words."""

    def __init__(self, codes: np.ndarray, spec: PassageSpec) -> None:
        self.passages: list[Passage] = []
        self._codes = codes
        self._spec = spec
        self._removed = np.zeros(len(codes), bool)
        self._is_gone = False

    def compare(self, source_id: int, offset: int, source: np.ndarray) -> None:
        """Align a source excerpt starting at word ``offset`` with the regions of the text that share k-mers with it."""
        spec = self._spec
        if self._is_gone:
            return
        if (
            len(source) == len(self._codes) >= spec.min_words
            and not self.passages
            and (source == self._codes).all()
        ):
            self._is_gone = True
            self.passages.append(
                Passage(0, len(source), source_id, offset, offset + len(source), 0)
            )
            return
        for first_hit, last_hit in self._regions(source):
            if not self._removed[first_hit : last_hit + spec.match_words].all():
                start = max(first_hit - spec.margin, 0)
                end = last_hit + spec.margin
                removed = self._removed[start:end]
                for alignment in _iter_alignments(
                    self._codes[start:end], source, removed, spec
                ):
                    if spec.admits(alignment) and _count_remaining_words(
                        removed, alignment.start, alignment.end
                    ):
                        removed[alignment.start : alignment.end] = True
                        source_fields = (
                            offset + alignment.source_start,
                            offset + alignment.source_end,
                            alignment.edits,
                        )
                        self.passages.append(
                            Passage(
                                start + alignment.start,
                                start + alignment.end,
                                source_id,
                                *source_fields,
                            )
                        )
                self._is_gone = self._removed.all()

    @cached_property
    def _kmers(self) -> np.ndarray:
        return _hash_kmers_16bit(self._codes, self._spec.match_words)

    def _regions(self, source: np.ndarray) -> Iterable[tuple[int, int]]:
        """Return the first and last position of each cluster of shared k-mers, or nothing if all are already removed."""
        spec = self._spec
        min_hits = self._spec.least_shared(self._spec.match_words)
        (hits,) = _isin_hashes(
            self._kmers, _hash_kmers_16bit(source, spec.match_words)
        ).nonzero()
        if len(hits) < min_hits:
            return ()
        # Every passage has at least min_hits hits within a window of twice the minimum passage length.
        (window_starts,) = (
            hits[min_hits - 1 :] - hits[: len(hits) - min_hits + 1] < 2 * spec.min_words
        ).nonzero()
        if not len(window_starts):
            return ()
        hits = hits[ranges_to_mask(len(hits), window_starts, window_starts + min_hits)]
        if (
            self.passages
            and self._removed[hits + np.arange(spec.match_words)[:, None]].all()
        ):
            return ()
        is_gap = hits[1:] - hits[:-1] > 2 * spec.margin
        return zip(
            [hits.item(0), *hits[1:][is_gap].tolist()],
            [*hits[:-1][is_gap].tolist(), hits.item(-1)],
        )


def iter_anchor_batches(
    kmers: np.ndarray,
    source_kmers: np.ndarray,
    positions: np.ndarray,
    removed: np.ndarray,
    size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of anchors pairing the k-mers at ``positions`` with equal source k-mers, skipping ``removed`` ones.

    The n-th occurrence of a k-mer is paired with its n-th occurrence in the source first, then with the nearest others.
    The first batch therefore covers the diagonals on which repetitive texts match, and most pairs are never generated.
    """
    source_order = source_kmers.argsort(kind="stable")
    target_order = kmers.argsort(kind="stable")
    (ranks, low, high), kmers, source_kmers = (
        np.empty((3, len(kmers)), np.int64),
        kmers[target_order],
        source_kmers[source_order],
    )
    ranks[target_order] = np.arange(len(kmers)) - kmers.searchsorted(kmers)
    low[target_order], high[target_order] = source_kmers.searchsorted(
        kmers
    ), source_kmers.searchsorted(kmers, "right")
    counts, n_tried = high - low, 0
    while len(positions := positions[counts[positions] > n_tried]):
        is_removed = removed[positions + np.arange(size)[:, None]].all(axis=0)
        if not len(positions := positions[~is_removed]):
            return
        n_probes = max(min(_ANCHORS_PER_BATCH // len(positions), 64 * n_tried), 1)
        probes = np.arange(n_tried, n_tried := n_tried + n_probes)
        probe_idx, position_idx = (probes[:, None] < counts[positions]).nonzero()
        target_pos = positions[position_idx]
        rank_offsets = (probes + 1) // 2 * (-1) ** probes
        yield target_pos, source_order[
            low[target_pos]
            + (ranks[target_pos] + rank_offsets[probe_idx]) % counts[target_pos]
        ]


def _hash_kmers_16bit(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash each k-mer to 16 bits, enough to filter out most k-mers that are absent from another text."""
    count = max(len(codes) - size + 1, 0)
    codes = codes.astype(np.intp)
    hashes = codes[:count]
    for offset in range(1, size):
        hashes = hashes + codes[offset : offset + count] * (2 * offset + 1)
    return hashes & 0xFFFF


def _isin_hashes(hashes: np.ndarray, lookup_hashes: np.ndarray) -> np.ndarray:
    is_present = np.zeros(1 << 16, bool)
    is_present[lookup_hashes] = True
    return is_present.take(hashes)


def _iter_alignments(
    codes: np.ndarray, source: np.ndarray, removed: np.ndarray, spec: PassageSpec
) -> Iterator[Alignment]:
    """For each anchor batch, yield the aligned chains, then the best passage through each match not yet ``removed``.

    Chains that add fewer than half of ``min_words`` are deferred to the second step, which extends matches in bulk.
    """
    size = spec.match_words
    thresholds = (spec.min_words, spec.min_identity)
    target_hashes = _hash_kmers_16bit(codes, 1)
    source_hashes = _hash_kmers_16bit(source, 1)
    candidates = _find_dense_regions(
        _isin_hashes(target_hashes, source_hashes), spec.min_words, spec.min_identity
    )
    # Check both sides: a text that repeats a short line is dense in shared words, but a source with one copy is not.
    if not len(candidates) or not len(
        _find_dense_regions(
            _isin_hashes(source_hashes, target_hashes[candidates]),
            spec.shortest_source,
            spec.min_identity,
        )
    ):
        return
    candidates = candidates[candidates <= len(codes) - size]
    # Anchors from different batches can fall in the same match, so check and extend each match only once.
    words = codes.tolist()
    source_words = source.tolist()
    is_extendable = {}
    extended = set()
    for target_pos, source_pos in iter_anchor_batches(
        hash_ngrams(codes, size), hash_ngrams(source, size), candidates, removed, size
    ):
        is_run_start = mark_key_changes(
            target_pos - np.arange(len(target_pos)), source_pos - target_pos
        )
        exact_matches = find_exact_matches(
            words,
            source_words,
            zip(target_pos[is_run_start].tolist(), source_pos[is_run_start].tolist()),
            size,
        )
        confirmed_diagonals = {
            match.diagonal for match in exact_matches if match.length >= spec.min_words
        }
        unchecked = [
            match
            for match in exact_matches
            if match.diagonal not in confirmed_diagonals and match not in is_extendable
        ]
        for batch in _batch_matches(unchecked):
            is_extendable.update(
                zip(
                    batch,
                    mark_extendable_matches(codes, source, batch, *thresholds).tolist(),
                )
            )
        matches = sorted(
            match
            for match in exact_matches
            if match.diagonal in confirmed_diagonals or is_extendable[match]
        )
        for match_chain in chain(matches):
            if (
                2
                * _count_remaining_words(
                    removed, match_chain[0].start, match_chain[-1].end
                )
                >= spec.min_words
            ):
                yield from align_chain(
                    words, source_words, match_chain, spec.min_identity
                )
        for batch in _batch_matches(
            [match for match in matches if match not in extended]
        ):
            extended.update(batch)
            if remaining := [
                match
                for match in batch
                if _count_remaining_words(removed, match.start, match.end)
            ]:
                passages = filter(
                    spec.admits, extend_matches(codes, source, remaining, *thresholds)
                )
                yield from sorted(
                    passages, key=lambda passage: (passage.edits, -passage.length)
                )


def _count_remaining_words(removed: np.ndarray, start: int, end: int) -> int:
    return end - start - np.count_nonzero(removed[start:end])


def _find_dense_regions(
    is_shared: np.ndarray, length: int, min_density: float
) -> np.ndarray:
    """Return positions of shared words in ranges that start and end on one and reach ``length`` and ``min_density``."""
    (positions,) = is_shared.nonzero()
    ranks = np.arange(len(positions))
    surplus = ranks - min_density * positions
    ends = (-np.maximum.accumulate(surplus[::-1])[::-1]).searchsorted(
        1 - min_density + EPSILON - surplus, "right"
    )
    return positions[
        np.maximum.accumulate(ends * (positions[ends - 1] - positions >= length - 1))
        > ranks
    ]


def _batch_matches(matches: list[Alignment]) -> Iterator[list[Alignment]]:
    return (
        matches[start : start + _MATCHES_PER_BATCH]
        for start in range(0, len(matches), _MATCHES_PER_BATCH)
    )
