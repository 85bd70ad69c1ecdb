"""Detect licences in documents: MinHash LSH over sliding windows finds candidates, and containment verifies them.

Templates are grouped into length classes. For a class of up to ``s`` shingles, texts are scanned in windows of ``2s``
with stride ``s``, so every occurrence fits entirely in one window. A window with ``c`` of a template's ``m`` shingles
then has a Jaccard similarity of at least ``c / (2s + m - c)``, and the class uses enough bands for that threshold.
Shingles that appear in none of the class's templates are dropped from the windows, which can only raise similarity.
A template shorter than a shingle, such as ``GPLv3``, is treated as a single shingle of its own length.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caseflow.llm.arrays import sizes_to_offsets, mark_key_changes, expand_ranges
from caseflow.llm.corpus import annotate_documents
from caseflow.llm.kernels import broadcast_model, make_text_udf
from caseflow.llm.license_templates import (
    CATEGORIES,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    LicenseTemplate,
)
from caseflow.llm.minhash import Banding
from caseflow.llm.words import ALPHANUMERIC, hash_ngrams, split_words

_FINDINGS_SCHEMA = "category string, matches array<struct<license string, containment double, start int, end int>>"
_WINDOWS_PER_BATCH = 1024
_ShingleSets = dict[int, frozenset[int]]


@dataclass(frozen=True)
class ScanSpec:
    """Thresholds for matching a window to a template, and the allowed false negative rate of LSH retrieval."""

    shingle_words: int = 3
    containment: float = 0.8
    miss_probability: float = 1e-6
    band_rows: int = 2
    #: "All rights reserved" doesn't count towards the category within this many words of a licence grant.
    notice_words: int = 60


class LicenseMatch(NamedTuple):
    """A template match in a text, spanning its first to last shared shingle, in word offsets."""

    template: int
    shared: int
    size: int
    first_word: int
    end_word: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    spec: ScanSpec = ScanSpec(),
) -> DataFrame:
    """Return ``doc_id``, the ``matches`` ordered by code point span, and their most restrictive ``category``.

    A match must include every template shingle that contains a digit, to avoid reporting the wrong licence version.
    Among overlapping matches, the one with the highest count of shared minus missing shingles is kept; ties go to the
    longer template, then the earlier one. Every row is scanned in full, including duplicates and rows with a null id;
    other columns are ignored. Null, empty and unmatched texts get a null category, and empty input returns no rows.
    No shuffle is required.
    """
    scanner = broadcast_model(docs.sparkSession, LicenseScanner(templates, spec))
    return annotate_documents(
        docs,
        make_text_udf(lambda texts: scanner.value.scan(texts), _FINDINGS_SCHEMA)(
            col("text")
        ),
    )


class LicenseScanner:
    """Matches texts against licence templates, indexed by length class."""

    def __init__(self, templates: Sequence[LicenseTemplate], spec: ScanSpec) -> None:
        self._templates = list(templates)
        self._spec = spec
        words = split_words(
            pa.array([template.text for template in templates], pa.string()),
            ALPHANUMERIC,
        )
        self._template_words = words.counts
        digit_counts = sizes_to_offsets(
            (words.data >= ord("0")) & (words.data <= ord("9"))
        )
        has_digit = digit_counts[words.ends] > digit_counts[words.starts]
        classes = defaultdict(dict)
        version_shingles = {}
        for i, template in enumerate(templates):
            if not words.counts[i] or template.category not in CATEGORIES:
                raise ValueError(
                    f"{template} needs a word and a category of {CATEGORIES}"
                )
            word_slice = slice(*words.bounds[i : i + 2])
            size = min(spec.shingle_words, int(words.counts[i]))
            shingles = hash_ngrams(words.hashes[word_slice], size)
            version_shingles[i] = frozenset(
                shingles[
                    np.convolve(has_digit[word_slice], np.ones(size), "valid") > 0
                ].tolist()
            )
            classes[size, 1 << (len(shingles) - 1).bit_length()][i] = frozenset(
                shingles.tolist()
            )
        self.classes = [
            LengthClassIndex(*class_key, sets, version_shingles, spec)
            for class_key, sets in classes.items()
        ]

    def scan(self, texts: pa.Array) -> tuple[list, list]:
        """Return the category and the matches for each text."""
        words = split_words(texts, ALPHANUMERIC)
        matches_by_row = defaultdict(set)
        shingles_by_size = {
            size: words.shingles(size)
            for size in {index.shingle_words for index in self.classes}
        }
        for length_class in self.classes:
            for row, match in length_class.matches(
                *shingles_by_size[length_class.shingle_words]
            ):
                matches_by_row[row].add(match)
        categories = [None] * len(texts)
        match_records = [[]] * len(texts)
        for row, matches in matches_by_row.items():
            best_matches = _drop_overlapping_matches(matches, self._template_words)
            templates = [self._templates[match.template] for match in best_matches]
            _, shared, sizes, first_words, end_words = np.array(best_matches).T
            spans = words.characters(row, first_words, end_words)
            applicable = compress(
                templates, ~self._is_waived(templates, first_words, end_words)
            )
            categories[row] = max(
                (template.category for template in applicable), key=CATEGORIES.index
            )
            match_records[row] = list(
                zip(
                    (template.license for template in templates), shared / sizes, *spans
                )
            )
        return categories, match_records

    def _is_waived(
        self,
        templates: list[LicenseTemplate],
        first_words: np.ndarray,
        end_words: np.ndarray,
    ) -> np.ndarray:
        """Flag "All rights reserved" matches that are near a licence grant. Matches must be sorted by position."""
        is_reserved = np.array(
            [template == ALL_RIGHTS_RESERVED for template in templates]
        )
        max_gap = self._spec.notice_words
        n_grants_started = np.searchsorted(
            first_words[~is_reserved], end_words + max_gap, "right"
        )
        return is_reserved & (
            n_grants_started
            > np.searchsorted(end_words[~is_reserved], first_words - max_gap)
        )


class LengthClassIndex:
    """An LSH index of templates with at most ``stride`` shingles. A match needs all of its ``version_shingles``."""

    def __init__(
        self,
        shingle_words: int,
        stride: int,
        sets: _ShingleSets,
        version_shingles: _ShingleSets,
        spec: ScanSpec,
    ) -> None:
        self.shingle_words = shingle_words
        self._stride = stride
        self._sets = sets
        self._versions = version_shingles
        self._needed = {
            template_id: math.ceil(round(spec.containment * len(set_), 9))
            for template_id, set_ in sets.items()
        }
        self.least_similarity = min(
            c / (2 * stride + len(sets[template_id]) - c)
            for template_id, c in self._needed.items()
        )
        self.banding = Banding.catching(
            self.least_similarity, spec.miss_probability, spec.band_rows
        )
        all_shingles = np.array(
            [shingle for set_ in sets.values() for shingle in set_], np.uint64
        )
        self._shingles = pd.Index(np.unique(all_shingles))
        bucket_ids, keys = pd.factorize(
            self.banding.keys(
                all_shingles, sizes_to_offsets(list(map(len, sets.values())))
            ).ravel()
        )
        self._buckets = pd.Index(keys)
        self._bucket_bounds = sizes_to_offsets(np.bincount(bucket_ids))
        self._bucket_templates = np.repeat(list(sets), self.banding.bands)[
            np.argsort(bucket_ids)
        ]

    def matches(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, LicenseMatch]]:
        """Yield ``(row, match)`` for each verified match in every window."""
        rows, positions, window_offsets = self._windows(hashes, offsets)
        shingles = hashes[offsets[rows] + positions]
        eligible_windows = np.flatnonzero(
            np.diff(window_offsets) >= min(self._needed.values())
        )
        for batch_start in range(0, len(eligible_windows), _WINDOWS_PER_BATCH):
            windows = eligible_windows[batch_start : batch_start + _WINDOWS_PER_BATCH]
            starts = window_offsets[windows]
            ends = window_offsets[windows + 1]
            for window, template_id in self._retrieve(
                shingles[expand_ranges(starts, ends)[1]],
                sizes_to_offsets(ends - starts),
            ):
                window_slice = slice(starts[window], ends[window])
                if match := self._verify(
                    template_id,
                    shingles[window_slice].tolist(),
                    positions[window_slice].tolist(),
                ):
                    yield int(rows[window_slice.start]), match

    def _windows(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows and positions of the template shingles in each non-empty window, and the window offsets."""
        hits = np.flatnonzero(self._shingles.get_indexer(hashes) >= 0)
        rows = np.tile(np.searchsorted(offsets, hits, "right") - 1, 2)
        positions = np.tile(hits, 2) - offsets[rows]
        windows = positions // self._stride - np.repeat([0, 1], len(hits))
        order = np.lexsort((positions, windows, rows))
        window_offsets = np.append(
            np.flatnonzero(mark_key_changes(rows[order], windows[order])), len(order)
        )
        return rows[order], positions[order], window_offsets

    def _retrieve(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the candidate (window, template) pairs that share an LSH bucket."""
        buckets = self._buckets.get_indexer(
            self.banding.keys(shingles, offsets).ravel()
        )
        hits = np.flatnonzero(buckets >= 0)
        hit_indices, entry_indices = expand_ranges(
            self._bucket_bounds[buckets[hits]], self._bucket_bounds[buckets[hits] + 1]
        )
        return set(
            zip(
                (hits[hit_indices] // self.banding.bands).tolist(),
                self._bucket_templates[entry_indices].tolist(),
            )
        )

    def _verify(
        self, template_id: int, shingles: list[int], positions: list[int]
    ) -> LicenseMatch | None:
        """Check exact containment and find the shortest span of the window that covers all shared shingles."""
        shared = self._sets[template_id].intersection(shingles)
        if (
            len(shared) < self._needed[template_id]
            or not shared >= self._versions[template_id]
        ):
            return None
        last_seen, spans = {}, []
        for shingle, position in zip(shingles, positions):
            if shingle in shared:
                last_seen[shingle] = position
                if len(last_seen) == len(shared):
                    spans.append(
                        (min(last_seen.values()), position + self.shingle_words)
                    )
        first_word, end_word = min(spans, key=lambda span: span[1] - span[0])
        return LicenseMatch(
            template_id, len(shared), len(self._sets[template_id]), first_word, end_word
        )


def _drop_overlapping_matches(
    matches: set[LicenseMatch], template_word_counts: np.ndarray
) -> list[LicenseMatch]:
    is_covered = np.zeros(max(match.end_word for match in matches), bool)
    selected = []

    def sort_key(match: LicenseMatch) -> tuple:
        score = 2 * match.shared - match.size
        span_length = match.end_word - match.first_word
        return (
            -score,
            -template_word_counts[match.template],
            match.template,
            span_length,
            match,
        )

    for match in sorted(matches, key=sort_key):
        if not is_covered[match.first_word : match.end_word].any():
            is_covered[match.first_word : match.end_word] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)
