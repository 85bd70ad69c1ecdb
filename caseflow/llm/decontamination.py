"""Find and remove benchmark passages by streaming documents through a suffix automaton of the test items.

The automaton is broadcast to avoid shuffling the documents. A benchmark too large for a single automaton is
hash-partitioned into shards of bounded size, and the documents are scanned against each shard in turn.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from caseflow.llm.arrays import (
    sizes_to_offsets,
    ranges_to_mask,
    expand_ranges,
    offsets_to_row_ids,
    find_runs,
)
from caseflow.llm.corpus import (
    select_id_and_text,
    unused_column_name,
    split_by_ids,
    with_text,
)
from caseflow.llm.kernels import broadcast_model, make_text_udf
from caseflow.llm.suffix_automaton import SuffixAutomaton
from caseflow.llm.words import ALPHANUMERIC, WordBatch, split_words, remove_spans
from caseflow.runtime import materialize

_FINDINGS_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "spans array<struct<start int, end int, first_word int, end_word int>>"
)


@dataclass(frozen=True)
class OverlapThresholds:
    """A match counts as contamination if it has at least ``words`` words or covers ``coverage`` of a test item."""

    words: int = 10
    coverage: float = 1.0
    #: Approximate bytes of test item text per shard. Its automaton uses about 30 times as much memory.
    shard_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "a match needs at least one word, and a coverage above 0 and up to 1"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, the sorted matching ``item_ids``, and the ``spans`` of matched words.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and characters of all other
    scripts, with A-Z lowercased. Every row is scanned in full, including duplicates and rows with a null id; other
    columns are ignored. Null texts have no words, and an empty benchmark matches nothing. A passage shared by several
    items lists all of them, duplicate items count once, and an item with a null id matches words but is omitted from
    ``item_ids``. Empty input gives empty output.
    """
    *earlier_shards, last_shard = _build_shards(benchmark, thresholds)
    scanned = _scan(select_id_and_text(docs), col("text"), earlier_shards, "findings")
    return scanned.select(
        "doc_id", _make_scan_udf(last_shard)("text", "findings").alias("findings")
    ).select("doc_id", "findings.*")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Remove the spans found by ``find_contamination`` from the texts, keeping all columns. Clean rows are unchanged.

    Removing a span can join the surrounding text into a new match, so removal repeats until nothing matches. A
    document is dropped only if all its words are removed. Nulls and duplicates are handled as in
    ``find_contamination``.
    """
    return _remove_contaminated_spans(docs, _build_shards(benchmark, thresholds))


class BenchmarkIndex:
    """A suffix automaton of test items that indexes the states at which a *window* (a minimum-length match) ends."""

    def __init__(self, items: pa.Table, thresholds: OverlapThresholds) -> None:
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
        symbols, vocabulary = pd.factorize(words.hashes)
        self._vocabulary = pd.Index(vocabulary)
        self._item_ids = items["item_id"].to_pylist()
        sequences = (
            sequence.tolist() for sequence in np.split(symbols, words.bounds[1:-1])
        )
        self._automaton = SuffixAutomaton(sequences, len(vocabulary))
        self._longest = thresholds.words

        item_indices = offsets_to_row_ids(words.bounds)
        sizes = np.minimum(
            np.ceil(np.round(thresholds.coverage * words.counts, 9)), thresholds.words
        ).astype(np.int64)[item_indices]
        states, match_lengths = self._automaton.stream(
            symbols, words.bounds[:-1], words.bounds[1:], thresholds.words
        )
        last_words = np.flatnonzero(match_lengths >= sizes)
        window_ids, window_keys = pd.factorize(
            self._key(
                self._automaton.shorten(states[last_words], sizes[last_words]),
                sizes[last_words],
            )
        )
        self._windows = pd.Index(window_keys)
        self._sizes = sorted(set(sizes.tolist()), reverse=True)
        self._window_items = item_indices[last_words][np.argsort(window_ids)]
        self._window_bounds = sizes_to_offsets(np.bincount(window_ids))

    def scan(self, texts: pa.Array, earlier: pa.StructArray) -> tuple:
        """Return the findings for each text, merged with any ``earlier`` findings from other shards."""
        words = split_words(texts, ALPHANUMERIC)
        starts, ends, window_ids = self._occurrences(words)
        bounds = np.searchsorted(starts, words.bounds)
        n_hit = np.zeros(len(texts), np.int64)
        item_ids = [[]] * len(texts)
        spans = [[]] * len(texts)
        earlier_n_hit = pc.struct_field(earlier, "n_hit").fill_null(0).to_numpy()
        for row in np.flatnonzero(np.diff(bounds) + earlier_n_hit).tolist():
            row_slice = slice(bounds[row], bounds[row + 1])
            offset = words.bounds[row]
            hit_mask = ranges_to_mask(
                words.counts[row], starts[row_slice] - offset, ends[row_slice] - offset
            )
            matched_ids = self._items(window_ids[row_slice])
            if earlier_findings := earlier[row].as_py():
                matched_ids.update(earlier_findings["item_ids"])
                for span in earlier_findings["spans"]:
                    hit_mask[span["first_word"] : span["end_word"]] = True
            first_words, end_words = find_runs(hit_mask)
            n_hit[row], item_ids[row] = np.count_nonzero(hit_mask), sorted(matched_ids)
            spans[row] = list(
                zip(
                    *words.characters(row, first_words, end_words),
                    first_words,
                    end_words,
                )
            )
        return words.counts, n_hit, item_ids, spans

    def cut(
        self, texts: pa.Array, earlier: pa.StructArray
    ) -> tuple[list[str | None], np.ndarray]:
        """Return each text with its matches removed (``None`` if it had none), and a mask of the rows to keep."""
        cleaned, keep_mask, rows = (
            [None] * len(texts),
            np.ones(len(texts), bool),
            np.arange(len(texts)),
        )
        while len(rows):
            n_words, n_hit, _, spans = self.scan(texts, earlier)
            for i in np.flatnonzero(n_hit).tolist():
                starts, ends, *_ = zip(*spans[i])
                cleaned[rows[i]] = remove_spans(texts[i].as_py(), starts, ends)
                keep_mask[rows[i]] = n_hit[i] < n_words[i]
            rows = rows[n_hit > 0]
            texts = pa.array([cleaned[row] for row in rows], pa.string())
            earlier = pa.nulls(len(rows), earlier.type)
        return cleaned, keep_mask

    def _key(self, states: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return states * (self._longest + 1) + sizes

    def _occurrences(self, words: WordBatch) -> np.ndarray:
        """Return the start, end and window id of every window occurrence, sorted by start."""
        symbols = self._vocabulary.get_indexer(words.hashes)
        # A match never spans two texts or an out-of-vocabulary word, so only the runs between those are streamed.
        continues_run = np.zeros(len(symbols) + 1, bool)
        continues_run[1:-1] = (symbols[1:] >= 0) & (symbols[:-1] >= 0)
        continues_run[words.bounds] = False
        starts = np.flatnonzero((symbols >= 0) & ~continues_run[:-1])
        ends = np.flatnonzero((symbols >= 0) & ~continues_run[1:]) + 1
        is_long_enough = ends - starts >= min(self._sizes, default=1)
        states, match_lengths = self._automaton.stream(
            symbols, starts[is_long_enough], ends[is_long_enough], self._longest
        )

        chunks = [np.zeros((3, 0), np.int64)]
        for size in self._sizes:
            last_words = np.flatnonzero(match_lengths >= size)
            states[last_words] = self._automaton.shorten(states[last_words], size)
            window_ids = self._windows.get_indexer(self._key(states[last_words], size))
            chunks.append(
                np.stack([last_words + 1 - size, last_words + 1, window_ids])[
                    :, window_ids >= 0
                ]
            )
        occurrences = np.concatenate(chunks, axis=1)
        return occurrences[:, np.argsort(occurrences[0])]

    def _items(self, window_ids: np.ndarray) -> set[str]:
        window_ids = np.unique(window_ids)
        _, indices = expand_ranges(
            self._window_bounds[window_ids], self._window_bounds[window_ids + 1]
        )
        return {
            self._item_ids[item] for item in np.unique(self._window_items[indices])
        } - {None}


def _build_shards(
    benchmark: DataFrame, thresholds: OverlapThresholds
) -> list[Broadcast]:
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).dropna(subset="text")
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_shards = math.ceil(total_bytes / thresholds.shard_bytes)
    shard = pmod(xxhash64("item_id", "text"), lit(n_shards))
    return [
        broadcast_model(
            benchmark.sparkSession,
            BenchmarkIndex(
                items.where(shard == shard_id).distinct().toArrow(), thresholds
            ),
        )
        for shard_id in range(n_shards)
    ]


def _remove_contaminated_spans(
    docs: DataFrame, shards: Sequence[Broadcast]
) -> DataFrame:
    """Remove the spans matched by any shard. The last shard repeats until clean; the others rescan changed rows."""
    (*earlier_shards, last_shard), findings_col, result_col = (
        shards,
        unused_column_name(docs, "findings"),
        unused_column_name(docs, "cut"),
    )
    remove_udf = make_text_udf(
        lambda texts, findings: last_shard.value.cut(texts, findings),
        "text string, stays boolean",
    )
    rows = _scan(docs, col("text"), earlier_shards, findings_col).withColumn(
        result_col, remove_udf("text", findings_col)
    )
    rows = rows.where(col(result_col)["stays"]).drop(findings_col)
    cleaned_text = col(result_col)["text"]
    if not earlier_shards:
        return with_text(rows, coalesce(cleaned_text, "text")).drop(result_col)
    rows = materialize(rows)
    unchanged = rows.where(cleaned_text.isNull()).drop(result_col)
    changed = with_text(rows.where(cleaned_text.isNotNull()), cleaned_text).drop(
        result_col
    )
    return (
        unchanged
        if changed.isEmpty()
        else unchanged.union(_remove_contaminated_spans(changed, shards))
    )


def _make_scan_udf(shard: Broadcast) -> Callable[..., Column]:
    return make_text_udf(
        lambda texts, earlier: shard.value.scan(texts, earlier), _FINDINGS_SCHEMA
    )


def _scan(
    docs: DataFrame, text: Column, shards: Sequence[Broadcast], name: str
) -> DataFrame:
    """Set the column ``name`` to the merged findings of ``shards``; it may be null for rows without matches.

    Each pass is materialized so that a task holds only one automaton at a time. Passes over the full corpus write
    only the matching ids; findings are then computed just for those rows and for rows with a null id.
    """
    docs = docs.withColumn(name, lit(None).cast(f"struct<{_FINDINGS_SCHEMA}>"))
    if not shards:
        return docs
    matched_ids = [
        materialize(
            docs.where(_make_scan_udf(shard)(text, name)["n_hit"] > 0).select("doc_id")
        )
        for shard in shards
    ]
    candidates, unmatched = split_by_ids(
        docs.dropna(subset="doc_id"), reduce(DataFrame.union, matched_ids)
    )
    candidates = candidates.union(docs.where(isnull("doc_id")))
    for shard in shards:
        candidates = materialize(
            candidates.withColumn(name, _make_scan_udf(shard)(text, name))
        )
    return candidates.union(unmatched)
