"""Self-join a corpus on its seeds (word n-grams) to find the spans of earlier documents to align each document with.

1. Every seed is joined with its first occurrence. Where seeds from the same source document are close enough together
   to guarantee a matching passage, the span is *settled*. All other shared seeds are *open* (unresolved).
2. Most open seeds are chance matches, and their first occurrence can mask the true source. So any two that could be
   the first and last seed of a passage form a *pair*, which is unlikely to repeat by chance, and every pair is joined
   with its own first occurrence. So is every run of ``min_words`` words whose seeds are all shared.
3. A pair is *wide* if it spans a whole passage that is mostly covered by seeds. Wide pairs that remain after alignment
   are joined with all earlier documents that also retain them.

The first two steps give each seed and pair a single match, so text shared by many documents takes linear work unless
it produces wide pairs without forming a passage. Larger corpora have more chance matches, and each can start up to
``margin`` pairs. Pairs are therefore joined in sequential *waves*, none of which needs more disk than the seed join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, octet_length

from caseflow.llm.arrays import (
    sizes_to_offsets,
    mark_key_changes,
    ranges_to_mask,
    concat_ranges,
    mix64,
    argsort_by_keys,
    find_runs,
)
from caseflow.llm.chaining import Alignment
from caseflow.llm.exchange import (
    ANSWERS,
    BLOCK_SCHEMA,
    KEYS,
    Exchange,
    first_holders,
    unpack_blocks,
)
from caseflow.llm.kernels import map_texts
from caseflow.llm.passage_spec import EPSILON, PassageSpec
from caseflow.llm.salting import SaltingPlan
from caseflow.llm.words import NON_BLANK, hash_ngrams, split_words
from caseflow.runtime import materialize, new_scratch_path, scratch_scope

#: Block kinds: seeds with their first occurrence, seeds keyed by source, spans with their source, and removed spans.
_SHARED = "shared"
_WANTED = "wanted"
_SETTLED = "settled"
_REMOVED = "removed"
#: Estimated bytes per word, used to size the seed shuffle.
_WORD_BYTES = 6
_PAIRS_PER_BATCH = 1 << 18
#: Minimum wave size; smaller corpora are treated as if they had this much text.
_LEAST_WAVE_BYTES = 1 << 28
_REGION_SCHEMA = "doc_id long, source_id long, start long, end long"


@dataclass(frozen=True)
class SeedJoinResult:
    """The materialized results of both joins, as blocks of matches between a document span and a source span."""

    exchange: Exchange
    answers: DataFrame
    spec: PassageSpec
    #: Approximate shuffle budget per wave for this corpus.
    wave_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, spec: PassageSpec) -> Self:
        """Run the seed join and then the pair join, skipping documents with a null id."""
        spark = docs.sparkSession
        docs = docs.dropna(subset="doc_id")
        n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        exchange = Exchange.of(spark, n_bytes / _WORD_BYTES)

        def partition_seeds(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return exchange.deal(
                KEYS, (_build_seed_array(batch, spec) for batch in batches)
            )

        matches_path = new_scratch_path(spark, "answers")
        wave_bytes = max(n_bytes, _LEAST_WAVE_BYTES)
        with scratch_scope(spark):
            seeds_path = new_scratch_path(spark, "seeds")
            with scratch_scope(spark):
                anchors = first_holders(
                    exchange, map_texts(docs, partition_seeds, BLOCK_SCHEMA)
                )
                exchange.gather(
                    anchors,
                    partial(_emit_unresolved_seeds, exchange=exchange, spec=spec),
                ).write.parquet(seeds_path)
            classified = spark.read.schema(BLOCK_SCHEMA).parquet(seeds_path)
            shared = classified.where(col("kind") != _SETTLED)
            settled = classified.where(col("kind") == _SETTLED)
            pair_counts = exchange.gather(
                shared, partial(_estimate_pair_count, spec=spec), "n_pairs long"
            )
            n_pairs = pair_counts.agg(F.sum("n_pairs")).first()[0] or 0
            n_waves = max(math.ceil(n_pairs * _WORD_BYTES / wave_bytes), 1)
            pair_exchange = Exchange.of(spark, n_pairs / n_waves)
            settled.mapInArrow(
                lambda blocks: pair_exchange.deal(_SETTLED, unpack_blocks(blocks)),
                BLOCK_SCHEMA,
            ).write.parquet(matches_path)
            for wave in range(n_waves):
                emit_pair_keys = partial(
                    _emit_seed_pair_keys,
                    exchange=pair_exchange,
                    spec=spec,
                    wave=wave,
                    n_waves=n_waves,
                )
                with scratch_scope(spark):
                    first_holders(
                        pair_exchange, exchange.gather(shared, emit_pair_keys)
                    ).write.parquet(matches_path, mode="append")
        matches = spark.read.schema(BLOCK_SCHEMA).parquet(matches_path)
        return cls(pair_exchange.holding(matches), matches, spec, wave_bytes)

    def stretches(self) -> DataFrame:
        """Return each document's candidate spans: the word range ``[start, end)`` of each matched ``source_id``."""
        return self.exchange.gather(
            self.answers,
            partial(_merge_overlapping_spans, spec=self.spec),
            _REGION_SCHEMA,
        )

    def further_stretches(self, removed_spans: DataFrame) -> DataFrame:
        """Return candidate spans for the wide pairs that overlap no ``removed_spans`` row (id, start word, end word)."""
        exchange, spec = self.exchange, self.spec

        def partition_removed_spans(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return exchange.deal(
                _REMOVED, (np.array(batch.columns, np.int64) for batch in batches)
            )

        def partition_wide_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return exchange.deal(
                ANSWERS,
                (
                    table.compress(table[1] & 1, axis=1)
                    for table in unpack_blocks(batches)
                ),
            )

        blocks = self.answers.mapInArrow(partition_wide_pairs, BLOCK_SCHEMA).union(
            removed_spans.mapInArrow(partition_removed_spans, BLOCK_SCHEMA)
        )
        retained_pairs = materialize(
            exchange.gather(
                blocks,
                _emit_retained_wide_pairs,
                "pair long, doc_id long, start long, end long",
            )
        )
        salting_plan = SaltingPlan.of(
            materialize(retained_pairs.groupBy("pair").count()), ["pair"], "count"
        )
        target_pairs = retained_pairs.where(
            col("end") - col("start") >= spec.min_words
        ).select("pair", "doc_id")
        return (
            salting_plan.join(
                target_pairs,
                retained_pairs.withColumnRenamed("doc_id", "source_id"),
                ["pair"],
            )
            .where(col("source_id") < col("doc_id"))
            .groupBy(
                "doc_id", "source_id", floor(col("start") / spec.margin).alias("region")
            )
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .drop("region")
        )


class _SharedSeeds(NamedTuple):
    """Shared seeds, sorted by their global offsets (``points``)."""

    ids: np.ndarray
    points: np.ndarray
    seeds: np.ndarray
    is_open: np.ndarray

    def keys(
        self,
        first: np.ndarray,
        last: np.ndarray,
        size: int,
        is_wide: np.ndarray | bool = False,
    ) -> np.ndarray:
        """Return the join key, document id and packed span of each ``(first, last)`` seed pair."""
        packed_spans = _place(
            self.points[first] & 0xFFFFFFFF,
            (self.points[last] & 0xFFFFFFFF) + size,
            is_wide,
        )
        return np.stack(
            [
                mix64(3 * self.seeds[first] + self.seeds[last]).view(np.int64),
                self.ids[first],
                packed_spans,
            ]
        )


class _GlobalOffsets:
    """Maps a partition's word positions to global offsets, spaced so that no span crosses a document boundary."""

    def __init__(self, *ids: np.ndarray) -> None:
        self._ids = np.unique(
            np.concatenate([id_array[mark_key_changes(id_array)] for id_array in ids])
        )

    def at(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (np.searchsorted(self._ids, ids) << 32) + positions


def _build_seed_array(batch: pa.RecordBatch, spec: PassageSpec) -> np.ndarray:
    words = split_words(batch["text"], NON_BLANK)
    is_long_enough = words.counts >= max(spec.shortest_source, spec.seed_words)
    seed_counts = np.where(is_long_enough, words.counts - spec.seed_words + 1, 0)
    positions = concat_ranges(words.bounds[:-1], words.bounds[:-1] + seed_counts)
    seeds = hash_ngrams(words.hashes, spec.seed_words)[positions].view(np.int64)
    return np.stack(
        [
            seeds,
            batch["doc_id"].to_numpy().repeat(seed_counts),
            positions - words.bounds[:-1].repeat(seed_counts),
        ]
    )


def _place(
    starts: np.ndarray, ends: np.ndarray, is_wide: np.ndarray | bool = False
) -> np.ndarray:
    """Pack each span's start, length and ``is_wide`` flag into a single integer."""
    return starts << 32 | (ends - starts) << 1 | is_wide


def _bounds(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return places >> 32, (places >> 32) + ((places & 0xFFFFFFFF) >> 1)


def _max_end_at_points(
    starts: np.ndarray, ends: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """For each point, return the maximum end of the spans that start at or before it."""
    order = np.argsort(starts)
    return np.maximum.accumulate(np.append(-1, ends[order]))[
        np.searchsorted(starts[order], points, "right")
    ]


def _settle(
    anchors: np.ndarray, offsets: _GlobalOffsets, spec: PassageSpec
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the deduplicated anchors, a mask of the open ones, and the settled spans in the ``ANSWERS`` layout."""
    anchors = anchors.take(argsort_by_keys(anchors[0], anchors[2], anchors[1]), axis=1)
    ids, positions, source_ids, source_positions = anchors = anchors.compress(
        mark_key_changes(*anchors), axis=1
    )
    steps = np.diff([positions, source_positions], prepend=0)
    size = spec.seed_words
    edits = steps.max(axis=0) - steps.min(axis=0).clip(max=size)
    is_chain_start = (
        mark_key_changes(ids, source_ids)
        | (steps.min(axis=0) < 1)
        | (edits > spec.min_words - spec.shortest_source)
    )
    cumulative_edits = np.cumsum(edits * ~is_chain_start)
    points = offsets.at(ids, positions)
    chain_offsets = (np.cumsum(is_chain_start) << 32) + positions
    # Check each full chain and, starting from each seed, the shortest subchain that is long enough.
    first = np.append(np.flatnonzero(is_chain_start), np.arange(len(positions)))
    last = np.append(
        np.flatnonzero(np.roll(is_chain_start, -1)),
        np.searchsorted(chain_offsets, chain_offsets + spec.min_words - size),
    )
    last = last.clip(max=len(positions) - 1)
    is_passage = spec.admits(
        Alignment(
            positions[first],
            positions[last] + size,
            None,
            None,
            cumulative_edits[last] - cumulative_edits[first],
        )
    )
    is_passage &= chain_offsets[last] - chain_offsets[first] < 1 << 31
    first, last = find_runs(
        ranges_to_mask(len(positions), first[is_passage], last[is_passage])
    )
    is_open = _max_end_at_points(points[first], points[last], points) < points
    packed_spans = _place(positions[first], positions[last] + size), _place(
        source_positions[first], source_positions[last] + size
    )
    return (
        anchors,
        is_open,
        np.stack([ids[first], packed_spans[0], source_ids[first], packed_spans[1]]),
    )


def _emit_unresolved_seeds(
    tables: dict[str, np.ndarray], exchange: Exchange, spec: PassageSpec
) -> Iterator[pa.RecordBatch]:
    """Emit the settled spans and the seeds that are open or near an open one; also send candidates to their sources."""
    offsets = _GlobalOffsets(tables[ANSWERS][0])
    anchors, is_open, settled = _settle(tables[ANSWERS], offsets, spec)
    yield from exchange.deal(_SETTLED, [settled])
    points = offsets.at(*anchors[:2])
    is_near_open = (
        _max_end_at_points(
            points[is_open] - spec.min_words, points[is_open] + spec.min_words, points
        )
        > points
    )
    seeds = np.vstack([anchors.compress(is_near_open, axis=1), is_open[is_near_open]])
    yield from exchange.deal(_SHARED, [seeds])
    order = argsort_by_keys(points[is_near_open])
    source_seeds = seeds[2:].take(
        order[_candidate_seed_mask(points[is_near_open][order], spec)], axis=1
    )
    source_seeds = source_seeds.take(argsort_by_keys(*source_seeds[:2]), axis=1)
    yield from exchange.deal(
        _WANTED, [source_seeds.compress(mark_key_changes(*source_seeds), axis=1)]
    )


def _candidate_seed_mask(points: np.ndarray, spec: PassageSpec) -> np.ndarray:
    """Mark the sorted seeds that lie in a span with enough seeds and with gaps that fit within the edit budget."""
    steps = np.diff(points, prepend=0).clip(max=1 << 20)
    max_edit_rate = 1 - spec.min_identity
    surplus = max_edit_rate * np.cumsum(steps) - np.cumsum(
        np.ceil((steps - 1).clip(min=0) / spec.seed_words)
    )
    suffix_max = np.maximum.accumulate(surplus[::-1])[::-1]
    indices = np.arange(len(points))
    ends = np.searchsorted(
        -suffix_max, max_edit_rate * (spec.seed_words + 1 / 2) - surplus, "right"
    )
    starts = indices[ends - indices >= spec.least_shared(spec.seed_words)]
    return ranges_to_mask(len(points), starts, ends[starts])


def _load_shared_seeds(
    tables: dict[str, np.ndarray],
) -> tuple[_SharedSeeds, np.ndarray]:
    """Return a partition's seeds, keyed by first occurrence, and a mask of those in their own source document."""
    shared = tables.get(_SHARED, np.zeros((5, 0), np.int64))
    requested = tables.get(_WANTED, np.zeros((3, 0), np.int64))
    ids, positions, source_ids, source_positions, is_open = np.hstack(
        [shared, np.vstack([requested[:2], requested])]
    )
    points = _GlobalOffsets(ids).at(ids, positions)
    seeds = mix64(mix64(source_ids) + source_positions.view(np.uint64))
    order = argsort_by_keys(points >> 32, positions, -is_open)
    order = order[mark_key_changes(points[order], seeds[order])]
    return (
        _SharedSeeds(ids[order], points[order], seeds[order], is_open[order] > 0),
        (ids == source_ids)[order],
    )


def _estimate_pair_count(
    tables: dict[str, np.ndarray], spec: PassageSpec
) -> Iterator[pa.RecordBatch]:
    """Emit an upper bound on the number of pairs and fully shared runs in a partition, without generating them."""
    shared, _ = _load_shared_seeds(tables)
    n_pairs = sum(
        int((ends - starts).sum())
        for _, _, starts, ends in _find_partner_ranges(shared, spec)
    )
    yield pa.record_batch({"n_pairs": [n_pairs + len(shared.points)]})


def _emit_seed_pair_keys(
    tables: dict[str, np.ndarray],
    exchange: Exchange,
    spec: PassageSpec,
    wave: int,
    n_waves: int,
) -> Iterator[pa.RecordBatch]:
    """Emit join keys for a wave's pairs and fully shared runs. The first seed sets the wave, so equal keys share one."""
    shared, is_source = _load_shared_seeds(tables)
    in_wave = shared.seeds % n_waves == wave
    return exchange.deal(
        KEYS,
        chain(
            _generate_pairs(shared, in_wave, spec),
            [_find_fully_shared_runs(shared, in_wave, is_source, spec)],
        ),
    )


def _cumulative_seed_surplus(
    shared: _SharedSeeds, spec: PassageSpec
) -> tuple[np.ndarray, np.ndarray]:
    """Return the running surplus of seeds over what a passage needs, and the minimum at which each seed's pairs can end."""
    min_density = spec.intact_share(spec.seed_words) / spec.spread
    surplus = np.arange(len(shared.points)) - min_density * np.cumsum(
        np.diff(shared.points, prepend=0).clip(max=1 << 20)
    )
    return surplus, surplus - (1 - min_density) * spec.seed_words - 1e-3


def _find_partner_ranges(
    shared: _SharedSeeds, spec: PassageSpec
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield candidate first and last seeds and, for each first seed, the range of last seeds that it may pair with.

    Two open seeds can pair across a full margin. An open and a settled seed must fit within half of ``min_words``.
    """
    points = shared.points
    size = spec.seed_words
    max_mixed_span = spec.min_words // 2
    open_indices = np.flatnonzero(shared.is_open)
    settled_indices = np.flatnonzero(~shared.is_open)
    surplus, min_surplus = _cumulative_seed_surplus(shared, spec)
    max_ends = np.searchsorted(
        -np.maximum.accumulate(surplus[::-1])[::-1], -min_surplus, "right"
    )
    for firsts, lasts, max_span in (
        (open_indices, open_indices, spec.margin),
        (open_indices, settled_indices, max_mixed_span),
        (settled_indices, open_indices, max_mixed_span),
    ):
        ends = np.searchsorted(points[lasts], points[firsts] + max_span - size, "right")
        ends = np.minimum(ends, np.searchsorted(lasts, max_ends[firsts]))
        yield firsts, lasts, np.minimum(
            np.searchsorted(lasts, firsts + spec.least_shared(size) - 1), ends
        ), ends


def _generate_pairs(
    shared: _SharedSeeds, in_wave: np.ndarray, spec: PassageSpec
) -> Iterator[np.ndarray]:
    """Yield, in bounded batches, each document's distinct pairs that start in the wave and are dense enough in seeds."""
    points, size, (surplus, min_surplus) = (
        shared.points,
        spec.seed_words,
        _cumulative_seed_surplus(shared, spec),
    )
    covered_words = np.cumsum(np.diff(points, prepend=0).clip(max=size))
    doc_seed_hashes = mix64(shared.seeds + shared.ids.view(np.uint64))
    for firsts, lasts, starts, ends in _find_partner_ranges(shared, spec):
        firsts, starts, ends = [
            indices[in_wave[firsts]] for indices in (firsts, starts, ends)
        ]
        batch_starts = np.flatnonzero(
            mark_key_changes(sizes_to_offsets(ends - starts)[:-1] // _PAIRS_PER_BATCH)
        )
        for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
            first = firsts[batch].repeat(ends[batch] - starts[batch])
            last = lasts[concat_ranges(starts[batch], ends[batch])]
            is_dense = surplus[last] >= min_surplus[first]
            first, last = first[is_dense], last[is_dense]
            (distinct,) = (
                ~pd.Series(doc_seed_hashes[first] + shared.seeds[last])
                .duplicated()
                .to_numpy()
            ).nonzero()
            first, last = first[distinct], last[distinct]
            span_lengths = points[last] - points[first] + size
            min_covered = (2 * spec.min_identity - 1) * np.maximum(
                span_lengths / spec.spread, spec.min_words
            ) - EPSILON
            is_wide = (
                covered_words[last] - covered_words[first] + size >= min_covered
            ) & (span_lengths >= spec.shortest_source)
            yield shared.keys(first, last, size, is_wide)


def _find_fully_shared_runs(
    shared: _SharedSeeds, in_wave: np.ndarray, is_source: np.ndarray, spec: PassageSpec
) -> np.ndarray:
    """Return join keys for the runs of ``min_words`` words whose seeds are all shared, but not all settled."""
    step = spec.min_words - spec.seed_words
    cumulative_unsettled = sizes_to_offsets(shared.is_open | is_source)
    first = np.arange(len(shared.points) - step)
    prefix_sums = np.cumsum(shared.seeds)
    first = first[shared.points[first + step] - shared.points[first] == step]
    first = first[
        (cumulative_unsettled[first + step + 1] > cumulative_unsettled[first])
        & in_wave[first]
    ]
    run_keys = shared.keys(first, first + step, spec.seed_words)
    run_keys[0] ^= mix64(prefix_sums[first + step] - prefix_sums[first]).view(np.int64)
    return run_keys


def _merge_overlapping_spans(
    tables: dict[str, np.ndarray], spec: PassageSpec
) -> Iterator[pa.RecordBatch]:
    """Merge source spans whose margins overlap. Others stay separate to avoid shuffling the words between them."""
    matches = np.hstack(list(tables.values()))
    ids, _, source_ids, packed_spans = matches.take(
        argsort_by_keys(matches[0], matches[2], _bounds(matches[3])[0]), axis=1
    )
    (starts, ends), group_offsets = (
        _bounds(packed_spans),
        np.cumsum(mark_key_changes(ids, source_ids)) << 32,
    )
    max_ends = np.maximum.accumulate(group_offsets + ends + 2 * spec.margin)
    first = np.flatnonzero(
        np.append(True, (group_offsets + starts)[1:] > max_ends[:-1])
    )
    merged = (
        ids[first],
        source_ids[first],
        starts[first],
        np.maximum.reduceat(ends, first),
    )
    yield pa.record_batch(list(merged), names=["doc_id", "source_id", "start", "end"])


def _emit_retained_wide_pairs(
    tables: dict[str, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    matches = tables.get(ANSWERS, np.zeros((4, 0), np.int64))
    removed = tables.get(_REMOVED, np.zeros((3, 0), np.int64))
    ids, packed_spans, source_ids, packed_source_spans = matches
    offsets, (starts, ends) = _GlobalOffsets(ids, removed[0]), _bounds(packed_spans)
    max_removed_ends = _max_end_at_points(
        offsets.at(*removed[:2]), offsets.at(*removed[::2]), offsets.at(ids, ends - 1)
    )
    pair_keys = mix64(mix64(source_ids) + packed_source_spans.view(np.uint64)).view(
        np.int64
    )
    retained = [
        column[max_removed_ends <= offsets.at(ids, starts)]
        for column in (pair_keys, ids, starts, ends)
    ]
    yield pa.record_batch(retained, names=["pair", "doc_id", "start", "end"])
