"""Shuffle one compact entry (a few bytes) per word of a corpus and find the first occurrence of every key.

Entries are the columns of a *table*, a 2D array of 64-bit integers. They are partitioned into ranges by their first
value and shuffled as one compressed block per task and range. The number of ranges is chosen so that each fits in a
task's memory. Above about a thousand ranges, the shuffle runs in multiple rounds to keep blocks large.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, compress, groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from caseflow.llm.arrays import mark_key_changes, mix64, argsort_by_keys
from caseflow.llm.salting import SaltingPlan
from caseflow.runtime import materialize

BLOCK_SCHEMA = "kind string, range int, key long, size long, data binary"
#: Entry kinds: (random key, document, position) and (document, position, first document, first position).
KEYS, ANSWERS = "keys", "answers"

#: Block kinds for hot keys: deferred occurrences that bypass the kernel, and the first occurrence they are joined to.
_WAITING, _FIRST = "waiting", "first"
_RANGE_ENTRIES = 1 << 21
_SLAB_ENTRIES = 1 << 19
_HOP_BITS = 10
_MOST_TASKS = 1 << 16
#: Key width in bits, excluding the range prefix. A key's lowest bit flags that it has deferred occurrences.
_KEY_BITS = 40
#: A key is hot if it occurs more than this many times in one chunk.
_HOT_KEY_THRESHOLD = 64
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "range": pa.int32(),
        "key": pa.int64(),
        "size": pa.int64(),
        "data": pa.binary(),
    }
)

Kernel = Callable[[dict[str, np.ndarray]], Iterable[pa.RecordBatch]]


@dataclass(frozen=True)
class Exchange:
    """A shuffle that partitions entries into ``2 ** first_bits`` ranges, then refines those into ``2 ** bits``."""

    first_bits: int
    bits: int

    @classmethod
    def of(cls, spark: SparkSession, n_entries: float) -> Self:
        """Create an exchange sized for about ``n_entries``, with at least one range per shuffle partition."""
        bits = max(
            _compute_range_bits(n_entries),
            (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length(),
        )
        return cls(min(bits, _HOP_BITS), bits)

    def holding(self, blocks: DataFrame) -> Self:
        """Return a copy with enough ranges for the given materialized blocks."""
        return replace(
            self, bits=max(self.first_bits, _compute_range_bits(count_entries(blocks)))
        )

    def deal(
        self, kind: str, tables: Iterable[np.ndarray], bits: int | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Partition entries into blocks by chunk, deferring all but the chunk's first occurrence of each hot key."""
        for chunk in _coalesce_tables(tables):
            shift = 64 - (bits or self.first_bits)
            deferred = []
            if kind == KEYS:
                chunk[0] &= -1 << max(64 - _KEY_BITS - self.bits, 1) | (
                    bits is not None
                )
                deferred = yield from _defer_hot_keys(chunk, 1 << self.bits)
            ranges = (
                chunk[0].view(np.uint64) if kind == KEYS else mix64(chunk[0])
            ) >> shift
            # A chunk's ranges differ only in one shuffle round's bits. Deferred entries sort last and are sliced off.
            buckets = ranges.astype(np.uint16) & (1 << _HOP_BITS) - 1
            buckets[deferred] = 1 << _HOP_BITS
            order = buckets.argsort(kind="stable")[: len(buckets) - len(deferred)]
            groups = np.split(
                order, np.flatnonzero(mark_key_changes(buckets[order]))[1:]
            )
            yield _blocks(
                (kind, int(ranges[indices[0]]), 0, chunk.take(indices, axis=1))
                for indices in groups
            )

    def gather(
        self, blocks: DataFrame, kernel: Kernel, schema: str = BLOCK_SCHEMA
    ) -> DataFrame:
        """Shuffle the blocks and call ``kernel`` once per range, with one table for each entry kind in that range."""
        bits = self.first_bits
        while bits < self.bits:
            blocks = self._hop(blocks, bits, min(bits + _HOP_BITS, self.bits))
            bits = min(bits + _HOP_BITS, self.bits)

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batches = yield from _pass_through_pending(batches)
            for _, rows in groupby(_rows(batches), itemgetter(1)):
                by_kind = groupby(rows, itemgetter(0))
                yield from kernel(
                    {
                        kind: np.hstack([table for *_, table in group])
                        for kind, group in by_kind
                    }
                )

        return _repartition_by_key_range(blocks, self.bits).mapInArrow(apply, schema)

    def _hop(self, blocks: DataFrame, bits: int, next_bits: int) -> DataFrame:
        def split_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batches = yield from _pass_through_pending(batches)
            for (kind, _), rows in groupby(_rows(batches), itemgetter(0, 1)):
                yield from self.deal(kind, map(itemgetter(2), rows), next_bits)

        return _repartition_by_key_range(blocks, bits).mapInArrow(
            split_ranges, BLOCK_SCHEMA
        )


def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Decode each block into its table."""
    return map(itemgetter(2), _rows(batches))


def count_entries(blocks: DataFrame) -> int:
    """Return the total number of entries in the materialized blocks."""
    return blocks.agg(F.sum("size")).first()[0] or 0


def first_holders(exchange: Exchange, blocks: DataFrame) -> DataFrame:
    """Pair each ``KEYS`` entry whose key appears in an earlier document with that key's first occurrence.

    Returns materialized ``ANSWERS`` blocks, partitioned by document. Hot keys are spread across tasks, so no task
    receives all their occurrences.
    """

    def resolve_keys(tables: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        entries = tables[KEYS].take(_find_duplicate_candidates(tables[KEYS][0]), axis=1)
        keys, occurrences = entries[0], entries[1:]
        key_ids, firsts = _find_first_occurrences(keys | 1, occurrences)
        duplicates = np.flatnonzero(occurrences[0] > firsts[0][key_ids])
        chunks = np.split(
            duplicates, range(_SLAB_ENTRIES, len(duplicates), _SLAB_ENTRIES)
        )
        yield from exchange.deal(
            ANSWERS,
            (
                np.vstack([occurrences[:, idx], firsts[:, key_ids[idx]]])
                for idx in chunks
            ),
        )
        hot_key_ids = {keys[i]: key_ids[i] for i in np.flatnonzero(keys & 1)}
        yield _blocks(
            (_FIRST, 0, key, firsts[:, [key_id]]) for key, key_id in hot_key_ids.items()
        )

    def resolve_hot_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            map(_unpack, row.values()) for batch in batches for row in batch.to_pylist()
        )
        return exchange.deal(
            ANSWERS,
            (
                np.vstack([table, first.repeat(table.shape[1], axis=1)])
                for table, first in pairs
            ),
        )

    resolved_df = materialize(exchange.gather(blocks, resolve_keys))
    deferred_df, first_df = (
        resolved_df.where(col("kind") == kind).select("key", "data")
        for kind in (_WAITING, _FIRST)
    )
    salting_plan = SaltingPlan.of(
        materialize(deferred_df.groupBy("key").count()), ["key"], "count"
    )
    joined_df = salting_plan.join(
        deferred_df, first_df.toDF("key", "first"), ["key"]
    ).drop("key")
    return resolved_df.where(col("kind") == ANSWERS).union(
        materialize(joined_df.mapInArrow(resolve_hot_keys, BLOCK_SCHEMA))
    )


def _compute_range_bits(n_entries: float) -> int:
    return max(math.ceil(n_entries / _RANGE_ENTRIES) - 1, 1).bit_length()


def _repartition_by_key_range(blocks: DataFrame, bits: int) -> DataFrame:
    partitioned_df = blocks.repartitionById(min(1 << bits, _MOST_TASKS), "range")
    return partitioned_df.sortWithinPartitions(col("kind") != _WAITING, "range", "kind")


def _pass_through_pending(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the deferred blocks, which sort first, unchanged and return the remaining batches."""
    for batch in batches:
        if n_deferred := batch["kind"].to_pylist().count(_WAITING):
            yield pa.record_batch(batch[:n_deferred].columns, _BLOCK_ARROW_SCHEMA)
        if n_deferred < batch.num_rows:
            return chain([batch[n_deferred:]], batches)
    return ()


def _coalesce_tables(tables: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for table in tables:
        buffer.append(table)
        if (size := size + table.shape[1]) >= _SLAB_ENTRIES:
            yield np.hstack(buffer)
            buffer, size = [], 0
    if size:
        yield np.hstack(buffer)


def _find_duplicate_candidates(keys: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate or hot keys, plus a few false positives. Equal keys are mostly adjacent."""
    index_bits = len(keys).bit_length()
    packed = np.sort(
        keys >> 64 - _KEY_BITS - _HOP_BITS << index_bits | np.arange(len(keys))
    )
    is_first = mark_key_changes(packed >> index_bits)
    indices = packed & (1 << index_bits) - 1
    is_unique = is_first & np.roll(is_first, -1) & (keys & 1 == 0)[indices]
    return indices[~is_unique]


def _find_first_occurrences(
    keys: np.ndarray, occurrences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Factorize the keys and find the minimum (document, position) for each distinct key."""
    key_ids, unique_keys = pd.factorize(keys)
    firsts = np.full((2, len(unique_keys)), np.iinfo(np.int64).max)
    np.minimum.at(firsts[0], key_ids, occurrences[0])
    in_first_doc = occurrences[0] == firsts[0][key_ids]
    np.minimum.at(firsts[1], key_ids[in_first_doc], occurrences[1][in_first_doc])
    return key_ids, firsts


def _defer_hot_keys(chunk: np.ndarray, n_ranges: int) -> Iterator[pa.RecordBatch]:
    """Yield each hot key's deferred occurrences as a block in a salted range, and return their indices."""
    # A histogram over 16 key bits rules out nearly all keys, so only the remaining candidates need a hash table.
    bins = chunk[0] >> 64 - _KEY_BITS + 1 & 0xFFFF
    (candidates,) = (np.bincount(bins) > _HOT_KEY_THRESHOLD)[bins].nonzero()
    key_ids, _ = pd.factorize(chunk[0][candidates] | 1)
    is_hot = (np.bincount(key_ids) > _HOT_KEY_THRESHOLD)[key_ids]
    if not is_hot.any():
        return []
    hot_indices = candidates[is_hot]
    hot_indices = hot_indices[
        argsort_by_keys(key_ids[is_hot], chunk[1][hot_indices], chunk[2][hot_indices])
    ]
    chunk[0][hot_indices] |= 1
    hot_entries = chunk.take(hot_indices, axis=1)
    starts = np.flatnonzero(mark_key_changes(hot_entries[0]))
    ranges = (
        mix64(hot_entries[0, starts] ^ hot_entries[1, starts]) % n_ranges
    ).tolist()
    groups = np.hsplit(hot_entries, starts[1:])
    yield _blocks(
        (_WAITING, range_id, group[0, 0], group[1:, 1:])
        for range_id, group in zip(ranges, groups, strict=True)
    )
    return np.delete(hot_indices, starts)


def _blocks(rows: Iterable[tuple[str, int, int, np.ndarray]]) -> pa.RecordBatch:
    records = [
        dict(zip(_BLOCK_ARROW_SCHEMA.names, (*header, table.shape[1], _pack(table))))
        for *header, table in rows
    ]
    return pa.RecordBatch.from_pylist(records, _BLOCK_ARROW_SCHEMA)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, np.ndarray]]:
    for batch in batches:
        yield from zip(
            batch["kind"].to_pylist(),
            batch["range"].to_pylist(),
            map(_unpack, batch["data"].to_pylist()),
        )


def _pack(table: np.ndarray) -> bytes:
    """Serialize a table: XOR-delta encode each row, split it into byte planes and compress them with zstd.

    The header holds the table's shape and a per-row mask of the bits set in any delta. All-zero planes are omitted.
    """
    deltas = np.array(table, order="C")
    deltas[:, 1:] ^= table[:, :-1]
    masks = np.bitwise_or.reduce(deltas, axis=1)
    planes = deltas.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1)
    rows = (
        [*compress(row, mask)]
        for row, mask in zip(planes, masks.view(np.uint8).reshape(-1, 8).tolist())
    )
    compressed = map(
        pa.Codec("zstd").compress, (np.concatenate(row) for row in rows if row)
    )
    return b"".join([np.array(table.shape).tobytes(), masks.tobytes(), *compressed])


def _unpack(data: bytes) -> np.ndarray:
    n_rows, size = np.frombuffer(data, np.int64, 2).tolist()
    (plane_ids,), deltas = np.frombuffer(
        data, np.uint8, 8 * n_rows, 16
    ).nonzero(), np.zeros((n_rows, size, 8), np.uint8)
    if len(plane_ids):
        planes = np.frombuffer(
            pa.decompress(
                memoryview(data)[16 + 8 * n_rows :], len(plane_ids) * size, "zstd"
            ),
            np.uint8,
        )
        for plane_id, plane in zip(plane_ids.tolist(), planes.reshape(-1, size)):
            deltas[plane_id // 8, :, plane_id % 8] = plane
    return np.bitwise_xor.accumulate(deltas.view(np.int64)[:, :, 0], axis=1)
