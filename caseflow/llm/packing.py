"""Pack tokenised documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Each document is split into as many full sequences as possible, and its remainder is buffered in a pool. The longest
remainder starts a sequence, and a subset-sum search selects the lengths that best fill the remaining space. Each task
packs its own partition, so tokens are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, islice, pairwise
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseflow.llm.corpus import select_id_and_text
from caseflow.llm.kernels import map_texts, broadcast_model
from caseflow.llm.token_counts import ChunkingConfig, encode_in_chunks
from caseflow.llm.tokenization import Encoder, load_encoder

#: Token ids are stored as little-endian unsigned integers of this many bytes.
ID_BYTES = 4

_TOKENS_PER_BATCH = 1 << 18
_CHUNKING = ChunkingConfig(length=1 << 18)
_SEQUENCE_SCHEMA = (
    "n_tokens long, token_ids binary, "
    "pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)


@dataclass(frozen=True)
class PackingSpec:
    """Configuration for sequence length, special tokens and packing density."""

    capacity: int = 1024
    #: Token id appended to every document.
    end_id: int = 0
    pad_id: int = 0
    #: If more space than this would be unused, another remainder is split to fill it. Set to ``capacity`` to disable.
    max_slack: int = 8
    #: A task flushes its pool once it holds this many tokens, which bounds memory usage.
    pool_tokens: int = 1 << 22


class Piece(NamedTuple):
    """A contiguous range of tokens from one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        """Return the slice of this piece from ``start`` (inclusive) to ``end`` (exclusive)."""
        return Piece(
            self.doc_id,
            self.start + start,
            self.doc_tokens,
            self.ids[start * ID_BYTES : end * ID_BYTES],
        )


def pack(
    docs: DataFrame, tokenizer_file: str | Path, spec: PackingSpec = PackingSpec()
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``token_ids`` and ``pieces``.

    ``token_ids`` is padded to the capacity unless ``n_tokens`` is a power of two. Each piece holds ``length`` tokens
    of document ``doc_id`` beginning at ``start``, placed at ``offset`` in the sequence. Sequence ids are unique but not
    consecutive. Rows are sorted within each partition, so task retries produce the same sequences.

    Every row is packed in full, including duplicates and rows with a null id; other columns are ignored. A null or
    empty text produces only the end token, and empty input produces no sequences.
    """
    encoder = broadcast_model(docs.sparkSession, load_encoder(tokenizer_file))
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (
            document
            for batch in batches
            for document in _tokenise(batch, encoder.value, spec.end_id)
        )
        packed = RemainderPool(spec).pack(documents)
        while sequence_batch := list(
            islice(packed, _TOKENS_PER_BATCH // spec.capacity + 1)
        ):
            yield _to_record_batch(sequence_batch, spec, schema)

    sequences = map_texts(
        select_id_and_text(docs).sortWithinPartitions("doc_id", "text"),
        pack_partition,
        _SEQUENCE_SCHEMA,
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> dict[int, int]:
    """Given (length, count) pairs, return how many of each length give the largest sum not exceeding ``capacity``.

    Bit ``s`` of ``reachable`` is set if the lengths seen so far can sum to ``s``. Ties are broken in favour of the
    solution that uses the later lengths least.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts:
        steps.append((length, reachable))
        remaining = min(count, capacity // length)
        multiplier = 1
        while remaining:
            reachable |= (reachable << multiplier * length) & capacity_mask
            remaining -= multiplier
            multiplier = min(2 * multiplier, remaining)
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = defaultdict(int)
    for length, prev_reachable in reversed(steps):
        while not prev_reachable >> total & 1:
            total -= length
            selected[length] += 1
    return dict(selected)


class RemainderPool:
    """A buffer of unpacked document remainders, bucketed by length."""

    def __init__(self, spec: PackingSpec) -> None:
        self._spec = spec
        self._waiting: list[list[Piece]] = [[] for _ in range(spec.capacity)]
        self._tokens = 0

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack whole documents into sequences, each a list of pieces."""
        for document in documents:
            yield from self._add(document)
            if self._tokens >= self._spec.pool_tokens:
                yield from self._drain(leave=self._spec.capacity)
        yield from self._drain(leave=0)

    def _add(self, document: Piece) -> list[list[Piece]]:
        """Split the document into full sequences, return them, and buffer the remainder."""
        capacity = self._spec.capacity
        remainder_start = document.length - document.length % capacity
        self._put(document.part(remainder_start, document.length))
        return [
            [document.part(start, start + capacity)]
            for start in range(0, remainder_start, capacity)
        ]

    def _drain(self, leave: int) -> Iterator[list[Piece]]:
        """Yield sequences until at most ``leave`` tokens remain. Long remainders go first, as short ones fit easily."""
        while self._tokens > leave:
            first_piece = self._take(next(self._stock(self._spec.capacity - 1))[0])
            free_space = self._spec.capacity - first_piece.length
            selected = solve_subset_sum(self._stock(free_space), free_space)
            sequence = [
                first_piece,
                *(
                    self._take(length)
                    for length, count in selected.items()
                    for _ in range(count)
                ),
            ]
            slack = free_space - sum(
                length * count for length, count in selected.items()
            )
            if slack > self._spec.max_slack and self._tokens:
                # Every buffered remainder is longer than the slack; otherwise the subset sum would not be optimal.
                filler = self._take(next(self._stock(self._spec.capacity - 1))[0])
                sequence.append(filler.part(0, slack))
                self._put(filler.part(slack, filler.length))
            yield sequence

    def _stock(self, max_length: int) -> Iterator[tuple[int, int]]:
        return (
            (length, len(self._waiting[length]))
            for length in range(max_length, 0, -1)
            if self._waiting[length]
        )

    def _put(self, piece: Piece) -> None:
        if piece.length:
            self._waiting[piece.length].append(piece)
            self._tokens += piece.length

    def _take(self, length: int) -> Piece:
        self._tokens -= length
        return self._waiting[length].pop()


def _tokenise(batch: pa.RecordBatch, encoder: Encoder, end_id: int) -> Iterator[Piece]:
    """Yield one piece per document. Oversized texts are chunked, as tokenizers use far more memory than their output."""
    texts = batch["text"].fill_null("")
    id_dtype = f"<u{ID_BYTES}"
    end_bytes = end_id.to_bytes(ID_BYTES, "little")
    is_oversized = pc.greater(pc.utf8_length(texts), _CHUNKING.length)
    ids, offsets = encoder.encode(pc.if_else(is_oversized, "", texts))
    encoded = [
        ids[start:end].astype(id_dtype, copy=False).tobytes()
        for start, end in pairwise(offsets.tolist())
    ]
    for row in pc.indices_nonzero(is_oversized).to_pylist():
        encoded[row] = b"".join(
            chunk.ids.astype(id_dtype)
            for chunk in encode_in_chunks(encoder, texts[row].as_py(), _CHUNKING)
        )
    for doc_id, token_bytes in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
        yield Piece(
            doc_id, 0, len(token_bytes) // ID_BYTES + 1, token_bytes + end_bytes
        )


def _to_record_batch(
    sequences: list[list[Piece]], spec: PackingSpec, schema: pa.Schema
) -> pa.RecordBatch:
    sizes, token_ids, piece_metadata = [], [], []
    for pieces in sequences:
        *offsets, size = accumulate((piece.length for piece in pieces), initial=0)
        padding = 0 if size.bit_count() == 1 else spec.capacity - size
        sizes.append(size)
        token_ids.append(
            b"".join(piece.ids for piece in pieces)
            + spec.pad_id.to_bytes(ID_BYTES, "little") * padding
        )
        piece_metadata.append(
            [
                (p.doc_id, p.start, p.length, p.doc_tokens, offset)
                for p, offset in zip(pieces, offsets)
            ]
        )
    return pa.record_batch([sizes, token_ids, piece_metadata], schema=schema)
