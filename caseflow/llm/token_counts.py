"""Count tokens exactly while passing only a bounded chunk of a large document to the tokenizer at a time.

Long texts are encoded in overlapping chunks. Tokens near a chunk's edges may be wrong, so adjacent chunks are merged
within their overlap, at a token boundary that both encodings share and that is guaranteed to be stable in any context.
If the overlap has no such boundary, it is doubled until it has one or the chunk reaches the end of the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caseflow.llm.corpus import annotate_documents
from caseflow.llm.kernels import broadcast_model, make_text_udf
from caseflow.llm.tokenization import Encoder, Tokens, load_encoder


@dataclass(frozen=True)
class ChunkingConfig:
    """The chunk length and initial overlap, in code points."""

    length: int = 16_384
    overlap: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.overlap < self.length:
            raise ValueError("the overlap must be positive and shorter than a chunk")


class TokenSegment(NamedTuple):
    """The token ids that one chunk contributes to the full encoding, and how many times its overlap was widened."""

    ids: np.ndarray
    widenings: int


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``n_chunks`` and ``n_widenings``, without a shuffle.

    Counts match encoding each text in one call without adding special tokens. Every row is counted, including
    duplicates and rows with a null id; other columns are ignored. A null text is treated as empty: one chunk with no
    bytes or tokens. An empty input returns no rows.
    """
    encoder = broadcast_model(docs.sparkSession, load_encoder(tokenizer_file))

    def count_batch(texts: pa.Array) -> tuple:
        texts = texts.fill_null("")
        is_long = pc.greater(pc.utf8_length(texts), chunking.length)
        n_tokens = np.diff(encoder.value.encode(pc.if_else(is_long, "", texts))[1])
        n_chunks = np.ones_like(n_tokens)
        n_widenings = np.zeros_like(n_tokens)
        for row in pc.indices_nonzero(is_long).to_pylist():
            chunk_stats = [
                (len(ids), 1, widenings)
                for ids, widenings in encode_in_chunks(
                    encoder.value, texts[row].as_py(), chunking
                )
            ]
            n_tokens[row], n_chunks[row], n_widenings[row] = np.sum(chunk_stats, axis=0)
        return pc.binary_length(texts).to_numpy(), n_tokens, n_chunks, n_widenings

    count_udf = make_text_udf(
        count_batch, "n_bytes long, n_tokens long, n_chunks long, n_widenings long"
    )
    return annotate_documents(docs, count_udf(col("text")))


def encode_in_chunks(
    encoder: Encoder, text: str, chunking: ChunkingConfig
) -> Iterator[TokenSegment]:
    """Encode a text chunk by chunk, yielding segments that concatenate to the encoding of the full text."""

    def encode_chunk(start: int, end: int) -> _Chunk:
        return _Chunk(start, min(end, len(text)), encoder.locate(text[start:end]))

    left = encode_chunk(0, chunking.length)
    start_token = 0
    widenings = 0
    overlap = chunking.overlap
    while left.end < len(text):
        right = encode_chunk(
            left.end - overlap, left.end + chunking.length - chunking.overlap
        )
        boundary = _find_merge_boundary(encoder, text, left, right, start_token)
        if boundary is None:
            left = encode_chunk(left.start, left.end + overlap)
            overlap = overlap * 2
            widenings = widenings + 1
            continue
        yield TokenSegment(left.tokens.ids[start_token : boundary[0]], widenings)
        left = right
        start_token = boundary[1]
        widenings = 0
        overlap = chunking.overlap
    yield TokenSegment(left.tokens.ids[start_token:], widenings)


class _Chunk(NamedTuple):
    start: int
    end: int
    tokens: Tokens

    def token_at(self, boundary: int) -> int | None:
        """Return the index of the token after a text offset, or None unless the offset lies between two tokens."""
        index = int(np.searchsorted(self.tokens.starts, boundary - self.start))
        is_token_boundary = (
            0 < index < len(self.tokens.ids)
            and self.tokens.ends[index - 1] <= boundary - self.start
        )
        return index if is_token_boundary else None


def _find_merge_boundary(
    encoder: Encoder, text: str, left: _Chunk, right: _Chunk, start_token: int
) -> tuple[int, int] | None:
    """Return each chunk's token index at the first shared stable boundary, at or after ``start_token`` in ``left``."""
    for match in encoder.stable.finditer(
        text, right.start + encoder.context, left.end - encoder.context
    ):
        left_index = left.token_at(match.start())
        right_index = right.token_at(match.start())
        if (
            left_index
            and right_index
            and left_index >= start_token
            and left.tokens.ids[left_index] == right.tokens.ids[right_index]
        ):
            return left_index, right_index
    return None
