"""Tokenize a batch of texts into words and word n-grams, represented as 64-bit hashes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from caseflow.llm.arrays import (
    sizes_to_offsets,
    mix64,
    expand_ranges,
    offsets_to_row_ids,
    find_runs,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def _build_translation_table(is_word_byte: Callable[[bytes], bool]) -> bytes:
    """Build a ``bytes.translate`` table that lower-cases A-Z and maps word delimiters to spaces."""
    all_bytes = (bytes([value]) for value in range(256))
    return b"".join(byte.lower() if is_word_byte(byte) else b" " for byte in all_bytes)


#: Splits words on ASCII whitespace.
NON_BLANK = _build_translation_table(lambda byte: not byte.isspace())
#: Splits words on any non-alphanumeric ASCII character.
ALPHANUMERIC = _build_translation_table(
    lambda byte: byte.isalnum() or not byte.isascii()
)


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, stored in flat arrays."""

    data: np.ndarray
    #: Byte offsets into ``data``: ``origins`` for each text, ``starts`` and ``ends`` for each word.
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    #: Word offsets: text ``i`` contains words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word n-gram hashes and row offsets. A text with 1 to ``n - 1`` words yields a single shingle."""
        counts = self.counts
        padded = np.zeros(len(self.hashes) + len(counts) * n, np.uint64)
        padded[np.arange(len(self.hashes)) + offsets_to_row_ids(self.bounds) * n] = (
            self.hashes
        )
        starts = self.bounds[:-1] + np.arange(len(counts)) * n
        shingle_counts = np.maximum(counts - n + 1, np.minimum(counts, 1))
        return hash_ngrams(padded, n)[
            expand_ranges(starts, starts + shingle_counts)[1]
        ], sizes_to_offsets(shingle_counts)

    def characters(
        self, row: int, start_words: np.ndarray, end_words: np.ndarray
    ) -> tuple[list[int], list[int]]:
        """Convert half-open word ranges in the text at index ``row`` to code point ranges."""
        byte_offset = self.origins[row]
        word_offset = self.bounds[row]
        char_offsets = sizes_to_offsets(
            is_utf8_start_byte(self.data[byte_offset : self.origins[row + 1]])
        )
        starts = self.starts[word_offset + start_words]
        ends = self.ends[word_offset + end_words - 1]
        return (
            char_offsets[starts - byte_offset].tolist(),
            char_offsets[ends - byte_offset].tolist(),
        )


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return data & 0xC0 != 0x80


def split_words(texts: pa.Array, translation_table: bytes) -> WordBatch:
    """Tokenize a batch of texts and hash each word."""
    data, offsets = _translate_texts(texts, translation_table)
    starts, ends = find_runs(data != _SPACE)
    return WordBatch(
        data,
        offsets,
        starts,
        ends,
        _hash_words(data, starts, ends - starts),
        np.searchsorted(starts, offsets),
    )


def count_words(texts: pa.Array, translation_table: bytes) -> np.ndarray:
    """Count the words in each text. Equivalent to ``split_words(...).counts``, but much cheaper."""
    data, offsets = _translate_texts(texts, translation_table)
    is_word_byte = data != _SPACE
    return np.add.reduceat(
        is_word_byte[:-1] > is_word_byte[1:], offsets[:-1], dtype=np.int64
    )


def remove_spans(text: str, starts: Sequence[int], ends: Sequence[int]) -> str:
    """Remove sorted, non-overlapping code point ranges from a text."""
    return "".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )


def read_leading_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes at each start as a little-endian uint64. ``data`` must have eight bytes from there."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return uint64_view[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")


def hash_ngrams(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash every sliding window of ``n`` consecutive codes."""
    n_windows = max(len(codes) - n + 1, 0)
    codes = codes.astype(np.uint64, copy=False)
    hashes = codes[:n_windows].copy()
    for offset in range(1, n):
        hashes *= _ODD_MULTIPLIER
        hashes += codes[offset : offset + n_windows]
    return mix64(hashes)


def _translate_texts(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Translate the texts into one space-delimited, space-padded buffer, and return it with each text's offset."""
    encoded = encode_utf8(texts)
    data = np.frombuffer(
        b" ".join([*encoded, b" " * 8]).translate(translation_table), np.uint8
    )
    return data, sizes_to_offsets([len(text) + 1 for text in encoded])


def _hash_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    hashes = mix64(read_leading_bytes(data, starts, sizes))
    long_word_ids = np.flatnonzero(sizes > 8)
    range_ids, chunk_indices = expand_ranges(
        np.ones_like(long_word_ids), (sizes[long_word_ids] + 7) // 8
    )
    word_ids = long_word_ids[range_ids]
    offsets = chunk_indices * 8
    tail_hashes = mix64(
        read_leading_bytes(data, starts[word_ids] + offsets, sizes[word_ids] - offsets)
        + mix64(offsets)
    )
    np.add.at(hashes, word_ids, tail_hashes)
    return mix64(hashes + sizes.astype(np.uint64))
