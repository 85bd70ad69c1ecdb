"""Speed up byte-level BPE by caching the token ids of recently seen words.

Before merging bytes, the tokenizer splits text into runs of letters, digits, punctuation and whitespace, attaching
a space to the run that follows it. A text can therefore be split into fragments that encode independently:

- after a letter or digit that is followed by whitespace or punctuation;
- before the last whitespace character preceding a visible character, and also after it unless it is a space.

Cache keys are the exact fragment bytes and all ids come from the tokenizer, so the output matches uncached encoding.
"""

import os
import re
import string
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from caseflow.llm.arrays import sizes_to_offsets, mix64, expand_ranges
from caseflow.llm.words import read_leading_bytes, encode_utf8

_SLOT_BITS = 21
_KEY_BYTES = 15
_SLOT_TOKENS = 7
_FRAGMENTS_PER_CALL = 256

_WORD, _PUNCTUATION, _BLANK, _VISIBLE = 1, 2, 4, 8
#: UTF-8 lead bytes that can start a non-ASCII whitespace character.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
#: Code points with this lead byte are accented Latin letters, except the signs U+00D7 (times) and U+00F7 (divide).
_LATIN_LEAD = 0xC3
_TIMES_TAIL = 0x97
_DIVIDE_TAIL = 0xB7


def _classify_byte(byte: int) -> int:
    if byte >= 0x80:
        return _VISIBLE if byte not in _UNICODE_SPACE_LEAD_BYTES else 0
    if chr(byte).isalnum():
        return _WORD | _VISIBLE
    if chr(byte) in string.punctuation:
        return _PUNCTUATION | _VISIBLE
    return _BLANK if chr(byte) in " \t\n\r" else 0


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class FragmentCache:
    """A fixed-size, direct-mapped cache from short fragments to their token ids, allocated on first use."""

    def __init__(self, tokenizer: Tokenizer, special_tokens: Sequence[str]) -> None:
        self._tokenizer = tokenizer
        self._special = [
            re.compile(re.escape(token.encode())) for token in special_tokens
        ]
        vocabulary = tokenizer.get_vocab()
        #: Length of each token in bytes of text, indexed by token id.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        for token, token_id in vocabulary.items():
            self.token_bytes[token_id] = len(
                token.encode() if token in special_tokens else token
            )
        id_type = np.min_scalar_type(len(self.token_bytes))
        self._slot_type = np.dtype(
            [
                ("head", "u8"),
                ("tail", "u8"),
                ("count", id_type),
                ("ids", id_type, _SLOT_TOKENS),
            ]
        )
        self._slots: np.ndarray | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets into them. Null texts are treated as empty."""
        if self._slots is None:
            self._slots = np.zeros(1 << _SLOT_BITS, self._slot_type)
        encoded = encode_utf8(texts)
        text_offsets = sizes_to_offsets([len(text) for text in encoded])
        raw = b"".join([*encoded, bytes(16)])
        data = np.frombuffer(raw, np.uint8)
        boundaries = self._cuts(raw, text_offsets)
        starts = boundaries[:-1]
        sizes = np.diff(boundaries)
        heads = read_leading_bytes(data, starts, sizes)
        tails = read_leading_bytes(data, starts + 8, sizes - 8) << 8 | np.minimum(
            sizes, _KEY_BYTES + 1
        ).astype(np.uint64)
        slot_indices = (mix64(heads + mix64(tails)) >> 64 - _SLOT_BITS).astype(np.int64)
        slots = self._slots.take(slot_indices)
        misses = np.flatnonzero((slots["head"] != heads) | (slots["tail"] != tails))

        fragments = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(boundaries), pa.py_buffer(raw)
        )
        uncached = fragments.take(misses).dictionary_encode()
        new_ids, new_offsets = self._ask_library(uncached.dictionary)
        codes = uncached.indices.to_numpy()

        id_pool = np.concatenate(
            [slots["ids"].ravel(), new_ids, np.zeros(_SLOT_TOKENS, np.uint32)]
        )
        id_starts = np.arange(len(starts)) * _SLOT_TOKENS
        counts = slots["count"].astype(np.int64)
        id_starts[misses], counts[misses] = (
            len(starts) * _SLOT_TOKENS + new_offsets[codes],
            np.diff(new_offsets)[codes],
        )

        cacheable = misses[
            (sizes[misses] <= _KEY_BYTES) & (counts[misses] <= _SLOT_TOKENS)
        ]
        entries = np.empty(len(cacheable), self._slot_type)
        entries["head"], entries["tail"], entries["count"] = (
            heads[cacheable],
            tails[cacheable],
            counts[cacheable],
        )
        entries["ids"] = id_pool[id_starts[cacheable, None] + np.arange(_SLOT_TOKENS)]
        self._slots.put(slot_indices[cacheable], entries)
        return (
            id_pool[expand_ranges(id_starts, id_starts + counts)[1]],
            sizes_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)],
        )

    def _cuts(self, raw: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return all fragment boundaries: safe split points outside special tokens, plus the text boundaries."""
        data = np.frombuffer(raw, np.uint8)
        classes = np.frombuffer(raw.translate(_BYTE_CLASSES), np.uint8)
        ends_word = classes & _WORD != 0
        ends_word[1:] |= (
            (data[:-1] == _LATIN_LEAD)
            & (data[1:] != _TIMES_TAIL)
            & (data[1:] != _DIVIDE_TAIL)
        )
        is_last_blank = (classes[:-1] == _BLANK) & (classes[1:] & _VISIBLE != 0)
        is_last_blank[text_offsets[text_offsets > 0] - 1] = False
        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = ends_word[:-1] & (
            classes[1:] & (_BLANK | _PUNCTUATION) != 0
        ) | is_last_blank & (data[:-1] != ord(" "))
        is_boundary[:-1] |= is_last_blank
        for pattern in self._special:
            match = pattern.search(raw)
            while match:
                # Whitespace before a special token is encoded as if the text ended there, so it must not be split.
                is_boundary[max(match.start() - 1, 0) : match.end()] = False
                match = pattern.search(raw, match.start() + 1)
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ask_library(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        strings = fragments.to_numpy(zero_copy_only=False).tolist()
        batches = [
            strings[i : i + _FRAGMENTS_PER_CALL]
            for i in range(0, len(strings), _FRAGMENTS_PER_CALL)
        ]
        encodings = self._tokenizer.encode_batch_fast(
            batches, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        byte_offsets = sizes_to_offsets(pc.binary_length(fragments).to_numpy())
        return ids, np.searchsorted(
            sizes_to_offsets(self.token_bytes[ids]), byte_offsets
        )
