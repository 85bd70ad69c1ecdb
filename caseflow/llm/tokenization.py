"""A common interface to public tokenizers in ``tokenizers`` (.json) and ``sentencepiece`` (.model) format.

A *stable boundary* is a text offset where the tokens on each side are guaranteed not to depend on the other side.
Each encoder identifies a subset of these from its tokenizer's pre-tokenization rules.
"""

import json
import os
import re
from itertools import chain
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from caseflow.llm.arrays import sizes_to_offsets
from caseflow.llm.fragment_cache import FragmentCache
from caseflow.llm.words import is_utf8_start_byte

#: Digits, and Latin, Greek, Cyrillic, Arabic, kana, Han and Hangul letters classified the same in all Unicode versions.
_WORD_END = "(?<=[0-9A-Za-zÀ-ÖØ-öø-ſα-ωА-яء-غぁ-んァ-ン一-龥가-힣])"
_BEFORE_SPACE = re.compile(_WORD_END + "(?= )")
_BEFORE_SPACE_OR_PUNCTUATION = re.compile(
    _WORD_END + r"(?=[\t\n\r -/:-@\[-`{-~、。，])"
)
_NEVER_MATCH = re.compile("(?!)")
#: The split pattern used by word-level BPE tokenizers. It drops whitespace, so no token contains any.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class Tokens(NamedTuple):
    """A text's token ids, with the half-open code point range of each token."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Encoder(Protocol):
    """Encodes text without BOS, EOS or padding tokens, and without truncation."""

    #: Matches at stable boundaries, provided that no special token spans them.
    stable: re.Pattern
    #: The length of the longest special token, which is the context needed to rule out one spanning a boundary.
    context: int

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets into them; nulls are treated as empty."""

    def locate(self, text: str) -> Tokens:
        """Encode one text with offsets."""


def tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def load_encoder(path: str | Path) -> Encoder:
    """Load an encoder from a tokenizer file. The encoder can be broadcast, so executors don't need the file."""
    path = Path(path)
    if path.suffix == ".model":
        return SentencePieceEncoder(
            SentencePieceProcessor(model_proto=path.read_bytes())
        )
    if path.suffix != ".json":
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(path.read_bytes())
    if _is_plain_byte_level(config):
        return ByteLevelEncoder(tokenizer)
    return JsonEncoder(
        tokenizer, _BEFORE_SPACE if _splits_at_spaces(config) else _NEVER_MATCH
    )


class JsonEncoder:
    """An encoder for any tokenizer from the ``tokenizers`` library."""

    def __init__(self, tokenizer: Tokenizer, stable: re.Pattern) -> None:
        self._tokenizer, self.stable = tokenizer, stable
        self.context = max(map(len, _get_special_tokens(tokenizer)), default=1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten(
            [
                self._tokenizer.encode(text or "", add_special_tokens=False).ids
                for text in texts.tolist()
            ]
        )

    def locate(self, text: str) -> Tokens:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return _tokens(encoding.ids, encoding.offsets)


class ByteLevelEncoder:
    """A byte-level BPE encoder that caches recent text fragments and calls the tokenizer only on cache misses."""

    stable = _BEFORE_SPACE_OR_PUNCTUATION

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._cache = FragmentCache(tokenizer, _get_special_tokens(tokenizer))
        self.context = max(map(len, _get_special_tokens(tokenizer)), default=1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._cache.encode(texts)

    def locate(self, text: str) -> Tokens:
        ids, _ = self._cache.encode(pa.array([text]))
        byte_offsets = sizes_to_offsets(self._cache.token_bytes[ids])
        char_offsets = sizes_to_offsets(
            is_utf8_start_byte(np.frombuffer(text.encode(), np.uint8))
        )
        return Tokens(
            ids, char_offsets[byte_offsets[:-1] + 1] - 1, char_offsets[byte_offsets[1:]]
        )


class SentencePieceEncoder:
    """A SentencePiece encoder. Word ends are stable if no vocabulary piece has a space after a non-space character."""

    context = 1

    def __init__(self, processor: SentencePieceProcessor) -> None:
        self._processor = processor
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        self.stable = (
            _NEVER_MATCH
            if any("▁" in piece.lstrip("▁") for piece in pieces)
            else _BEFORE_SPACE
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten([self._processor.encode(text or "") for text in texts.tolist()])

    def locate(self, text: str) -> Tokens:
        encoding = self._processor.encode(text, return_type="offset_mapping")
        return _tokens(encoding["ids"], encoding["offsets"])


def _tokens(ids: list[int], offsets: list[tuple[int, int]]) -> Tokens:
    return Tokens(
        np.array(ids, np.uint32), *np.array(offsets, np.int64).reshape(-1, 2).T
    )


def _flatten(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(rows), np.uint32), sizes_to_offsets(
        [len(row) for row in rows]
    )


def _get_special_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _has_plain_special_tokens(config: dict) -> bool:
    """Return whether special tokens match only their literal text, regardless of the surrounding characters."""
    return not any(
        token[flag]
        for token in config["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether tokens reproduce the text's bytes exactly and use the byte-level pre-tokenizer's default regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and _has_plain_special_tokens(config)
    )


def _splits_at_spaces(config: dict) -> bool:
    """Return whether normalization preserves the space after a word and the first pre-tokenizer drops it."""
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {"type": None}
    preserves_spaces = all(
        step["type"]
        in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents", "BertNormalizer")
        or step == {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        for step in normalizer.get("normalizers", [normalizer])
    )
    first_step = (pre_tokenizer.get("pretokenizers") or [pre_tokenizer])[0]
    word_split_config = {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    splits_on_whitespace = (
        first_step["type"] in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")
        or first_step == word_split_config
    )
    return (
        preserves_spaces and splits_on_whitespace and _has_plain_special_tokens(config)
    )
