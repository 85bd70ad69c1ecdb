"""Test cached and chunked encoding against the tokenizer libraries' full-text encoding."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from caseflow.llm import queries
from caseflow.llm.token_counts import ChunkingConfig, count_tokens, encode_in_chunks
from caseflow.llm.tokenization import load_encoder, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_words,
    read_shared_rows,
)
from tests.support import assert_rows_equal, get_data_dir

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
TEXT_FRAGMENTS = [
    *"ast'1.!_<|é×÷ß漢。😀Σ́ \u0085  　\x00\x0b\x1c\t\r",
    *[
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "'re",
        "the",
        "internationalisation",
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
    ],
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=120).map("".join)


@cache
def _load_named_encoder(name: str):
    return load_encoder(tokenizer_path(name))


@cache
def library(name: str):
    """Return a reference function that encodes a full text directly with the tokenizer library."""
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=str(tokenizer_path(name))).encode
    tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@given(st.lists(st.none() | TEXT_STRATEGY | st.text(max_size=30), max_size=5))
@settings(deadline=None, max_examples=500)
def test_cached_encoding_matches_library(texts):
    ids, offsets = _load_named_encoder(TOKENIZER_FILES[0]).encode(
        pa.array(texts, pa.string())
    )
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        library(TOKENIZER_FILES[0])(t or "") for t in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@given(
    parts=st.lists(TEXT_STRATEGY, min_size=3, max_size=9),
    length=st.integers(41, 70),
    overlap=st.integers(1, 40),
)
@settings(deadline=None, max_examples=150)
def test_chunked_encoding_matches_full_text_encoding(name, parts, length, overlap):
    text = "".join(parts)
    chunks = encode_in_chunks(
        _load_named_encoder(name), text, ChunkingConfig(length, overlap)
    )
    assert np.concatenate([chunk.ids for chunk in chunks]).tolist() == library(name)(
        text
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_overlap_widens_only_without_stable_boundary(name):
    plain_text = " ".join(random_words(0, 500))
    chunks = list(
        encode_in_chunks(_load_named_encoder(name), plain_text, ChunkingConfig(400, 64))
    )
    assert len(chunks) > 8 and not any(chunk.widenings for chunk in chunks)
    long_word_text = f"{plain_text} {'ab' * 1500} {plain_text}"
    chunks = list(
        encode_in_chunks(
            _load_named_encoder(name), long_word_text, ChunkingConfig(400, 64)
        )
    )
    assert sum(chunk.widenings > 0 for chunk in chunks) == 1
    assert sum(len(chunk.ids) for chunk in chunks) == len(library(name)(long_word_text))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_match_library_on_edge_case_rows(spark, name):
    counts_df = count_tokens(
        make_documents_df(spark, EDGE_CASE_ROWS), tokenizer_path(name)
    ).select("doc_id", "n_bytes", "n_tokens")
    assert_rows_equal(
        counts_df,
        [
            (i, len((text or "").encode()), len(library(name)(text or "")))
            for i, text in EDGE_CASE_ROWS
        ],
    )


def test_handles_empty_input(spark):
    assert (
        count_tokens(
            make_documents_df(spark, []), tokenizer_path(TOKENIZER_FILES[0])
        ).collect()
        == []
    )


def test_counts_match_library_on_shared_tables(spark):
    expected_counts = [
        (i, len(t.encode()), len(library(TOKENIZER_FILES[0])(t)))
        for i, t in read_shared_rows("documents", "doc_id", "text")
    ]
    result_df = queries.token_counts(spark, get_data_dir("sf0.01")).drop("n_chunks")
    assert_rows_equal(result_df, [(*row, row[2] > 512) for row in expected_counts])
