"""Tests for sequence packing: the subset-sum solver against brute force, and exact token round trips."""

import zlib
from collections import defaultdict
from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from caseflow.llm import packing, queries
from caseflow.llm.packing import (
    ID_BYTES,
    PackingSpec,
    Piece,
    RemainderPool,
    solve_subset_sum,
    pack,
)
from caseflow.llm.tokenization import load_encoder, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_words,
    read_shared_rows,
)
from tests.llm.test_token_counts import library
from tests.support import get_data_dir


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 7), max_size=4),
    st.integers(0, 120),
)
@settings(deadline=None, max_examples=300)
def test_subset_sum_finds_largest_total_within_capacity(counts_by_length, capacity):
    selected = solve_subset_sum(
        sorted(counts_by_length.items(), reverse=True), capacity
    )
    totals = (
        np.dot(list(counts_by_length), counts)
        for counts in product(
            *(range(count + 1) for count in counts_by_length.values())
        )
    )
    assert all(count <= counts_by_length[length] for length, count in selected.items())
    assert sum(length * count for length, count in selected.items()) == max(
        total for total in totals if total <= capacity
    )


def _packed_lengths(lengths: list[int], max_slack: int) -> list[list[int]]:
    pieces = (Piece(0, 0, length, bytes(length * ID_BYTES)) for length in lengths)
    sequences = RemainderPool(PackingSpec(capacity=100, max_slack=max_slack)).pack(
        pieces
    )
    return [sorted(piece.length for piece in sequence) for sequence in sequences]


def test_remainders_are_split_only_when_max_slack_is_exceeded():
    assert _packed_lengths([250, 40, 35, 25, 25, 25], max_slack=0) == [
        [100],
        [100],
        [25, 25, 50],
        [25, 35, 40],
    ]
    assert _packed_lengths([60, 60, 60], max_slack=100) == [[60], [60], [60]]
    assert _packed_lengths([60, 60, 60], max_slack=8) == [[40, 60], [20, 60]]


def test_round_trip_on_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, " ".join(random_words(doc_id, doc_id))) for doc_id in range(100)),
    ]
    spec = PackingSpec(capacity=96, end_id=50_256, pad_id=7, pool_tokens=1000)
    sequences = pack(
        make_documents_df(spark, rows), tokenizer_path(queries.TOKENIZER_FILE), spec
    ).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    actual = []
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.token_ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            actual += [
                (piece.doc_id, piece.doc_tokens, piece.start + i, ids[offset + i])
                for i in range(piece.length)
            ]
            offset += piece.length
        assert offset == sequence.n_tokens and ids[offset:] == [7] * (
            0 if offset.bit_count() == 1 else 96 - offset
        )
    encoded = [
        (doc_id, [*library(queries.TOKENIZER_FILE)(text or ""), 50_256])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(ids), position, token)
        for doc_id, ids in encoded
        for position, token in enumerate(ids)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_large_text_is_tokenized_in_chunks():
    texts = ["short", " ".join(random_words(1, 4000) * 100), None]
    encoder = load_encoder(tokenizer_path(queries.TOKENIZER_FILE))
    encoder_spy = Mock(wraps=encoder, stable=encoder.stable, context=encoder.context)
    pieces = packing._tokenise(
        pa.record_batch({"doc_id": [1, 2, 3], "text": texts}), encoder_spy, end_id=0
    )
    expected = [[*library(queries.TOKENIZER_FILE)(text or ""), 0] for text in texts]
    assert [np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces] == expected
    encoder_inputs = [
        call.args[0] for call in encoder_spy.locate.call_args_list
    ] + encoder_spy.encode.call_args.args[0].to_pylist()
    assert len(texts[1]) > 2_500_000 and max(map(len, encoder_inputs)) < 300_000


def test_packing_is_independent_of_row_order(spark):
    rows = [(doc_id, random_words(doc_id, 40)) for doc_id in range(60)]
    tokenizer_file = tokenizer_path(queries.TOKENIZER_FILE)
    assert (
        pack(make_documents_df(spark, rows), tokenizer_file).collect()
        == pack(make_documents_df(spark, rows[::-1]), tokenizer_file).collect()
    )


def test_handles_empty_input_and_unpadded_sequence(spark):
    assert (
        pack(
            make_documents_df(spark, []), tokenizer_path(queries.TOKENIZER_FILE)
        ).collect()
        == []
    )
    (sequence,) = pack(
        make_documents_df(spark, [(1, "one two three")]),
        tokenizer_path(queries.TOKENIZER_FILE),
    ).collect()
    assert len(sequence.token_ids) == 4 * ID_BYTES


def test_packed_pieces_on_shared_tables(spark):
    encoded = {
        i: [*library(queries.TOKENIZER_FILE)(text), 0]
        for i, text in read_shared_rows("documents", "doc_id", "text")
    }
    pieces = queries.packed_pieces(spark, get_data_dir("sf0.01")).collect()
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = encoded[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            tokens_per_doc[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start : piece.start + piece.length], "<u4")
        )
        tokens_per_doc[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_per_sequence[piece.sequence_id]
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in encoded.items()}
    assert max(tokens_per_sequence.values()) == 1024 and sum(
        tokens_per_sequence.values()
    ) > 0.99 * 1024 * len(tokens_per_sequence)
