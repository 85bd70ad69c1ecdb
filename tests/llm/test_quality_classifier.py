"""Check the network's gradients against finite differences and evaluate the classifier on held-out documents."""

from unittest.mock import Mock

import numpy as np
import pytest

from caseflow.llm import queries
from caseflow.llm.byte_cnn import ByteNetwork, NetworkSpec, Weights
from caseflow.llm.quality_classifier import fit_quality_model
from caseflow.runtime import local_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    random_words,
    read_shared_rows,
)
from tests.support import get_data_dir

LABELS_SCHEMA = "doc_id long, label int"
TINY_NETWORK_SPEC = NetworkSpec(
    chunk_bytes=16, embedding=3, width=3, filters=4, hidden=3
)


def _reference_score(weights: Weights, spec: NetworkSpec, text: bytes) -> float:
    padded = text + b"\xff" * (spec.chunk_bytes + 4)

    def embed(pos: int) -> np.ndarray:
        previous_ngrams = (
            padded[start : start + 4]
            for start in range(max(pos - spec.echo_bytes, 0), pos)
        )
        return weights.embedding[
            padded[pos]
            + 256 * (pos < len(text) and padded[pos : pos + 4] in previous_ngrams)
        ]

    def convolve(pos: int) -> np.ndarray:
        return weights.filters @ np.concatenate(
            [embed(pos + offset) for offset in range(spec.width)]
        )

    starts = range(0, max(len(text), 1), spec.stride)
    chunk_maxima = [
        np.max([convolve(start + offset) for offset in range(spec.stride)], axis=0)
        for start in starts
    ]
    mean = np.average(
        chunk_maxima,
        axis=0,
        weights=[len(text[start : start + spec.stride]) or 1 for start in starts],
    )
    hidden = (
        np.concatenate([np.max(chunk_maxima, axis=0), mean]) @ weights.hidden
        + weights.hidden_bias
    )
    return 1 / (
        1
        + np.exp(
            -np.where(hidden > 0, hidden, 0.2 * hidden) @ weights.output
            - weights.output_bias[0]
        )
    )


def test_scores_match_reference_forward_pass():
    rng = np.random.default_rng(1)
    network = ByteNetwork(TINY_NETWORK_SPEC)
    network.weights = Weights(
        *(rng.normal(0, 0.5, values.shape) for values in network.weights)
    )
    texts = [
        b"",
        b"ab",
        " ".join(random_words(0, 30)).encode(),
        b"z" * 60,
        b"to and fro, to and fro",
        bytes(range(14)),
    ]
    expected = [
        _reference_score(network.weights, TINY_NETWORK_SPEC, text) for text in texts
    ]
    assert network.predict(texts) == pytest.approx(expected)


def test_training_samples_every_text_equally_often():
    network = ByteNetwork(TINY_NETWORK_SPEC)
    texts = [str(i).encode() for i in range(9000)]
    network.gradients = Mock(wraps=network.gradients)
    network.train(texts, np.arange(9000) % 2)
    assert sorted(
        text for call in network.gradients.call_args_list for text in call.args[0]
    ) == sorted(texts)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(TINY_NETWORK_SPEC)
    network.weights = Weights(
        *(rng.normal(0, 0.5, values.shape) for values in network.weights)
    )
    texts = [b"", b"ab", " ".join(random_words(0, 12)).encode(), b"z" * 60]
    labels = np.array([0, 1, 1, 0])

    def compute_loss() -> float:
        scores = network.predict(texts)
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for values, gradient in zip(network.weights, network.gradients(texts, labels)):
        perturbation = rng.normal(0, 1e-7, values.shape)
        base_loss = compute_loss()
        values += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3
        )
        values -= perturbation


@pytest.mark.parametrize("size", [0, 1, 13, 14, 15, 16, 17, 200])
def test_chunks_cover_every_convolution_window(size):
    text = bytes(range(size))
    chunks = ByteNetwork(TINY_NETWORK_SPEC).chunk([b"other", text])
    text_chunks = [bytes(chunk.tolist()) for chunk in chunks.data[chunks.owners == 1]]
    assert all(
        any(text[pos : pos + TINY_NETWORK_SPEC.width] in chunk for chunk in text_chunks)
        for pos in range(size)
    )
    assert chunks.shares[chunks.owners == 1].sum() == pytest.approx(1)


def test_detects_trailing_defect_and_scores_edge_case_rows(spark):
    def make_words(doc_id: int, n_words: int) -> list[str]:
        return random_words(doc_id, n_words) + ["$$$###"] * (doc_id % 2)

    rows = [(doc_id, make_words(doc_id, 5 + doc_id)) for doc_id in range(200)]
    docs = make_documents_df(
        spark,
        [
            *rows,
            (500, make_words(500, 20_000)),
            (501, make_words(501, 20_000)),
            *EDGE_CASE_ROWS,
        ],
    )
    labels = local_table(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )
    scored = fit_quality_model(docs, labels).score(docs).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == 202 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert (
        scores[500] > 0.8
        and scores[501] < 0.2
        and scores[900] == pytest.approx(scores[901])
    )


def test_handles_empty_labels_and_documents(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS[:5])
    labels = local_table(spark, [], LABELS_SCHEMA)
    assert {
        row.score for row in fit_quality_model(docs, labels).score(docs).collect()
    } == {0.5}
    empty_df = make_documents_df(spark, [])
    assert fit_quality_model(empty_df, labels).score(empty_df).collect() == []


def test_held_out_accuracy_on_shared_tables(spark):
    results = collect_by_doc_id(queries.quality_scores(spark, get_data_dir("sf0.1")))
    labels = read_shared_rows("labels", "doc_id", "quality", scale="sf0.1")
    predicted, quality = np.array(
        [(results[i].predicted, label) for i, label in labels if results[i].held_out]
    ).T
    assert len(results) == 10_000
    assert (
        predicted[quality == 1].mean() > 0.99 and predicted[quality == 0].mean() < 0.1
    )
