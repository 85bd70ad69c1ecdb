"""Check the block-max index against brute-force search and evaluate the classifier on held-out documents."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from caseflow.llm import queries
from caseflow.llm.arrays import sizes_to_offsets
from caseflow.llm.block_max import BlockMaxIndex
from caseflow.llm.toxicity import fit_toxicity
from caseflow.runtime import local_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    random_words,
    read_shared_rows,
)
from tests.support import get_data_dir

# Nonsense words used as placeholders for real insults.
INSULTS = ["grobnik", "snarfle", "plonkus"]
LABELS_SCHEMA = "doc_id long, label int"


def _index(dense: np.ndarray) -> BlockMaxIndex:
    rows, terms = np.nonzero(dense)
    return BlockMaxIndex(
        terms,
        dense[rows, terms],
        sizes_to_offsets(np.count_nonzero(dense, axis=1)),
        dense.shape[1],
        8,
    )


@pytest.mark.parametrize("k", [1, 7, 2000])
def test_search_matches_brute_force_including_ties(k):
    rng = np.random.default_rng(k)
    dense = rng.integers(1, 4, (1000, 40)) * (rng.random((1000, 40)) < 0.08) * 1.0
    index = _index(dense)
    for query in rng.integers(1, 3, (50, 40)) * (rng.random((50, 40)) < 0.1) * 1.0:
        scores = dense @ query
        expected_rows = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        top_rows, top_scores = index.search(np.flatnonzero(query), query[query > 0], k)
        assert (
            top_rows.tolist() == expected_rows.tolist()
            and top_scores.tolist() == scores[expected_rows].tolist()
        )


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = _index(np.linspace(1, 2, 8000)[:, None])
    scored_segments = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda segments, factors: scored_segments.extend(segments)
        or original_score(segments, factors),
    )
    assert index.search(np.array([0]), np.array([1.0]), 3)[0].tolist() == [
        7999,
        7998,
        7997,
    ]
    assert len(scored_segments) < 20


def _make_words(doc_id: int, is_toxic: bool, n_words: int = 80) -> list[str]:
    return (
        random_words(doc_id, n_words)
        + [INSULTS[doc_id % 3], INSULTS[doc_id % 2]] * is_toxic
    )


def test_scores_and_evidence_on_edge_case_rows(spark):
    examples = [(doc_id, _make_words(doc_id, doc_id % 5 == 0)) for doc_id in range(200)]
    unlabeled_rows = [
        (500, _make_words(500, True)),
        (501, _make_words(501, False)),
        (502, _make_words(502, True, 30_000)),
    ]
    docs = make_documents_df(spark, [*examples, *unlabeled_rows, *EDGE_CASE_ROWS])
    labels = local_table(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)], LABELS_SCHEMA
    )
    scored = fit_toxicity(docs, labels).score(docs).collect()
    results = {row.doc_id: row for row in scored}
    assert len(scored) == 203 + len(EDGE_CASE_ROWS)
    assert min(results[500].score, results[502].score) > 0.9
    assert all(
        results[doc_id].score == results[501].score < 0.05
        for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(
        neighbor.example_id % 5 == 0 and neighbor.toxic_share == 1
        for neighbor in results[500].evidence
    )
    assert results[500].evidence[0].similarity == pytest.approx(1)


def test_scores_match_brute_force_cosine_knn(spark):
    rng = Random(0)
    insults_by_doc = {
        i: rng.choices(INSULTS, k=rng.randint(2, 7)) * (i % 4 == 0 or i > 400)
        for i in range(440)
    }
    texts = {i: [f"w{i}"] * (10 + i) + words for i, words in insults_by_doc.items()}
    labels = {i: int(i % 4 == 0 and i % 44 != 0) for i in range(400)}
    docs = make_documents_df(spark, texts.items())
    model = fit_toxicity(docs, local_table(spark, labels.items(), LABELS_SCHEMA))
    assert len(model.space.value.vocabulary) == 2 * len(INSULTS)

    def compute_tfidf(i: int) -> np.ndarray:
        """Return the normalized TF-IDF vector. Each word counts as itself and as its stem; non-insults share one feature."""
        counts = Counter(insults_by_doc[i])
        weights = [1 + np.log(1 + 2 * (10 + i))]
        for word in INSULTS * 2:
            idf = 1 + np.log(
                (1 + len(texts))
                / (1 + sum(word in words for words in insults_by_doc.values()))
            )
            weights.append(counts[word] and (1 + np.log(counts[word])) * idf)
        return weights / np.linalg.norm(weights)

    example_vectors = np.array(list(map(compute_tfidf, labels)))
    results = collect_by_doc_id(model.score(docs))
    for i in range(401, 440):
        similarities = example_vectors @ compute_tfidf(i)
        nearest = np.argsort(-similarities)[:9]
        vote = np.average(
            [labels[example_id] for example_id in nearest],
            weights=1 / (1.05 - similarities[nearest]),
        )
        assert results[i].score == pytest.approx(model.calibration.probabilities(vote))
        assert [neighbor.example_id for neighbor in results[i].evidence] == nearest[
            :3
        ].tolist()


def test_keeps_all_significant_terms_and_uses_only_them_as_evidence(spark):
    # Synthetic insults: thousands shared by all toxic examples, plus a less significant one found in half of them.
    common_terms = [f"q{i}" for i in range(5000)]
    rare_term = INSULTS[0]
    examples = [
        (
            i,
            (
                [*common_terms, str(i)] + [rare_term] * (i % 2)
                if i < 20
                else random_words(i, 80)
            ),
        )
        for i in range(100)
    ]
    docs = make_documents_df(
        spark, [*examples, (501, random_words(501, 80)), (502, "")]
    )
    labels = local_table(
        spark, [(doc_id, int(doc_id < 20)) for doc_id in range(100)], LABELS_SCHEMA
    )
    model = fit_toxicity(docs, labels)
    feature_space = model.space.value
    results = collect_by_doc_id(model.score(docs))
    assert len(feature_space.vocabulary) > 5000 and feature_space.vectors(
        pa.array([rare_term])
    )[0][0] < len(feature_space.vocabulary)
    assert results[501].evidence == results[502].evidence == []
    assert results[1].evidence[0].example_id == 1


def test_handles_empty_labels_and_documents(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS[:5])
    labels = local_table(spark, [], LABELS_SCHEMA)
    assert {
        (row.score, len(row.evidence))
        for row in fit_toxicity(docs, labels).score(docs).collect()
    } == {(0.5, 0)}
    empty_df = make_documents_df(spark, [])
    assert fit_toxicity(empty_df, labels).score(empty_df).collect() == []


def test_held_out_accuracy_on_shared_tables(spark):
    results = collect_by_doc_id(queries.toxicity_scores(spark, get_data_dir("sf0.1")))
    labels = read_shared_rows("labels", "doc_id", "toxic", scale="sf0.1")
    predicted, toxic = np.array(
        [(results[i].predicted, label) for i, label in labels if results[i].held_out]
    ).T
    assert len(results) == 10_000 and all(
        0 <= row.score <= 1 for row in results.values()
    )
    assert predicted[toxic == 1].mean() > 0.85 and predicted[toxic == 0].mean() < 0.01
