"""Tests for word splitting, shingling, column expressions, ID filters, sampling and connected components."""

import re
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, replace

from caseflow.llm.arrays import argsort_by_keys
from caseflow.llm.components import connected_components
from caseflow.llm.corpus import split_by_ids, with_text
from caseflow.llm.expressions import replace_spans
from caseflow.llm.minhash import Banding, compute_signatures
from caseflow.llm.training import Calibration, sample_labelled_documents
from caseflow.llm.words import NON_BLANK, count_words, split_words
from caseflow.runtime import local_table
from tests.llm.support import make_documents_df, random_words
from tests.support import to_sorted_tuples

TEXTS = st.lists(st.none() | st.text("aAb\x00é😀 \n", max_size=40), max_size=6)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, shingle_size):
    hashes, bounds = split_words(pa.array(texts, pa.string()), NON_BLANK).shingles(
        shingle_size
    )
    expected = []
    for row, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        expected += [
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        ]
        assert bounds[row + 1] == len(expected)
    assert (
        len(set(zip(hashes.tolist(), expected)))
        == len(set(expected))
        == len(set(hashes.tolist()))
    )


@given(TEXTS)
@settings(deadline=None)
def test_count_words_matches_whitespace_split(texts):
    expected = [len((text or "").encode().split()) for text in texts]
    assert count_words(pa.array(texts, pa.string()), NON_BLANK).tolist() == expected


@given(
    st.lists(
        st.tuples(*[st.integers(-2, 2) | st.integers(-(2**63), 2**63 - 1)] * 3),
        max_size=30,
    )
)
@settings(deadline=None)
def test_argsort_by_keys_is_stable_across_int64_range(rows):
    keys = np.array(rows, np.int64).reshape(-1, 3).T
    assert argsort_by_keys(*keys).tolist() == sorted(
        range(len(rows)), key=rows.__getitem__
    )


@given(TEXTS)
@settings(deadline=None)
def test_word_offsets_are_in_code_points(texts):
    words = split_words(pa.array(texts, pa.string()), NON_BLANK)
    for row, text in enumerate(texts):
        word_indices = np.arange(words.counts[row])
        spans = list(zip(*words.characters(row, word_indices, word_indices + 1)))
        assert spans == [match.span() for match in re.finditer(r"[^ \n]+", text or "")]


def test_minhash_match_rate_variance_and_lsh_miss_rate_follow_theory():
    rng = np.random.default_rng(0)
    shingle_hashes = rng.integers(2**64, size=(4000, 100), dtype=np.uint64)
    bounds = np.arange(4001) * 90
    left = shingle_hashes[:, :90].ravel()
    right = shingle_hashes[:, 10:].ravel()
    match_counts = (
        compute_signatures(left, bounds, range(128))
        == compute_signatures(right, bounds, range(128))
    ).sum(axis=1)
    assert abs(match_counts.mean() / 128 - 0.8) < 0.005
    assert abs(match_counts.var() / (128 * 0.8 * 0.2) - 1) < 0.1
    banding = Banding.catching(0.8, 0.02, rows=6)
    is_missed = ~(banding.keys(left, bounds) == banding.keys(right, bounds)).any(axis=1)
    assert 0 < is_missed.mean() < 0.03


def test_replace_spans_merges_overlapping_spans(spark):
    rows = [
        ("😀abcdefg", [(1, 3), (2, 5), (3, 4), (5, 6)]),
        ("abc", [(0, 3)]),
        ("abc", []),
        (None, []),
    ]
    df = local_table(
        spark, rows, "text string, spans array<struct<start int, end int>>"
    )
    replaced_df = df.select(
        replace_spans(
            col("text"), col("spans"), lambda span: span["start"].cast("string")
        )
    )
    assert to_sorted_tuples(replaced_df) == [(None,), ("0",), ("abc",), ("😀15fg",)]


def test_with_text_updates_n_chars_only_when_text_changes(spark):
    df = local_table(
        spark, [("abé", 9), ("cd", 9), (None, 9)], "text string, n_chars long"
    )
    assert to_sorted_tuples(with_text(df, replace("text", lit("a")))) == [
        (None, 9),
        ("bé", 2),
        ("cd", 9),
    ]


def test_split_by_ids_preserves_rows_and_has_no_false_negatives(spark):
    docs_df = make_documents_df(
        spark, [(None, "a"), *((doc_id, "a") for doc_id in range(-50, 500))]
    )
    candidate_df, unmatched_df = split_by_ids(
        docs_df, spark.range(-10, 10).select(col("id").cast("int").alias("doc_id"))
    )
    assert candidate_df.columns == unmatched_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in candidate_df.collect()) == list(range(-10, 10))
    assert unmatched_df.count() == 531


def test_sampling_respects_limits_and_handles_conflicting_or_invalid_labels(spark):
    docs_df = make_documents_df(
        spark,
        [
            (0, None),
            (1, "copy"),
            (2, "copy"),
            *((i, random_words(i, 10)) for i in range(3, 300)),
        ],
    )
    edge_case_labels = [
        (0, 1),
        (0, 0),
        (1, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (1000, 1),
    ]
    labels_df = local_table(spark, edge_case_labels, "doc_id long, label int")
    assert to_sorted_tuples(
        sample_labelled_documents(docs_df, labels_df, 100, 10_000)
    ) == [(0, "", 1), (1, "copy", 1)]
    labels_df = local_table(
        spark, [(i, i % 2) for i in range(3, 300)], "doc_id long, label int"
    )
    assert sample_labelled_documents(docs_df, labels_df, 40, 10**6).count() == 40
    assert (
        2800
        < sum(
            len(row.text.encode())
            for row in sample_labelled_documents(
                docs_df, labels_df, 300, 3000
            ).collect()
        )
        <= 3000
    )


def test_sampling_includes_large_texts_within_byte_limit(spark):
    docs_df = make_documents_df(
        spark, [(0, "word " * 600_000), (1, "short"), (2, "y" * 5_000_000)]
    )
    labels_df = local_table(
        spark, [(doc_id, 1) for doc_id in range(3)], "doc_id long, label int"
    )
    assert to_sorted_tuples(
        sample_labelled_documents(docs_df, labels_df, 100, 4_000_000).select("doc_id")
    ) == [(0,), (1,)]


def test_calibration_recovers_parameters_and_handles_degenerate_scores():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=50_000)
    fitted = Calibration.fit(
        scores, rng.random(50_000) < Calibration(2.0, -1.0).probabilities(scores)
    )
    assert np.allclose([fitted.slope, fitted.intercept], [2, -1], atol=0.05)
    assert Calibration.fit(np.zeros(0), np.zeros(0)) == Calibration(0, 0)
    assert np.allclose(
        Calibration.fit(np.zeros(8), np.zeros(8)).probabilities(np.array([0, 1])), 0.1
    )


def test_connected_components_handles_long_paths_stars_self_loops_and_nulls(spark):
    path = Random(0).sample(range(100, 160), 60)
    star_edges = [(99, leaf) for leaf in range(10, 40)]
    edges = [*zip(path, path[1:]), *star_edges, *star_edges, (5, 5), (None, 6), (-1, 7)]
    components_df = connected_components(
        local_table(spark, edges, "doc_id long, linked_id long")
    )
    expected = [
        (7, -1),
        *((leaf, 10) for leaf in [*range(11, 40), 99]),
        *((node, 100) for node in range(101, 160)),
    ]
    assert to_sorted_tuples(components_df) == expected
