"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest

from caseflow.llm import near_duplicates
from caseflow.llm.bayes_lsh import SimilaritySpec, min_matching_hashes
from caseflow.llm.near_duplicates import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    random_words,
)
from tests.support import assert_rows_equal, to_sorted_tuples

SIMILARITY = SimilaritySpec(shingle_words=3, threshold=0.85)


def _brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    def build_shingles(text: list[str] | str | None) -> set:
        words = (
            (" ".join(text) if isinstance(text, list) else text or "")
            .encode()
            .lower()
            .split()
        )
        return {
            tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        }

    shingle_sets = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            None not in (left_id, right_id)
            and left
            and 100 * len(left & right) >= 85 * len(left | right)
        ):
            low, high = sorted([labels[left_id], labels[right_id]])
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def test_prunes_when_posterior_is_below_miss_probability():
    grid = np.linspace(0, 1, 200_001)

    def posterior(n_matches: int) -> float:
        density = grid**n_matches * (1 - grid) ** (64 - n_matches)
        return density[grid >= 0.85].sum() / density.sum()

    min_matches = min_matching_hashes(64, 0.85, 1e-6)
    assert posterior(min_matches - 1) < 1e-6 <= posterior(min_matches)


def test_clusters_match_brute_force_on_edge_cases_and_at_threshold(spark):
    base = random_words(1, 102)
    sliding_window_words = random_words(2, 400)
    rows = [
        *[
            (1, base),
            (2, base[:87]),
            (3, random_words(3, 102)),
            (4, random_words(3, 102)[:86]),
        ],
        *[
            (30 - step, sliding_window_words[step * 7 : step * 7 + 120])
            for step in range(20)
        ],
        *[
            (40, "Two words"),
            (41, "two\nWORDS "),
            (42, "two"),
            (43, "É"),
            (44, "é"),
            (45, ""),
            (46, None),
        ],
        *[
            (47, "one id"),
            (48, "with two texts"),
            (49, "a row without an id"),
            (50, "a a a"),
            (51, "a a a a a"),
        ],
        (52, EDGE_CASE_ROWS[-1][1] + " and a little more"),
        *EDGE_CASE_ROWS,
    ]
    assert_rows_equal(
        find_near_duplicates(make_documents_df(spark, rows), SIMILARITY),
        _brute_force_clusters(rows),
    )


@pytest.mark.parametrize("block_shingles", [BLOCK_SHINGLES, 4000])
def test_many_similar_documents_cluster_correctly_for_any_block_size(
    spark, block_shingles
):
    rng = Random(0)
    base = random_words(1, 150)
    texts = []
    for i in range(110):
        variant = replace_words(
            base, rng.sample(range(150), rng.randint(0, 9)), f"m{i}_"
        )
        texts += [variant, replace_words(variant, rng.sample(range(150), 4), f"n{i}_")]
    rows = list(enumerate(rng.sample(texts + [base] * 60, 280)))
    expected = _brute_force_clusters(rows)
    assert 40 < sum(is_canonical for *_, is_canonical in expected) < 200
    assert_rows_equal(
        find_near_duplicates(
            make_documents_df(spark, rows), SIMILARITY, block_shingles
        ),
        expected,
    )


def test_templated_pages_are_prefiltered_without_losing_duplicates(spark, monkeypatch):
    verify_spy = Mock(wraps=near_duplicates._verify)
    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    pages = [
        random_words(1, 100) + [f"own{page_id}_{i}" for i in range(12)]
        for page_id in range(300)
    ]
    rows = list(
        enumerate([*pages, *(replace_words(page, [50, 80]) for page in pages[100:103])])
    )
    assert_rows_equal(
        find_near_duplicates(make_documents_df(spark, rows), SIMILARITY, 4000),
        _brute_force_clusters(rows),
    )
    # The largest buckets have over 30 blocks. Only buckets of up to 8 blocks, which aren't worth prefiltering, may remain.
    assert verify_spy.call_args.args[0].filter("other_block >= 8").isEmpty()


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    base = random_words(1, 200)
    docs_df = make_documents_df(
        spark,
        [
            (3, base),
            (2, replace_words(base, [100])),
            (4, base),
            (5, random_words(5, 200)),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    ids = [doc_id for (doc_id,) in to_sorted_tuples(deduplicated_df.select("doc_id"))]
    assert ids == [None, None, 2, 5, 900, 901, 902, 903, 904, 904, 905, 906, 907]


def test_ties_on_id_and_text_are_broken_independently_of_row_order(spark):
    rows = [
        (1, "same text", origin, {"depth": 1}) for origin in ("web", "books", "news")
    ]
    for input_rows in (rows, rows[::-1]):
        docs_df = spark.createDataFrame(
            input_rows,
            "doc_id long, text string, `meta.origin` string, rest map<string, int>",
        )
        assert [
            tuple(row) for row in drop_near_duplicates(docs_df.coalesce(1)).collect()
        ] == [rows[1]]
    assert to_sorted_tuples(drop_near_duplicates(docs_df.select("doc_id", "text"))) == [
        (1, "same text")
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
