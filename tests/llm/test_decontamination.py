"""Test the suffix automaton and the contamination scan against brute-force n-gram searches."""

import math
import re
from random import Random
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseflow.llm import decontamination
from caseflow.llm.decontamination import (
    OverlapThresholds,
    decontaminate,
    find_contamination,
)
from caseflow.llm.suffix_automaton import SuffixAutomaton
from caseflow.runtime import local_table
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, random_words
from tests.support import assert_rows_equal, to_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


@given(st.lists(st.text("012", max_size=25), max_size=4), st.text("012", max_size=200))
@settings(deadline=None)
def test_automaton_finds_longest_match_at_each_position(items, text):
    items = [*items, "0", "1", "2"]
    automaton = SuffixAutomaton([list(map(int, item)) for item in items], 3)
    _, match_lengths = automaton.stream(
        np.array(list(text), np.int64), np.array([0]), np.array([len(text)]), horizon=25
    )
    for end, length in enumerate(match_lengths, start=1):
        assert length == max(
            n
            for n in range(min(end, 25) + 1)
            if any(text[end - n : end] in item for item in items)
        )
    assert len(automaton.lengths) <= 2 * sum(map(len, items))


def _tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def _brute_force_contamination(
    text: str | None, items: list[tuple], limits: OverlapThresholds
) -> tuple:
    words = _tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, _tokenize(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(limits.words, math.ceil(limits.coverage * len(item_words)))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_item_ids - {None}),
    )


@pytest.mark.parametrize(
    "limits",
    [OverlapThresholds(), OverlapThresholds(words=8, coverage=0.75, shard_bytes=400)],
)
def test_find_contamination_matches_brute_force(spark, limits):
    rng = Random(0)

    def generate_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "é", "é"]) + rng.choice(" ,_\n")
            for _ in range(n_words)
        )

    items = [(item_id, generate_text(rng.randint(6, 25))) for item_id in range(25)]
    items += [
        items[0],
        (100, items[1][1]),
        (2, "two texts"),
        (None, "same row"),
        (30, None),
        (31, "?!"),
        (32, "id"),
    ]
    items.append((33, " ".join(random_words(907, 30_000)[-12:])))
    rows = [
        *((doc_id, generate_text(doc_id * 3)) for doc_id in range(80)),
        *EDGE_CASE_ROWS,
    ]
    result = find_contamination(
        make_documents_df(spark, rows), local_table(spark, items, ITEMS_SCHEMA), limits
    ).drop("spans")
    assert_rows_equal(
        result,
        [
            (doc_id, *_brute_force_contamination(text, items, limits))
            for doc_id, text in rows
        ],
    )


def test_removes_all_contaminated_spans(spark):
    first = random_words(1, 12)
    second = random_words(2, 10)
    benchmark = local_table(
        spark, [(1, " ".join(first)), (2, " ".join(second))], ITEMS_SCHEMA
    )
    nine_words = " ".join(first[:9])
    rows = [
        (1, ["😀 Before:", *first, "and", *second, "after."]),
        (2, first),
        (3, first[:6] + second + first[6:]),
    ]
    docs = make_documents_df(spark, [*rows, (4, nine_words), *EDGE_CASE_ROWS])
    cleaned = decontaminate(docs, benchmark)
    assert cleaned.columns == docs.columns
    assert_rows_equal(
        cleaned.select("doc_id", "text"),
        [(1, "😀 Before:  and  after."), (4, nine_words), *EDGE_CASE_ROWS],
    )


@pytest.mark.parametrize(
    "limits", [OverlapThresholds(), OverlapThresholds(shard_bytes=100)]
)
def test_removes_nested_matches_and_preserves_clean_words(spark, limits):
    items = [random_words(seed, 12) for seed in range(3)]
    clean = random_words(9, 5000)
    nested = []
    for item in items:
        nested = item[:6] + nested + item[6:]
    benchmark = local_table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    cleaned = decontaminate(
        make_documents_df(spark, [(1, clean[:70] + nested + clean[70:]), (2, "other")]),
        benchmark,
        limits,
    )
    assert [
        text.split() for _, text in to_sorted_tuples(cleaned.select("doc_id", "text"))
    ] == [clean, ["other"]]


def test_sharded_scan_does_not_materialize_clean_documents(spark, monkeypatch):
    materialize_spy = Mock(wraps=decontamination.materialize)
    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    benchmark = local_table(
        spark,
        [(seed, " ".join(random_words(seed, 12))) for seed in range(6)],
        ITEMS_SCHEMA,
    )
    docs = make_documents_df(
        spark, [(seed, random_words(seed, 30)) for seed in range(200)]
    )
    result = find_contamination(docs, benchmark, OverlapThresholds(shard_bytes=200))
    assert_rows_equal(
        result.select("doc_id", "n_hit"),
        [(seed, 12 * (seed < 6)) for seed in range(200)],
    )
    assert 0 < max(call.args[0].count() for call in materialize_spy.call_args_list) <= 6


def test_handles_empty_tables(spark):
    no_items = local_table(spark, [], ITEMS_SCHEMA)
    one_item = local_table(spark, [(1, "a")], ITEMS_SCHEMA)
    assert to_sorted_tuples(
        find_contamination(make_documents_df(spark, [(1, "a b")]), no_items)
    ) == [(1, 2, 0, [], [])]
    assert find_contamination(make_documents_df(spark, []), one_item).collect() == []
