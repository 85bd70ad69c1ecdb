"""Test the compiled quality rules against a pure Python reference implementation."""

import re
from collections import Counter
from random import Random

from caseflow.llm import queries
from caseflow.llm.quality_rules import QualityRule, apply_rules
from caseflow.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    get_physical_plan,
    random_words,
    read_shared_rows,
)
from tests.support import assert_rows_equal, get_data_dir

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def _reference_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_case_rows(spark):
    rng = Random(0)
    random_rows = [
        (i, "".join(rng.choices(["a", "A", "é", "#", " ", " ", "\n", "\r"], k=i)))
        for i in range(200)
    ]
    rows = [
        *random_rows,
        *EDGE_CASE_ROWS,
        (300, "a a a"),
        (301, "a a a a"),
        (302, "spam " * 50_000),
        (303, "line\n" * 20_000),
    ]
    assert_rows_equal(
        apply_rules(make_documents_df(spark, rows)).select("doc_id", *COUNT_COLUMNS),
        [(i, *_reference_counts(t)) for i, t in rows],
    )
    assert apply_rules(make_documents_df(spark, [])).collect() == []


def test_each_rule_flags_only_its_own_violation(spark):
    words = [
        f"{word} the" if pos % 4 == 0 else word
        for pos, word in enumerate(random_words(1, 200))
    ]
    lines = [" ".join(words[pos : pos + 10]) for pos in range(0, 200, 10)]
    text_by_failed_rule = {
        "": "\n".join(lines),
        "length": lines[0],
        "mean_word_length": " ".join(
            word.replace(word[:4], word[:4] * 5, 1) for word in words
        ),
        "symbol_ratio": " #".join(words),
        "letter_ratio": " 123456".join(words),
        "capital_ratio": " ".join(words).upper(),
        "stop_word_ratio": " ".join(random_words(1, 200)),
        "repeat_word_ratio": " ".join(words * 2),
        "duplicate_line_ratio": "\nmenu\nhome\n".join(lines),
        "bullet_line_ratio": "- " + "\n- ".join(lines),
        "ellipsis_line_ratio": "...\n".join(lines),
    }
    results = collect_by_doc_id(
        apply_rules(make_documents_df(spark, enumerate(text_by_failed_rule.values())))
    )
    assert [
        ",".join(results[doc_id].failed_rules)
        for doc_id in range(len(text_by_failed_rule))
    ] == list(text_by_failed_rule)
    assert [doc_id for doc_id, row in results.items() if row.kept] == [0]


def test_thresholds_are_inclusive_and_zero_denominator_gives_zero(spark):
    docs = make_documents_df(spark, [(1, "# a"), (2, "# #"), (3, None)])
    result_df = apply_rules(
        docs, [QualityRule("ratio", "n_symbols", per="n_words", at_most=0.5)]
    )
    assert_rows_equal(
        result_df.select("doc_id", "ratio", "kept"),
        [(1, 0.5, True), (2, 1.0, False), (3, 0.0, True)],
    )


def test_plan_is_projection_over_two_columns(spark):
    plan = get_physical_plan(
        apply_rules(read_table(spark, get_data_dir("sf0.001"), "documents"))
    )
    assert (
        not re.search("Exchange|Python|Generate", plan)
        and plan.count("regexp_extract_all") == 1
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_rule_results_agree_with_labels_on_shared_tables(spark):
    results = collect_by_doc_id(
        queries.quality_rule_report(spark, get_data_dir("sf0.01"))
    )
    labeled_results = [
        (results[i].kept, label)
        for i, label in read_shared_rows("labels", "doc_id", "quality")
        if results[i].n_words >= 50
    ]
    assert sum(kept == label for kept, label in labeled_results) > 0.98 * len(
        labeled_results
    )
