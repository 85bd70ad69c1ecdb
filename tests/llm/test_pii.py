"""Tests for PII detection: rule-based spans against reference regexes, and the model on held-out and hand-written sentences.

All addresses, numbers and credentials in this module are synthetic test data.
"""

import re
from hashlib import sha256
from random import Random
from statistics import fmean

from pyspark.sql.functions import col

from caseflow.llm import queries
from caseflow.llm.pii.boosting import fit_span_model
from caseflow.llm.pii.examples import generate_annotated_examples
from caseflow.llm.pii.model import SpanModel
from caseflow.llm.pii.redaction import find_pii, detect_pii_spans, redact
from caseflow.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    make_documents_df,
    get_physical_plan,
    read_shared_rows,
)
from tests.support import get_data_dir, sort_rows, to_sorted_tuples


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_valid_card_number(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(_extract_digits(value)[::-1])
    )
    return 16 <= len(_extract_digits(value)) <= 19 and luhn_sum % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}


def _find_validated_spans(text: str) -> list[tuple]:
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_rule_based_spans_match_reference_regexes(spark):
    parts = [*"@@..-+ (_😀\n", "a", "a@b.c", "1.2", "255", "256", "000000000000007"]
    parts += ["4111 1111 1111 1111", "+1 555", "99"]
    rng = Random(0)
    texts = dict(
        enumerate(
            "".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(2500)
        )
    )
    texts[-1] = "a@b.c_d@e.f 1.2.3.4.5.6.7.8 99999999999.1.1.1 0001.2.3.0255"
    rows_by_id = collect_by_doc_id(find_pii(make_documents_df(spark, texts.items())))
    for doc_id, text in texts.items():
        assert sorted(
            (s.kind, s.start, s.end) for s in rows_by_id[doc_id].spans if s.certain
        ) == sorted(_find_validated_spans(text))
    assert {
        kind for text in texts.values() for kind, *_ in _find_validated_spans(text)
    } == set(PII_PATTERNS)


def test_redacts_by_format_and_context_on_edge_case_rows(spark):
    expected_redactions = {
        "😀 write to jo.doe@example.org or call +44 20 7946 0958.": "😀 write to <EMAIL> or call <PHONE>.",
        "reach me at jo [at] example [dot] org today": "reach me at <SPELLED_EMAIL> today",
        "my phone is 2025550143, or (202) 555-0199": "my phone is <PHONE_NUMBER>, or <PHONE_NUMBER>",
        "SSN 219-09-9999, born 1984-02-11": "SSN <NATIONAL_ID>, born <BIRTH_DATE>",
        "pay to GB82WEST12345698765432 or with 3782 822463 10005": "pay to <IBAN> or with <CARD_NUMBER>",
        "+1 (202) 555-0143 4111111111111111": "<PHONE_NUMBER> <CARD_NUMBER>",
        'set token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9" first': 'set token = "<SECRET>" first',
        "from 2001:db8::8a2e:370 and 192.0.2.7 to 221 Baker Street": "from <IPV6> and <IP> to <STREET_ADDRESS>",
        "a@b.co " * 20_000: "<EMAIL> " * 20_000,
    }
    non_pii_texts = [
        "order 2025550143 was published 1984-02-11 at 10:30:15",
        "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9 fixes version 2.0, status: pending",
        "ISBN 9780306406157 costs $20 and 4111111111111112 is no card",
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
    ]
    rows = [*enumerate([*expected_redactions, *non_pii_texts]), *EDGE_CASE_ROWS]
    docs_df = make_documents_df(spark, rows)
    redacted_df = redact(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert to_sorted_tuples(redacted_df.select("doc_id", "text")) == sort_rows(
        [(i, expected_redactions.get(text, text)) for i, text in rows]
    )


def test_empty_input_and_edge_case_rows_have_no_spans(spark):
    assert find_pii(make_documents_df(spark, [])).collect() == []
    assert [
        row.spans
        for row in find_pii(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    ] == [[]] * len(EDGE_CASE_ROWS)


def _span_accuracy(spark, model: SpanModel) -> float:
    examples_df = generate_annotated_examples(spark, 2000, seed=99)
    rows = examples_df.select(
        "spans", detect_pii_spans(col("text"), model).alias("found")
    ).collect()
    return fmean(
        {(s.start, s.end) for s in row.spans} == {(s.start, s.end) for s in row.found}
        for row in rows
    )


def test_default_model_accuracy_on_held_out_sentences(spark):
    assert _span_accuracy(spark, SpanModel.load()) > 0.98


def test_model_can_be_trained_saved_and_loaded(spark, tmp_path):
    model = fit_span_model(
        generate_annotated_examples(spark, 3000, seed=1), n_trees=8, depth=5
    )
    model.save(tmp_path / "model.json")
    assert SpanModel.load(tmp_path / "model.json") == model
    assert _span_accuracy(spark, model) > 0.9


def test_redaction_plan_has_no_python_udfs_or_shuffles(spark):
    plan = get_physical_plan(
        redact(read_table(spark, get_data_dir("sf0.001"), "documents"))
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)


def test_personal_data_report_on_shared_tables(spark):
    rows_by_id = collect_by_doc_id(
        queries.personal_data_report(spark, get_data_dir("sf0.01"))
    )
    for doc_id, text in read_shared_rows("documents", "doc_id", "text"):
        spans, row = _find_validated_spans(text), rows_by_id[doc_id]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        )
        assert row.base_sha256 == sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
        assert row.spans.count("secret") == len(
            re.findall('AKIA[A-Z0-9]{16}|password=|token = "', text)
        )
