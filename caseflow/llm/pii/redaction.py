"""Detect and redact PII spans in a single projection, with no shuffle or Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    lit,
    sort_array,
    struct,
    transform,
    upper,
)

from caseflow.llm.corpus import select_id_and_text, with_text
from caseflow.llm.expressions import let, replace_spans, prefix_scan
from caseflow.llm.pii.candidates import (
    HIGH_CONFIDENCE_GENERATORS,
    LOW_CONFIDENCE_GENERATORS,
    generate_candidates,
)
from caseflow.llm.pii.model import SpanModel


def find_pii(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` found by ``detect_pii_spans``.

    The full text of every row is scanned, including duplicate rows and rows with a null id; other columns are
    ignored. Null text is treated as empty and has no spans. Empty input returns no rows.
    """
    return select_id_and_text(docs).select(
        "doc_id", detect_pii_spans(col("text"), model).alias("spans")
    )


def redact(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``<EMAIL>``, preserving all rows and columns.

    Overlapping spans are merged into one placeholder. Null text and text without spans are left unchanged.
    """

    def build_placeholder(span: Column) -> Column:
        return concat(lit("<"), upper(span["kind"]), lit(">"))

    text = col("text")
    return with_text(
        docs,
        let(
            detect_pii_spans(text, model),
            lambda spans: replace_spans(text, spans, build_placeholder),
        ),
    )


def detect_pii_spans(text: Column, model: SpanModel | None = None) -> Column:
    """Return the spans to redact, sorted by ``start``, with ``end``, ``kind``, ``probability`` and a ``certain`` flag.

    High-confidence (``certain``) matches are always kept. Any other candidate is kept if it scores at or above the
    threshold for its kind and is not nested in another kept span. Ties between spans with the same offsets go to
    the high-confidence one, then to the higher probability.
    """
    model, text = model or SpanModel.load(), coalesce(text, lit(""))
    certain_spans = transform(
        generate_candidates(text, HIGH_CONFIDENCE_GENERATORS),
        lambda span: _with_probability(span, lit(1.0), True),
    )
    scored_spans = transform(
        generate_candidates(text, LOW_CONFIDENCE_GENERATORS),
        lambda span: _with_probability(span, model.probability(span), False),
    )
    accepted_spans = F.filter(
        scored_spans, lambda span: span["probability"] >= model.threshold(span["kind"])
    )
    sorted_entries = sort_array(
        transform(concat(certain_spans, accepted_spans), _with_sort_key)
    )
    return let(sorted_entries["span"], _drop_nested_spans)


def _with_probability(span: Column, probability: Column, is_certain: bool) -> Column:
    span_fields = (span[name].alias(name) for name in ("start", "end", "kind"))
    return struct(
        *span_fields, probability.alias("probability"), lit(is_certain).alias("certain")
    )


def _with_sort_key(span: Column) -> Column:
    return struct(
        span["start"],
        -span["end"],
        ~span["certain"],
        -span["probability"],
        span.alias("span"),
    )


def _drop_nested_spans(spans: Column) -> Column:
    def filter_spans(running_max_end: Column) -> Column:
        return F.filter(
            spans, lambda span, i: span["certain"] | (span["end"] > running_max_end[i])
        )

    return let(prefix_scan(spans["end"], greatest), filter_spans)
