"""Regex patterns for candidate PII spans, and the expression that extracts their matches with context.

Quantifiers are possessive and patterns only match from the start of a character run. This does not change the
matches, but keeps matching time linear and avoids regex stack overflows on very long runs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    contains,
    exists,
    flatten,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from caseflow.llm.expressions import let, prefix_scan

_CONTEXT_BEFORE, _CONTEXT_AFTER = 32, 12
_CANDIDATES_SCHEMA = "array<struct<kind string, start int, end int, value string, before string, after string>>"


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost, non-overlapping matches of a pattern that pass ``accepts``."""

    kind: str
    pattern: str
    #: Cheap prefilter: any text that matches the pattern contains at least one of these substrings.
    triggers: Sequence[str] = "0123456789"
    accepts: Callable[[Column], Column] | None = None


def extract_digits(value: Column) -> Column:
    """Strip all non-digit characters from a string."""
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Return whether the digits of a string pass the Luhn checksum used by payment cards."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    return (
        aggregate(
            transform(split(reverse(extract_digits(value)), ""), weight_digit),
            lit(0),
            _add,
        )
        % 10
        == 0
    )


def _add(left: Column, right: Column) -> Column:
    return left + right


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    return length(extract_digits(value)).between(16, 19) & passes_luhn(value)


def _is_phone_number(value: Column) -> Column:
    return length(extract_digits(value)).between(8, 15)


#: Formats that are treated as PII regardless of context.
HIGH_CONFIDENCE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", accepts=_is_ip_address
    ),
    CandidateGenerator("card", r"[0-9](?:[\x20-]?[0-9])++", accepts=_is_card_number),
    CandidateGenerator(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", accepts=_is_phone_number
    ),
)

_AT_PATTERN = r"(?: ?[\[({](?i:at)[\])}] ?| AT )"
_DOT_PATTERN = r"(?: ?[\[({](?i:dot)[\])}] ?| DOT |\.)"
_STREET_SUFFIX_PATTERN = (
    r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Way)"
)
_NUMBER_START_PATTERN = r"(?=[0-9+(])(?<![0-9A-Za-z+])"

#: Ambiguous formats that are prone to false positives. Matches may overlap and are classified by the span model.
LOW_CONFIDENCE_GENERATORS = (
    CandidateGenerator(
        "spelled_email",
        rf"(?<![\w.+-])[\w.+-]++{_AT_PATTERN}[A-Za-z0-9-]++(?:{_DOT_PATTERN}[A-Za-z0-9-]++)++",
        triggers=("[", "(", "{", " AT "),
    ),
    CandidateGenerator(
        "ipv6", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![\w:])", ":"
    ),
    CandidateGenerator(
        "card_number",
        _NUMBER_START_PATTERN
        + r"(?:[0-9]{13,19}+|[0-9]{4}(?:[ .-][0-9]{4,6}+){2,3})(?!\w)",
    ),
    CandidateGenerator(
        "phone_number",
        _NUMBER_START_PATTERN
        + r"(?:\+?1[ .-]?)?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?!\w)",
    ),
    CandidateGenerator(
        "phone_number",
        _NUMBER_START_PATTERN
        + r"(?:\+|\(?0)[0-9]{1,5}\)?(?:[ ./-]?[0-9]{2,8}+){1,4}(?!\w)",
    ),
    CandidateGenerator(
        "national_id",
        _NUMBER_START_PATTERN + r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?!\w)",
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "birth_date",
        _NUMBER_START_PATTERN
        + r"(?:[0-9]{4}(?:[./-][0-9]{2}){2}|(?:[0-9]{1,2}[./-]){2}[0-9]{4})(?!\w)",
    ),
    CandidateGenerator(
        "street_address",
        _NUMBER_START_PATTERN
        + rf"[0-9]{{1,5}} (?:[A-Z][a-z]++ ){{1,3}}{_STREET_SUFFIX_PATTERN}(?!\w)",
    ),
    CandidateGenerator("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+"),
    CandidateGenerator(
        "secret", r"A(?<!\w.)[KS]IA[A-Z0-9]{16}(?!\w)", triggers=("AKIA", "ASIA")
    ),
    CandidateGenerator(
        "secret", r"""(?<=[:=]|[:=][ "']|[:=] ["'])[^\s"',;:=]{5,}[^\s"',;:=.]""", ":="
    ),
)

#: All PII kinds, in reporting order.
PII_KINDS = tuple(
    dict.fromkeys(
        generator.kind
        for generator in (*HIGH_CONFIDENCE_GENERATORS, *LOW_CONFIDENCE_GENERATORS)
    )
)


def generate_candidates(
    text: Column, generators: Sequence[CandidateGenerator]
) -> Column:
    """Return all candidate spans with ``kind``, ``start``/``end`` (code points), ``value``, ``before`` and ``after``."""
    triggers = list(dict.fromkeys(generator.triggers for generator in generators))
    has_trigger = [
        exists(lit(list(substrings)), lambda substring: contains(text, substring))
        for substrings in triggers
    ]

    def collect_matches(has_trigger: Column) -> Column:
        span_arrays = [
            when(
                has_trigger[triggers.index(generator.triggers)],
                _find_matches(text, generator),
            )
            for generator in generators
        ]
        return flatten(F.filter(array(*span_arrays), lambda spans: spans.isNotNull()))

    return let(array(*has_trigger), collect_matches)


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return one generator's spans, or null if its pattern does not match.

    Each start offset is the total length of the preceding matches and the gaps around them.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(value: Column, i: Column, ends: Column) -> Column:
            context = gaps[i].substr(-_CONTEXT_BEFORE, _CONTEXT_BEFORE), gaps[
                i + 1
            ].substr(1, _CONTEXT_AFTER)
            return struct(
                lit(generator.kind),
                ends[i + 1] - length(value),
                ends[i + 1],
                value,
                *context,
            )

        ends = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)), _add
        )
        return let(
            ends,
            lambda ends: transform(values, lambda value, i: build_span(value, i, ends)),
        ).cast(_CANDIDATES_SCHEMA)

    def build_spans_if_matched(values: Column) -> Column:
        return when(
            size(values) > 0,
            let(split(text, generator.pattern), lambda gaps: build_spans(values, gaps)),
        )

    candidates = let(
        regexp_extract_all(text, lit(generator.pattern), 0), build_spans_if_matched
    )
    return (
        F.filter(candidates, lambda span: generator.accepts(span["value"]))
        if generator.accepts
        else candidates
    )
