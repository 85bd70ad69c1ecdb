"""Synthetic annotated sentences for training the default span model. All values are random, not real PII.

Each PII kind has hard negatives, such as order numbers, checksums and ordinary dates. Some values are identifiable
by format alone, while others differ from the negatives only in the preceding context.
"""

import re
import string
from collections.abc import Callable
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from caseflow.llm.pii.features import CONTEXT_CUES
from caseflow.runtime import local_table

#: Alphabets for format placeholders: for example, ``<d4>`` expands to four random digits.
_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "x": "0123456789abcdef",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "k": string.ascii_uppercase + "234567",
    "a": string.ascii_letters + string.digits,
    "p": string.ascii_letters + string.digits + "!#$%&*?",
}
_CUE_SEPARATORS = (
    " ",
    " ",
    ": ",
    ": ",
    "=",
    " = ",
    ' = "',
    ': "',
    " is ",
    " number ",
    " no. ",
)
_ASSIGNMENT_SEPARATORS = (": ", "=", " = ", ' = "', ': "', "='")
_GENERIC_FIELD_NAMES = "name|title|status|author|color|note|source|updated|published|total|id|path|time|width|method"


class SlotTemplate(NamedTuple):
    """A value's formats, its PII kind (None for negatives), and the cues that may precede it (empty for no cue)."""

    kind: str | None
    forms: tuple[str, ...]
    cues: tuple[str, ...]
    links: tuple[str, ...] = _CUE_SEPARATORS
    finish: Callable[[str], str] = str


def _with_luhn_digit(number: str) -> str:
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    total = sum(
        sum(divmod(digit * (2 - index % 2), 10)) for index, digit in enumerate(digits)
    )
    return f"{number}{-total % 10}"


def _with_wrong_luhn_digit(number: str) -> str:
    return f"{number}{(int(_with_luhn_digit(number)[-1]) + 3) % 10}"


def _with_iban_check_digits(account: str) -> str:
    number = int(
        "".join(
            str(int(character, 36))
            for character in (account[4:] + account[:4]).replace(" ", "")
        )
    )
    return f"{account[:2]}{98 - number % 97:02}{account[4:]}"


_PHONE = CONTEXT_CUES["phone"]
_PAYMENT = CONTEXT_CUES["payment"]
_CREDENTIAL = CONTEXT_CUES["credential"]
_NON_PII_CUES = ("", CONTEXT_CUES["harmless"], _GENERIC_FIELD_NAMES)
_CARD_FORMATS = (
    "4<d14>",
    "4<d3> <d4> <d4> <d3>",
    "52<d2>-<d4>-<d4>-<d3>",
    "37<d2> <d6> <d4>",
    "34<d12>",
    "4<d11>",
    "6<d14>",
)
_IBAN_FORMATS = (
    "DE00 <d4> <d4> <d4> <d4> <d2>",
    "GB00<u4><d14>",
    "FR00<d23>",
    "ES00 <d4> <d4> <d4> <d4> <d4>",
)
_DATE_FORMATS = ("19<d2>-0<n1>-1<d1>", "1<d1>.0<n1>.19<d2>", "<n1>/2<d1>/20<d2>")
_BARE_NUMBER_FORMATS = ("<n1><d9>", "0<d9>", "0<d10>")
_DIGEST_FORMATS = ("<x32>", "<x40>", "<x64>", "<x18>")
_PLAIN_VALUE_FORMATS = (
    "<l7>",
    "<u1><l9>",
    "<l4>_<l6>",
    "<d6>",
    "<l6><d2>",
    "<u6>",
    "//<l7>.org/<l5>",
)

SLOT_TEMPLATES = (
    SlotTemplate(
        "spelled_email",
        ("<l6> [at] <l7> [dot] com", "<l4>.<l5>(at)<l6>.org", "<l7> AT <l5> DOT net"),
        ("",),
    ),
    SlotTemplate(
        "ipv6",
        (
            "2001:db8:<x4>:<x4>:<x3>:<x4>:<x2>:<x4>",
            "2001:db8::<x4>:<x3>",
            "fe80::<x4>:<x4>",
        ),
        ("", _GENERIC_FIELD_NAMES),
    ),
    SlotTemplate(
        None, ("1<d1>:<d2>:<d2>", "<d1>:<d2>:<d2>", "<d1>:<d1>:<d1>"), _NON_PII_CUES
    ),
    SlotTemplate("card_number", _CARD_FORMATS, ("", _PAYMENT), finish=_with_luhn_digit),
    SlotTemplate(None, _CARD_FORMATS, _NON_PII_CUES, finish=_with_wrong_luhn_digit),
    SlotTemplate(
        None,
        (
            "978<d10>",
            "1<d12>",
            "9<d15>",
            "<d4> <d4> <d4>",
            "19<d2> 19<d2> 20<d2> 20<d2>",
        ),
        _NON_PII_CUES,
    ),
    SlotTemplate(
        "phone_number",
        ("(<n3>) <d3>-<d4>", "<n3>-<d3>-<d4>", "<n3>.<d3>.<d4>", "+1 (<n3>) <d3>-<d4>"),
        ("", _PHONE),
    ),
    SlotTemplate(
        "phone_number",
        ("+44 <d2> <d4> <d4>", "0<d1> <d2> <d2> <d2> <d2>", "+49 <d3> <d7>"),
        ("", _PHONE),
    ),
    SlotTemplate(
        "phone_number",
        (*_BARE_NUMBER_FORMATS, "0<d2> <d7>", "0<d3>/<d6>", "(0<d2>) <d4> <d4>"),
        (_PHONE,),
    ),
    SlotTemplate(
        None,
        (
            *_BARE_NUMBER_FORMATS,
            "<d9>",
            "0<d4>",
            "0<d6>",
            "+<d4>",
            "<d3>-<d7>",
            "<d2>-<d3>-<d3>-<d4>-<d1>",
        ),
        _NON_PII_CUES,
    ),
    SlotTemplate(
        None,
        (
            "<d1>.0<d9>",
            "$<n1><d8>",
            "0<d1>-<d2>",
            "<n1><d8>.<d2>",
            "0<n1>.0<n1>.20<d2>",
        ),
        _NON_PII_CUES,
    ),
    SlotTemplate(
        "national_id", ("<n1><d2>-<d2>-<d4>",), ("", CONTEXT_CUES["identity"])
    ),
    SlotTemplate(
        "national_id", ("<n1><d8>", "<n1><d2> <d2> <d4>"), (CONTEXT_CUES["identity"],)
    ),
    SlotTemplate(
        None, ("<d3>-<d2>-<d4>", "<n3>-<d3>-<d4>"), (CONTEXT_CUES["harmless"],)
    ),
    SlotTemplate("iban", _IBAN_FORMATS, ("", _PAYMENT), finish=_with_iban_check_digits),
    SlotTemplate(
        None,
        ("<u2><d12>", "<u2><d2><u4><d14>", "<u2><d2> <d4> <d4> <d4>"),
        _NON_PII_CUES,
    ),
    SlotTemplate(
        "birth_date",
        _DATE_FORMATS,
        (CONTEXT_CUES["birth"],),
        (" ", ": ", " on ", " am ", " le ", " el "),
    ),
    SlotTemplate(None, _DATE_FORMATS, _NON_PII_CUES, (" ", ": ", " on ")),
    SlotTemplate(
        "street_address",
        (
            "<n1><d2> <u1><l5> Street",
            "<n2> <u1><l4> <u1><l6> Ave",
            "<n4> <u1><l7> Road",
        ),
        _NON_PII_CUES,
    ),
    SlotTemplate(
        "secret",
        ("AKIA<k16>", "AKIA<u16>", "ghp_<a36>", "sk-<a32>", "xoxb-<d11>-<a24>"),
        ("", _CREDENTIAL),
    ),
    SlotTemplate(
        "secret", (*_DIGEST_FORMATS, "<a23><d1>", "<a39><d1>"), (_CREDENTIAL,)
    ),
    SlotTemplate(
        "secret",
        (*_DIGEST_FORMATS, "<p8>", "<p14>", "<l6><d2>", "<u1><l7><d4>", "<x12>"),
        (_CREDENTIAL,),
        _ASSIGNMENT_SEPARATORS,
    ),
    SlotTemplate(None, (*_DIGEST_FORMATS, "<x8>-<x4>-<x4>-<x4>-<x12>"), _NON_PII_CUES),
    SlotTemplate(
        None,
        ("<l8>-<l7>-20<d2>", "<l4>/<l8>/<l5>_v<d1>", "<u3>_<l9>_<d4>", "<l14><d2>"),
        _NON_PII_CUES,
    ),
    SlotTemplate(None, _PLAIN_VALUE_FORMATS, _NON_PII_CUES[1:], _ASSIGNMENT_SEPARATORS),
    SlotTemplate(None, ("<l8>", "<u1><l8>", "<l11>"), (_CREDENTIAL,), (": ",)),
)


def generate_annotated_examples(
    spark: SparkSession, count: int, seed: int
) -> DataFrame:
    """Generate ``count`` sentences as ``text``, each annotated with its PII ``spans`` (empty for negatives)."""
    rng = Random(seed)
    rows = [_generate_sentence(rng, rng.choice(SLOT_TEMPLATES)) for _ in range(count)]
    return local_table(
        spark, rows, "text string, spans array<struct<kind string, start int, end int>>"
    )


def _generate_sentence(rng: Random, template: SlotTemplate) -> tuple[str, list[tuple]]:
    def fill_placeholders(value_format: str) -> str:
        return re.sub(
            r"<(\w)(\d+)>",
            lambda m: "".join(rng.choices(_ALPHABETS[m[1]], k=int(m[2]))),
            value_format,
        )

    def generate_filler_words() -> list[str]:
        return [
            fill_placeholders(f"<l{rng.randint(2, 9)}>")
            for _ in range(rng.randint(0, 5))
        ]

    value = template.finish(fill_placeholders(rng.choice(template.forms)))
    cue_pattern = rng.choice(template.cues)
    cue = rng.choice(cue_pattern.replace("?", "").split("|"))
    prefix = cue and rng.choice((cue, cue.capitalize(), cue.upper())) + rng.choice(
        template.links
    )
    before = " ".join([*generate_filler_words(), prefix])
    suffix = (
        prefix[-1:] if prefix.endswith(("'", '"')) else rng.choice(("", "", ".", ","))
    )
    spans = (
        [(template.kind, len(before), len(before) + len(value))]
        if template.kind
        else []
    )
    return " ".join([before + value + suffix, *generate_filler_words()]), spans
