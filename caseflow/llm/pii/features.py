"""Feature extraction for candidate spans, based on their format and the surrounding words and punctuation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    length,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    split,
    when,
)

from caseflow.llm.pii.candidates import LOW_CONFIDENCE_GENERATORS, passes_luhn

#: Keywords that indicate the type of the value after them, in English, German, French and Spanish.
CONTEXT_CUES = {
    "phone": "phone|tel|telephone|mobile|cell|call|fax|contact|telefon|handy|téléphone|tél|teléfono|móvil",
    "identity": "ssn|social security|tax id|taxpayer|passport|national id|steuernummer|sécurité sociale|dni",
    "payment": "card|visa|mastercard|amex|credit|debit|iban|account|karte|konto|carte|compte|tarjeta|cuenta",
    "credential": "password|passwd|pwd|passphrase|secret|token|key|apikey|bearer|passwort|mot de passe|contraseña",
    "birth": "born|birth|birthday|dob|geboren|geburtsdatum|née?|naissance|nacido|nacida|nacimiento",
    "harmless": "order|invoice|isbn|sku|serial|ticket|tracking|version|build|commit|sha1|sha256|md5|checksum|hash|uuid",
}

#: Character classes to count and shape patterns to match in the span's value.
_CHARACTER_CLASSES = {
    "digits": "0-9",
    "capitals": "A-Z",
    "small_letters": "a-z",
    "separators": " ./:()-",
}
_SHAPE_PATTERNS = {
    "hexadecimal": "^[0-9A-Fa-f]++$",
    "dialled": r"^[+(0]",
    "card_issuer": "^(?:3[04-8]|4|5[1-5]|6)",
    "three_three_four": r"[0-9]{3}(?:\) ?|[ .-])[0-9]{3}[ .-][0-9]{4}$",
    "three_two_four": "^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    "key_prefix": "^(?:A[KS]IA|gh[pousr]_|xox[abp]-|sk[-_]|AIza)",
    "network_prefix": "^[23Ff][0-9A-Fa-f]{3}:",
    "long_word": "[a-z]{7}",
}


def features(span: Column) -> dict[str, Column]:
    """Return a span's feature columns, keyed by name and cast to double."""
    value = span["value"]
    before = span["before"]
    after = span["after"]

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(value, f"[^{char_class}]+", ""))

    def has_preceding_cue(cue_pattern: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{cue_pattern})(?!\p{{L}})[^0-9\n]{{0,16}}\z"
        )

    feature_columns = {
        **{
            f"is_{generator.kind}": span["kind"] == generator.kind
            for generator in LOW_CONFIDENCE_GENERATORS
        },
        "length": span["end"] - span["start"],
        **{
            name: count_chars(char_class)
            for name, char_class in _CHARACTER_CLASSES.items()
        },
        "letter_digit_switches": regexp_count(value, lit("[A-Za-z][0-9]|[a-z][A-Z]")),
        **{name: value.rlike(pattern) for name, pattern in _SHAPE_PATTERNS.items()},
        "check_digits": when(span["kind"] == "iban", _passes_mod_97(value))
        .when(span["kind"] == "card_number", passes_luhn(value))
        .otherwise(False),
        **{
            f"{name}_cue": has_preceding_cue(cue_pattern)
            for name, cue_pattern in CONTEXT_CUES.items()
        },
        "assigned": before.rlike(r"""[:=] ?["']?\z"""),
        "glued_before": before.rlike(r"(?:\w[./#-]|[$€£])\z"),
        "glued_after": after.rlike(r"^(?:[./-]\w| ?[$€£%])"),
    }
    return {name: feature.cast("double") for name, feature in feature_columns.items()}


def _passes_mod_97(value: Column) -> Column:
    """Return whether a value passes the IBAN mod-97 checksum, in which the letters A-Z map to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1
