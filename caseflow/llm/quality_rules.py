"""Threshold-based document quality filters, compiled into a single projection of built-in functions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from caseflow.llm.corpus import annotate_documents
from caseflow.llm.expressions import let

_WHITESPACE_CHARS = r"\x20\x09-\x0D"

#: The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au dans de du en est et la le les par pas pour que qui sur un une
    al con del el las lo los no para por se su una y
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Keep a document if ``count``, optionally divided by the count named in ``per``, is within inclusive bounds."""

    name: str
    count: str
    per: str | None = None
    at_least: float = 0.0
    at_most: float = float("inf")

    def measure(self, counts: Column) -> Column:
        """Return the metric that is checked against the bounds, or 0 if the denominator is zero."""
        divisor = counts[self.per] if self.per else lit(1)
        return when(divisor > 0, counts[self.count] / divisor).otherwise(0.0)


DEFAULT_RULES = (
    QualityRule("length", "n_words", at_least=50),
    QualityRule(
        "mean_word_length", "word_chars", per="n_words", at_least=3, at_most=12
    ),
    QualityRule("symbol_ratio", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("letter_ratio", "n_letters", per="word_chars", at_least=0.6),
    QualityRule("capital_ratio", "n_capitals", per="n_letters", at_most=0.5),
    QualityRule("stop_word_ratio", "n_stop_words", per="n_words", at_least=0.04),
    QualityRule("repeat_word_ratio", "n_repeat_words", per="n_words", at_most=0.5),
    QualityRule("duplicate_line_ratio", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_line_ratio", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_line_ratio", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, all counts, each rule's metric, ``failed_rules`` and ``kept``, without a shuffle.

    The full text of every row is evaluated, including duplicate rows and rows with a null id; other columns are
    ignored. Null text is treated as empty, so all its counts and ratios are 0. Bounds are inclusive. Empty input
    returns no rows.
    """
    return annotate_documents(docs, build_rule_report(col("text"), rules, stop_words))


def build_rule_report(
    text: Column,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Compile the rules into a single struct whose fields are the result columns of ``apply_rules``."""
    text = coalesce(text, lit(""))

    def build_text_parts(words: Column) -> Column:
        lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
        )
        # Most characters are lowercase letters, so stripping them first makes the other classes cheap to count.
        non_lowercase = regexp_replace(array_join(words, ""), r"\p{Ll}+", "")
        return struct(
            words.alias("words"), lines.alias("lines"), non_lowercase.alias("rest")
        )

    def build_report(parts: Column) -> Column:
        count_columns = _build_count_columns(
            parts["words"], parts["lines"], parts["rest"], stop_words
        )
        counts = struct(
            *(column.cast("long").alias(name) for name, column in count_columns.items())
        )
        return let(
            counts, lambda counts: _evaluate_rules(counts, list(count_columns), rules)
        )

    return let(
        let(
            regexp_extract_all(text, lit(f"[^{_WHITESPACE_CHARS}]+"), 0),
            build_text_parts,
        ),
        build_report,
    )


def _build_count_columns(
    words: Column, lines: Column, non_lowercase: Column, stop_words: Sequence[str]
) -> dict[str, Column]:
    """Return the counts that rules can reference. Words are split on ASCII whitespace; blank lines are excluded."""

    def count_chars_excluding(char_class: str) -> Column:
        return length(regexp_replace(non_lowercase, f"[{char_class}]+", ""))

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    word_chars = length(array_join(words, ""))
    return {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": count_chars_excluding("^#*$%&|<>"),
        "n_letters": word_chars - count_chars_excluding(r"\p{L}\p{M}"),
        "n_capitals": count_chars_excluding(r"^\p{Lu}"),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_repeat_words": _count_repeated_trigram_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(?s)^(?>.*\S)(?<=\.\.\.|…)"),
    }


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Each trigram's hash (upper 32 bits) and position (lower 32 bits) are packed into a long, which is cheap to sort
    and filters out most trigrams. The remaining candidates are compared by text to rule out hash collisions.
    """

    def get_trigram(position: Column) -> list[Column]:
        return [words[position], words[position + 1], words[position + 2]]

    def unpack_trigram(packed: Column) -> Column:
        position = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(position)).alias("words"),
            array(position, position + 1, position + 2).alias("places"),
        )

    positions = sequence(lit(0), size(words) - 3)
    packed_hashes = transform(
        positions,
        lambda position: shiftleft(xxhash64(*get_trigram(position)), 32) + position,
    )
    candidates = transform(
        _filter_duplicate_keys(packed_hashes, lambda packed: shiftright(packed, 32)),
        unpack_trigram,
    )
    duplicates = _filter_duplicate_keys(candidates, lambda trigram: trigram["words"])
    return when(
        size(words) > 3, size(array_distinct(flatten(duplicates["places"])))
    ).otherwise(0)


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: key(entry).isin(
                key(get(sorted_entries, i - 1)), key(get(sorted_entries, i + 1))
            ),
        )

    return let(sort_array(entries), keep_adjacent_duplicates)


def _evaluate_rules(
    counts: Column, count_names: Sequence[str], rules: Sequence[QualityRule]
) -> Column:
    failures = [
        when(~rule.measure(counts).between(rule.at_least, rule.at_most), rule.name)
        for rule in rules
    ]
    failed_rules = F.filter(
        array(*failures).cast("array<string>"), lambda name: name.isNotNull()
    )
    return struct(
        *(counts[name].alias(name) for name in count_names),
        *(rule.measure(counts).alias(rule.name) for rule in rules),
        failed_rules.alias("failed_rules"),
        (size(failed_rules) == 0).alias("kept"),
    )
