"""Brute-force reference implementations of selected corpus queries in DuckDB SQL."""

from caseflow.llm.quality_rules import DEFAULT_RULES, STOP_WORDS, QualityRule

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_STOP_WORD_VARIANTS = [
    variant
    for word in STOP_WORDS
    for variant in (word, word.capitalize(), word.upper())
]


def _rule_failure_sql(rule: QualityRule) -> str:
    metric_sql = f"coalesce({rule.count} / nullif({rule.per or 1}, 0), 0)"
    return f"if({metric_sql} BETWEEN '{rule.at_least}'::DOUBLE AND '{rule.at_most}'::DOUBLE, NULL, '{rule.name}')"


QUALITY_VERDICTS_SQL = rf"""
WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, {_NON_WHITESPACE_PATTERN}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_NON_WHITESPACE_PATTERN})] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
    FROM placed WINDOW w AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS repeated
    FROM (FROM windows WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1), range(3) steps(step)
    GROUP BY row_no
), counts AS (
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '[\pL\pM]')) AS n_letters,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
           len([word FOR word IN words IF word IN {_STOP_WORD_VARIANTS}]) AS n_stop_words,
           coalesce(repeated, 0) AS n_repeat_words,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦]\s')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\s*$')]) AS n_ellipsis_lines
    FROM parts LEFT JOIN repeats USING (row_no)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM (SELECT *, concat_ws(',', {", ".join(map(_rule_failure_sql, DEFAULT_RULES))}) AS failed_rules FROM counts)"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_NON_WHITESPACE_PATTERN}) AS words FROM documents)
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles"""

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_PATTERN}) AS words,
           least(len(words), 10) AS size
    FROM benchmark WHERE size > 0
), windows AS (
    SELECT item_id, size, words[place:place + size - 1] AS run
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM items)
), texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_PATTERN}) AS words
    FROM documents
), runs AS (
    SELECT row_no, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), hits AS (
    SELECT row_no, item_id, unnest(range(place, place + size)) AS hit
    FROM (SELECT row_no, place, size, ahead[1:size] AS run FROM runs, (SELECT DISTINCT size FROM items))
    JOIN windows USING (size, run)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id, n_words"""
