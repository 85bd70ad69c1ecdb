"""Feature engineering queries that turn case attributes into a design matrix."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from caseflow.features.encoding import build_design_matrix
from caseflow.features.kinds import unpivot_attributes, infer_kinds, build_kind_report
from caseflow.features.vocabulary import build_vocabulary, one_hot_encode
from caseflow.log import ProcessLog
from caseflow.models.screening import screen_features
from caseflow.models.sparse_correlation import correlated_pairs
from caseflow.operators.enrich import summarize_cases
from caseflow.queries.invoices import (
    NON_FEATURE_COLUMNS,
    REWORK,
    LOG_SPEC,
    distinct_cases,
    invoice_log,
    new_store,
)
from caseflow.queries.shared_sql import WITH_LOG_SQL, parsed_time_sql
from caseflow.runtime import materialize
from caseflow.sources.tables import read_table

# Defines the `kinds` and `cast_cells` CTEs. Expects a preceding `attributes` CTE with `case_key` and any attribute columns.
_CASTING_SQL = rf"""
cells AS (
    SELECT *, column_name IN ('step_count', 'avg_step_duration', 'max_step_duration', 'sum_step_duration',
                              'current_total', 'some_ord1', 'tax_total') AS typed,
           if(typed OR regexp_full_match(text, ' *[+-]?\d+(\.\d+)? *'), TRY_CAST(text AS DOUBLE), NULL) AS x,
           {parsed_time_sql("text")} AS moment
    FROM (SELECT COLUMNS(*)::VARCHAR FROM attributes)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (case_key))))
),
kinds AS (
    SELECT column_name,
           CASE WHEN bool_and(typed) THEN 'numeric' WHEN count(text) = 0 THEN 'category'
                WHEN count(x) = count(text) THEN 'numeric' WHEN count(moment) = count(text) THEN 'month'
                ELSE 'category' END AS kind,
           count(text) AS n_values, count(x) AS n_numbers, count(moment) AS n_times
    FROM cells GROUP BY column_name
),
cast_cells AS (
    SELECT case_key, column_name, kind,
           if(kind = 'numeric', if(abs(x - trunc(x)) < 0.3, trunc(x), x), NULL) AS number,
           CASE kind WHEN 'month' THEN coalesce(strftime(moment, '%Y-%m'), 'None')
                     WHEN 'category' THEN coalesce(text, 'None') END AS label
    FROM cells JOIN kinds USING (column_name)
)"""


def infer_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each case attribute is numeric, a date or categorical."""
    cases = distinct_cases(spark, data_dir)
    return build_kind_report(cases, cases.drop("case_key").columns)


COLUMN_KINDS_SQL = f"WITH attributes AS (SELECT DISTINCT * FROM process_cases), {_CASTING_SQL} SELECT * FROM kinds"


def cast_case_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each attribute by its kind: dates become months, and numbers with a small fractional part are truncated."""
    return unpivot_attributes(
        distinct_cases(spark, data_dir),
        "case_key",
        _infer_raw_attribute_kinds(spark, data_dir),
    )


CAST_ATTRIBUTES_SQL = f"""
WITH attributes AS (SELECT DISTINCT * EXCLUDE (note) FROM process_cases), {_CASTING_SQL}
SELECT * FROM cast_cells"""


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted labels of every non-numeric attribute, with their frequencies and a baseline flag."""
    return build_vocabulary(
        distinct_cases(spark, data_dir),
        "case_key",
        _infer_raw_attribute_kinds(spark, data_dir),
    )


LABEL_VOCABULARY_SQL = f"""
SELECT column_name, label, row_number() OVER (PARTITION BY column_name ORDER BY label) AS label_no,
       count(*) AS n_cases, label = max(label) OVER (PARTITION BY column_name) AS is_baseline
FROM ({CAST_ATTRIBUTES_SQL}) WHERE kind <> 'numeric' GROUP BY column_name, label"""


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode four attributes, including the partner, whose cardinality grows with the data."""
    categorical_cols = ["channel", "currency", "partner", "purchasing_group"]
    return one_hot_encode(
        materialize(
            distinct_cases(spark, data_dir).select("case_key", *categorical_cols)
        ),
        "case_key",
        categorical_cols,
    )


ONE_HOT_SQL = """
WITH cells AS (
    SELECT DISTINCT case_key, column_name, coalesce(text, 'None') AS label FROM process_cases
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (channel, currency, partner, purchasing_group))
),
indicators AS (
    SELECT *, column_name || '_oh_' || label AS feature,
           row_number() OVER (ORDER BY column_name, label) AS position
    FROM (SELECT DISTINCT column_name, label FROM cells
          QUALIFY label < max(label) OVER (PARTITION BY column_name))
)
SELECT case_key, column_name, feature, position, (SELECT count(*) FROM indicators) AS width
FROM cells LEFT JOIN indicators USING (column_name, label)"""


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the enriched cases as a design matrix with its feature names, and list its non-zero entries."""
    cases, kinds = _prepare_design_attributes(invoice_log(spark, data_dir))
    design = build_design_matrix(cases, "case_key", kinds)
    with new_store(spark).update() as update:
        rows = update.replace("matrix", design.rows)
        features = update.replace("features", design.features)
    return replace(design, rows=rows, features=features).cells()


# Defines the `dense` CTE, with one row per case and feature.
_WITH_DESIGN_SQL = f"""{WITH_LOG_SQL},
attributes AS (SELECT * EXCLUDE (note, partner, span, target) FROM enriched), {_CASTING_SQL},
features AS (
    SELECT *, column_name || coalesce('_oh_' || label, '') AS feature,
           row_number() OVER (
               ORDER BY list_position(['created_at', 'last_at', 'step_count', 'avg_step_duration',
                                       'max_step_duration', 'sum_step_duration'], column_name) NULLS LAST,
                        column_name, label)::INT AS position
    FROM (SELECT DISTINCT column_name, label FROM cast_cells
          QUALIFY label IS NULL OR label < max(label) OVER (PARTITION BY column_name))
),
dense AS (
    SELECT case_key, feature, position,
           if(kind = 'numeric', coalesce(number, 0), (c.label = f.label)::DOUBLE) AS value
    FROM cast_cells c JOIN features f USING (column_name)
)"""

DESIGN_CELLS_SQL = f"{_WITH_DESIGN_SQL} SELECT * FROM dense WHERE value <> 0"


def correlated_design_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the strongly correlated feature pairs in the design matrix, including one-hot indicators."""
    cases, kinds = _prepare_design_attributes(invoice_log(spark, data_dir))
    return correlated_pairs(build_design_matrix(cases, "case_key", kinds))


CORRELATED_DESIGN_PAIRS_SQL = f"""{_WITH_DESIGN_SQL}
SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.value, b.value) AS r
FROM dense a JOIN dense b ON a.case_key = b.case_key AND a.feature < b.feature
GROUP BY ALL HAVING abs(r) >= 0.4 AND r < 1 - 1e-9"""


def single_feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a univariate regression of the rework count on each feature, before any pruning."""
    cases, kinds = _prepare_design_attributes(invoice_log(spark, data_dir))
    return screen_features(
        build_design_matrix(cases, "case_key", kinds, keep=["_rework"]), "_rework"
    )


def _infer_raw_attribute_kinds(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Infer attribute kinds from the raw rows. Duplicates don't affect the result, so deduplication is skipped."""
    attributes = read_table(spark, data_dir, "process_cases").drop("case_key", "note")
    return infer_kinds(attributes, attributes.columns)


def _prepare_design_attributes(log: ProcessLog) -> tuple[DataFrame, dict[str, str]]:
    """Return the enriched cases with their rework count, and the inferred kinds of the feature columns."""
    cases = materialize(
        summarize_cases(log, REWORK.measure(LOG_SPEC).alias("_rework")).drop(
            *NON_FEATURE_COLUMNS
        )
    )
    return cases, infer_kinds(cases, cases.drop("case_key", "_rework").columns)
