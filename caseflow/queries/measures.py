"""Correlation, feature pruning and regression queries on the wide table of case measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caseflow.features.matrix import FeatureMatrix
from caseflow.models.correlation import correlate
from caseflow.models.elimination import run_backward_elimination
from caseflow.models.fits import Fit, build_coefficient_table
from caseflow.models.grouped import eliminate_per_group
from caseflow.models.pruning import (
    PrunedTable,
    decorrelate,
    remove_correlated,
    remove_dependent,
    compute_spectrum,
)
from caseflow.models.regression import (
    build_model_table,
    prepare_regressions,
    prepare_regressions_per_target,
)
from caseflow.plans.analysis import publish_results
from caseflow.queries.invoices import MEASURES, distinct_cases, new_store
from caseflow.runtime import materialize

# Measures that are neither duplicates nor sums of other measures.
PREDICTORS = ("m01", "m02", "m03", "m06", *MEASURES[7:24])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of every pair of measures over the cases where both are present."""
    return correlate(_read_measures(spark, data_dir), MEASURES)


# Shift each measure to a minimum of 0, because DuckDB's corr loses precision on values with a large offset.
CORRELATION_MATRIX_SQL = r"""
WITH cells AS (
    SELECT DISTINCT case_key, feature, value - min(value) OVER (PARTITION BY feature) AS x FROM case_measures
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^m\d\d$')))
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n_rows,
       nullif(corr(a.x, b.x), 'NaN') AS r
FROM cells a JOIN cells b USING (case_key) GROUP BY ALL"""

CORRELATED_PAIRS_SQL = f"""
SELECT * FROM ({CORRELATION_MATRIX_SQL}) WHERE feature_a < feature_b AND abs(r) >= 0.4 AND r < 1 - 1e-9"""


def drop_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the later column of each highly correlated pair, store the remaining measures, and report the reasons."""
    return _publish_pruned(
        spark, remove_correlated(_materialize_measures(spark, data_dir), MEASURES)
    )


CORRELATION_PRUNING_SQL = f"""
SELECT feature, count(r) > 0 AS dropped, count(r)::INT AS n_clashes, min(feature_a) AS cause
FROM (SELECT unnest({list(MEASURES)}) AS feature) LEFT JOIN ({CORRELATED_PAIRS_SQL}) ON feature = feature_b
GROUP BY feature"""


def matrix_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the singular values and numerical rank of the measures, which vary widely in scale."""
    return compute_spectrum(_read_measures(spark, data_dir), MEASURES)


def drop_dependent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop linearly dependent measures, store the rest with their rank, and return the pruning report."""
    return _publish_pruned(
        spark, remove_dependent(_materialize_measures(spark, data_dir), MEASURES)
    )


def decorrelate_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop highly correlated and linearly dependent measures, store the rest, and report each measure's status."""
    return _publish_pruned(
        spark, decorrelate(_materialize_measures(spark, data_dir), MEASURES)
    )


def fit_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the number of complaints on the measures using ordinary least squares (OLS)."""
    matrix = FeatureMatrix.from_columns(
        _read_measures(spark, data_dir), PREDICTORS, keep=["complaints"]
    )
    fit = prepare_regressions(matrix, ["complaints"])["complaints"].ols(PREDICTORS)
    return build_coefficient_table(spark, {"complaints": fit}).drop(
        "label", "model", "n_cases"
    )


def fit_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of escalation on the measures; the stored fit records whether it converged."""
    labeled_cases = _read_measures(spark, data_dir).filter("escalated IN (0, 1)")
    regression = prepare_regressions(
        _materialize_matrix(labeled_cases, PREDICTORS, ["escalated"]), ["escalated"]
    )["escalated"]
    fits = {"escalated": regression.logit(PREDICTORS)}
    reasons = {"escalated": regression.reason(PREDICTORS)}
    coefficients, _ = _store_fits(spark, fits, reasons)
    return coefficients.drop("label", "model", "n_cases")


def fit_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each label with logistic regression where feasible, falling back to OLS, and return the model summaries."""
    labels = ["complaints", "escalated", "audited"]
    regressions = prepare_regressions_per_target(
        _materialize_matrix(_read_measures(spark, data_dir), PREDICTORS, labels), labels
    )
    fits = {
        label: regression.auto(PREDICTORS) for label, regression in regressions.items()
    }
    reasons = {
        label: regression.reason(PREDICTORS)
        for label, regression in regressions.items()
    }
    _, models = _store_fits(spark, fits, reasons)
    return models


def backward_eliminate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run backward elimination for complaints and escalation, store the results, and return the per-step trace."""
    labels = ["complaints", "escalated"]
    matrix = _materialize_matrix(
        _read_measures(spark, data_dir), MEASURES, ["case_key", *labels]
    )
    results = {
        label: run_backward_elimination(regression)
        for label, regression in prepare_regressions_per_target(matrix, labels).items()
    }
    return publish_results(results, new_store(spark), matrix).trace


def drivers_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select predictors of complaints separately for each purchasing group with at least 20 cases."""
    case_groups = distinct_cases(spark, data_dir).select("case_key", "purchasing_group")
    cases = _read_measures(spark, data_dir).join(case_groups, "case_key")
    matrix = _materialize_matrix(
        cases, MEASURES[:12], ["purchasing_group", "complaints"]
    )
    fits = eliminate_per_group(matrix, "complaints", "purchasing_group", min_rows=20)
    return fits.drop("statistic", "ci_low", "ci_high")


def _read_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_cases(spark, data_dir, "case_measures")


def _materialize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(_read_measures(spark, data_dir).select("case_key", *MEASURES))


def _materialize_matrix(
    cases: DataFrame, feature_columns: Sequence[str], keep_columns: Sequence[str]
) -> FeatureMatrix:
    matrix = FeatureMatrix.from_columns(cases, feature_columns, keep_columns)
    return matrix.with_rows(materialize(matrix.rows))


def _publish_pruned(spark: SparkSession, pruned: PrunedTable) -> DataFrame:
    with new_store(spark).update() as update:
        update.replace("measures", pruned.table)
        update.notes["rank"] = pruned.rank
    return pruned.report


def _store_fits(
    spark: SparkSession, fits: dict[str, Fit], reasons: dict[str, str]
) -> tuple[DataFrame, DataFrame]:
    with new_store(spark).update() as update:
        coefficients = update.replace(
            "coefficients", build_coefficient_table(spark, fits)
        )
        models = update.replace("models", build_model_table(spark, fits, reasons))
    return coefficients, models
