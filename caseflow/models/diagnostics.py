"""Regression diagnostics: overall significance, condition number and residual distribution."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, try_divide

from caseflow.features.matrix import FeatureMatrix
from caseflow.functions.columns import column
from caseflow.models.collinearity import condition_number
from caseflow.models.distributions import f_tail, clip_p_value
from caseflow.models.fits import LOGIT, Fit, defined
from caseflow.models.summary import MatrixSummary
from caseflow.models.wide.design import WideSummary
from caseflow.operators.ordering import OrderedGroups
from caseflow.runtime import local_table, materialize


def compute_residuals(
    matrix: FeatureMatrix, key: str, target: str, fit: Fit
) -> DataFrame:
    """Return the ``actual`` target, ``fitted`` value or probability, and ``residual`` for each row with a target."""
    intercept, *slopes = fit.coefficients.tolist()
    linear_predictor = intercept + matrix.dot(
        dict(zip(fit.features, slopes, strict=True))
    )
    fitted = (
        1 / (1 + exp(-linear_predictor)) if fit.model == LOGIT else linear_predictor
    )
    predictions = matrix.rows.select(
        column(key), column(target).alias("actual"), fitted.alias("fitted")
    )
    return predictions.dropna(subset="actual").withColumn(
        "residual", col("actual") - col("fitted")
    )


def compute_diagnostics(
    matrix: FeatureMatrix,
    summary: MatrixSummary | WideSummary,
    key: str,
    target: str,
    fit: Fit,
) -> DataFrame:
    """Return one row of diagnostics for a fit of the summarized matrix. Undefined metrics are null.

    The overall test compares the fit with the intercept-only model, using an F-test for least squares and a
    likelihood-ratio test otherwise. The omnibus and Jarque-Bera statistics test the residuals for normality.
    Durbin-Watson is computed on residuals ordered by ``key`` and is near 2 when they are independent.
    """
    ordered_residuals = OrderedGroups(
        materialize(compute_residuals(matrix, key, target, fit)), [], [key]
    )
    residual = col("residual")
    residual_stats = ordered_residuals.with_columns(
        {"change": residual - ordered_residuals.previous("residual")}
    ).agg(
        F.skewness(residual),
        F.kurtosis(residual) + 3,
        try_divide(F.sum(col("change") ** 2), F.sum(residual**2)),
    )
    skewness, kurtosis, durbin_watson = np.array(residual_stats.first(), dtype=float)
    jarque_bera = fit.n_rows / 6 * (skewness**2 + (kurtosis - 3) ** 2 / 4)
    omnibus = omnibus_statistic(fit.n_rows, skewness, kurtosis)
    metrics = _goodness_of_fit_metrics(fit) | {
        "condition_number": condition_number(matrix, summary, fit.features),
        "skewness": skewness,
        "kurtosis": kurtosis,
        "omnibus": omnibus,
        "omnibus_p": clip_p_value(math.exp(-omnibus / 2)),
        "jarque_bera": jarque_bera,
        "jarque_bera_p": clip_p_value(math.exp(-jarque_bera / 2)),
        "durbin_watson": durbin_watson,
    }
    row = (fit.model, fit.n_rows, len(fit.features), *map(defined, metrics.values()))
    schema = ", ".join(
        [
            "model string, n_cases bigint, n_features int",
            *(f"{name} double" for name in metrics),
        ]
    )
    return local_table(matrix.rows.sparkSession, [row], schema)


def omnibus_statistic(n: int, skewness: float, kurtosis: float) -> float:
    """Return K^2, the sum of the squared skewness and kurtosis z-scores (D'Agostino, Belanger and D'Agostino, 1990).

    Returns NaN for fewer than eight observations, where the statistic is undefined.
    """
    if n < 8:
        return math.nan
    # The kurtosis of the sample skewness is a ratio of integers. Subtract 3 exactly to keep precision for large n.
    divisor = (n - 2) * (n + 5) * (n + 7) * (n + 9)
    excess = 3 * ((n**2 + 27 * n - 70) * (n + 1) * (n + 3) - divisor) / divisor
    w2_minus_1 = 2 * math.expm1(math.log1p(excess / 2) / 2)
    standard_skewness = skewness * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    skew_score = math.asinh(standard_skewness * math.sqrt(w2_minus_1 / 2)) / math.sqrt(
        math.log1p(w2_minus_1) / 2
    )

    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    standard_kurtosis = (kurtosis - 3 * (n - 1) / (n + 1)) / math.sqrt(variance)
    sqrt_beta1 = (
        6
        * (n**2 - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    dof = 6 + 8 / sqrt_beta1 * (2 / sqrt_beta1 + math.hypot(1, 2 / sqrt_beta1))
    cube_root = np.cbrt(
        (1 - 2 / dof) / (1 + standard_kurtosis * math.sqrt(2 / (dof - 4)))
    )
    return skew_score**2 + (1 - 2 / (9 * dof) - cube_root) ** 2 * 9 * dof / 2


def _goodness_of_fit_metrics(fit: Fit) -> dict[str, float]:
    n_features = len(fit.features)
    r_squared = np.float64(fit.r_squared)
    with np.errstate(divide="ignore", invalid="ignore"):
        if fit.model == LOGIT:
            null_log_likelihood = fit.log_likelihood / (1 - r_squared)
            adjusted_r_squared = (
                1 - (fit.log_likelihood - n_features) / null_log_likelihood
            )
            statistic = 2 * (fit.log_likelihood - null_log_likelihood)
            f_statistic = statistic / n_features
        else:
            adjusted_r_squared = 1 - (1 - r_squared) * (fit.n_rows - 1) / fit.degrees
            statistic = f_statistic = (
                r_squared / (1 - r_squared) * fit.degrees / n_features
            )
    return {
        "log_likelihood": fit.log_likelihood,
        "aic": fit.aic,
        "bic": math.log(max(fit.n_rows, 1)) * (n_features + 1) - 2 * fit.log_likelihood,
        "r_squared": r_squared,
        "adjusted_r_squared": adjusted_r_squared,
        "overall_statistic": statistic if n_features else math.nan,
        "overall_p": clip_p_value(f_tail(float(f_statistic), n_features, fit.degrees)),
    }
