"""Univariate feature screening: a simple linear regression of the target on each feature."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    pandas_udf,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from caseflow.features.encoding import DesignMatrix
from caseflow.functions.columns import column
from caseflow.models.distributions import p_values

# An R² this close to 1 is an exact fit, whose test statistic is undefined.
_EXACT_FIT_TOLERANCE = 1e-14


def screen_features(design: DesignMatrix, target: str) -> DataFrame:
    """Regress ``target`` on each non-constant feature and return the slope, intercept, R² and p-value.

    Only non-zero entries are aggregated; the contribution of the zeros is derived from the target's overall
    statistics. The cost therefore scales with the number of non-zero entries, for any number of features.
    """
    y = column(target).cast("double")
    n_rows, mean_y, variance_y = design.rows.agg(
        count("*"), avg(y), exact_variance(y)
    ).first()
    x = col("value")
    nonzero_stats_df = (
        design.cells()
        .groupBy("feature")
        .agg(
            count("*").alias("n_nonzero"),
            avg(x).alias("mean_x"),
            avg(y).alias("mean_y"),
            exact_variance(x).alias("variance"),
            covar_pop(x, y).alias("covariance"),
        )
        .where((col("n_nonzero") < n_rows) | (col("variance") > 0))
    )
    density = col("n_nonzero") / n_rows
    mean_x = col("mean_x")
    variance_x = density * (col("variance") + (1 - density) * mean_x * mean_x)
    covariance = density * (col("covariance") + mean_x * (col("mean_y") - lit(mean_y)))
    slope = covariance / variance_x
    fits_df = nonzero_stats_df.select(
        "feature",
        "n_nonzero",
        slope.alias("slope"),
        (lit(mean_y) - slope * density * mean_x).alias("intercept"),
        try_divide(slope * covariance, lit(variance_y)).alias("r_squared"),
    )

    degrees_of_freedom = n_rows - 2

    @pandas_udf("double")
    def two_sided_p_value(t_statistics: pd.Series) -> pd.Series:
        return pd.Series(p_values(t_statistics.to_numpy(float), degrees_of_freedom))

    unexplained_fraction = 1 - col("r_squared")
    t_statistic = when(
        unexplained_fraction > _EXACT_FIT_TOLERANCE,
        sqrt(degrees_of_freedom * col("r_squared") / unexplained_fraction),
    )
    return fits_df.withColumn("p_value", two_sided_p_value(t_statistic))


def exact_variance(value: Column) -> Column:
    """Return the population variance, forced to 0 for a constant because merging partial means adds rounding error."""
    return when(F.min(value) < F.max(value), var_pop(value)).otherwise(0.0)
