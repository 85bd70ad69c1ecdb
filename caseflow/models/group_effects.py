"""Fixed-effects least squares: shared slopes and one intercept per group, for any number of groups.

Groups are never one-hot encoded. By the Frisch-Waugh-Lovell theorem, the slopes can be fitted on rows centered
on their group means, and each intercept is then recovered from those means.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    map_zip_with,
    transform,
)
from pyspark.sql.types import StructType

from caseflow.features.matrix import (
    FeatureMatrix,
    iter_dense_blocks,
    entry,
    with_sparse_entries,
)
from caseflow.functions.columns import column
from caseflow.models.distributions import p_values
from caseflow.models.fits import EXACT_FIT_TOLERANCE, SINGULARITY_TOLERANCE
from caseflow.models.summary import summarize
from caseflow.models.triangles import (
    column_norms,
    invert_triangular,
    singular_values_exceed,
)
from caseflow.operators.skew import lookup_join, null_safe_join
from caseflow.runtime import materialize

_EFFECTS_SCHEMA = (
    "n_cases bigint, avg_target double, effect double, std_error double, p_value double"
)


def estimate_group_effects(matrix: FeatureMatrix, target: str, group: str) -> DataFrame:
    """Estimate each group's effect in a sparse matrix: its intercept minus the row-weighted mean intercept.

    Returns ``n_cases``, ``avg_target``, ``effect``, ``std_error`` and ``p_value`` per group. Undefined values are
    null, as are the last three columns if the fit is not unique.
    """
    n_features = len(matrix.names)
    labelled_df = matrix.rows.select(
        column(group).alias("group"),
        column(target).alias("target"),
        "indices",
        "values",
    )
    rows_df = materialize(labelled_df.dropna(subset="target"))
    means_df = materialize(_group_means(rows_df))
    pooled, within = (
        summarize(matrix.with_rows(df), ["target"])
        for df in (rows_df, _center_by_group(rows_df, means_df))
    )
    n_rows = pooled.n_rows
    dof = pooled.n_rows - means_df.count() - n_features
    grand_means = pooled.factor[:1, 1:] / pooled.factor[:1, :1]

    # Centering a feature that is constant within every group leaves only rounding error, which can be detected
    # only relative to its uncentered norm.
    r_factor = within.triangle(range(1, n_features + 2))
    norms = column_norms(pooled.factor[:, 1:])
    is_full_rank = singular_values_exceed(
        r_factor[:-1, :-1] / np.where(norms > 0, norms, 1)[:-1], SINGULARITY_TOLERANCE
    )
    inverse = (
        invert_triangular(r_factor[:-1, :-1])
        if is_full_rank
        else np.full((n_features, n_features), np.nan)
    )
    weights = np.append(-inverse @ r_factor[:-1, -1], 1)
    residual_norm = abs(r_factor[-1, -1]) * (
        abs(r_factor[-1, -1]) > EXACT_FIT_TOLERANCE * np.abs(weights) @ norms
    )
    residual_std = residual_norm / np.sqrt(dof) if dof > 0 else np.nan

    def compute_effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_sizes = batch["n_cases"].to_numpy()
            group_means = np.vstack(list(iter_dense_blocks(batch, n_features)))[:, 1:]
            offsets = (group_means - grand_means) * (group_sizes < n_rows)[:, None]
            effects = offsets @ weights
            std_errors = residual_std * np.sqrt(
                1 / group_sizes
                - 1 / n_rows
                + np.sum((offsets[:, :-1] @ inverse) ** 2, axis=1)
            )
            stats = (
                group_means[:, -1],
                effects,
                std_errors,
                p_values(effects / np.where(std_errors > 0, std_errors, np.nan), dof),
            )
            stat_arrays = (
                pa.array(values, mask=~np.isfinite(values)) for values in stats
            )
            yield pa.record_batch(
                [batch["group"], batch["n_cases"], *stat_arrays], names=schema.names
            )

    schema = StructType(
        [means_df.schema["group"], *StructType.fromDDL(_EFFECTS_SCHEMA)]
    )
    group_stats_df = means_df.select(
        "group", "n_cases", *matrix.numeric_columns(["target"])
    )
    return group_stats_df.mapInArrow(compute_effects, schema).withColumnRenamed(
        "group", group
    )


def _group_means(df: DataFrame) -> DataFrame:
    """Return each group's ``n_cases`` and mean row, in the same sparse format as the input."""
    counts_df = df.groupBy("group").agg(
        count("*").alias("n_cases"), avg("target").alias("target")
    )
    totals_df = (
        df.select("group", inline(arrays_zip("indices", "values")))
        .groupBy("group", "indices")
        .agg(F.sum("values").alias("total"))
        .groupBy("group")
        .agg(collect_list(entry(col("indices"), col("total"))).alias("totals"))
    )
    means = transform(
        "totals", lambda item: entry(item["index"], item["value"] / col("n_cases"))
    )
    return with_sparse_entries(
        null_safe_join(counts_df, totals_df, ["group"], "left"),
        coalesce(means, array()),
    ).drop("totals")


def _center_by_group(df: DataFrame, means_df: DataFrame) -> DataFrame:
    def subtract_mean(_: Column, value: Column, mean: Column) -> Column:
        return coalesce(value, lit(0.0)) - coalesce(mean, lit(0.0))

    feature_map = map_from_arrays("indices", "values")
    lookup_df = means_df.select(
        "group", feature_map.alias("mean_cells"), col("target").alias("mean_target")
    )
    joined_df = lookup_join(df, lookup_df, ["group"], match_nulls=True)
    return joined_df.withColumn(
        "cells", map_zip_with(feature_map, "mean_cells", subtract_mean)
    ).select(
        (col("target") - col("mean_target")).alias("target"),
        map_keys("cells").alias("indices"),
        map_values("cells").alias("values"),
    )
