"""Find highly correlated feature pairs in a design matrix of any width, without an all-pairs comparison.

Co-occurring features are found from each row's non-zero entries. Two that never co-occur have r = -(μa/σa)(μb/σb), so
to reach the cutoff one of them needs |μ/σ| ≥ √cutoff. Such a *frequent* feature is non-zero in a fraction of at least
cutoff / (1 + cutoff) of the rows. The number of frequent features is therefore at most a small multiple of the average
number of non-zero entries per row, regardless of the total number of features.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    sqrt,
    when,
    zip_with,
)

from caseflow.features.encoding import DesignMatrix
from caseflow.features.matrix import explode_entry_pairs
from caseflow.functions.columns import array_literal
from caseflow.models.pruning import CORRELATION_CUTOFF, exceeds_correlation_cutoff
from caseflow.models.screening import exact_variance
from caseflow.operators.skew import lookup_join
from caseflow.runtime import materialize

_PAIR_COLUMNS = ["index_a", "index_b"]
_ROUNDING_TOLERANCE = 1e-9


def correlated_pairs(
    design: DesignMatrix, cutoff: float = CORRELATION_CUTOFF
) -> DataFrame:
    """Return the highly correlated feature pairs and their ``r``, with ``feature_a`` before ``feature_b`` by name."""
    rows_df = materialize(design.rows.select("indices", "values"))
    n_rows = max(rows_df.count(), 1)
    moments_df = materialize(
        _compute_feature_moments(
            DesignMatrix(rows_df, design.features, design.width), n_rows
        )
    )
    min_density = cutoff / (1 + cutoff) - _ROUNDING_TOLERANCE
    frequent_features = (
        moments_df.filter(col("share") >= min_density)
        .select("index", "share", "mean")
        .collect()
    )

    # A fully dense feature may have a large offset, so centre it before computing products.
    offsets = {
        index: mean for index, density, mean in frequent_features if density == 1
    }
    offset_map = map_from_arrays(
        array_literal(offsets, "int"), array_literal(offsets.values(), "double")
    )
    centred_values = zip_with(
        "indices",
        "values",
        lambda index, value: value - coalesce(offset_map[index], lit(0.0)),
    )
    cooccurring_pairs_df = explode_entry_pairs(
        rows_df.withColumn("values", centred_values)
    ).select(*_PAIR_COLUMNS, col("value_a") * col("value_b"))
    frequent_index = explode(
        array_literal([row["index"] for row in frequent_features], "int")
    ).alias("partner")
    frequent_pairs_df = moments_df.select("index", frequent_index).select(
        *_order_pair("index", "partner"), lit(0)
    )
    products_df = (
        cooccurring_pairs_df.union(frequent_pairs_df)
        .toDF(*_PAIR_COLUMNS, "product")
        .filter(col("index_a") < col("index_b"))
    )
    # Materialize because each join below scans the pairs up to three times.
    pairs_df = materialize(
        products_df.groupBy(_PAIR_COLUMNS).agg(F.sum("product").alias("product"))
    )

    adjusted_moments_df = moments_df.withColumn(
        "mean", when(col("share") < 1, col("mean")).otherwise(0.0)
    )
    for side in "ab":
        lookup_df = adjusted_moments_df.toDF(
            *(f"{name}_{side}" for name in adjusted_moments_df.columns)
        )
        pairs_df = lookup_join(
            pairs_df, lookup_df, [f"index_{side}"], lookup_rows=design.width
        )
    covariance = col("product") / n_rows - col("mean_a") * col("mean_b")
    r = greatest(covariance / col("deviation_a") / col("deviation_b"), lit(-1.0))
    return pairs_df.filter(exceeds_correlation_cutoff(r, cutoff)).select(
        *_order_pair("feature_a", "feature_b"), r.alias("r")
    )


def _order_pair(first: str, second: str) -> tuple[Column, Column]:
    return least(first, second).alias(first), greatest(first, second).alias(second)


def _compute_feature_moments(design: DesignMatrix, n_rows: int) -> DataFrame:
    """Return each non-constant feature's fraction of non-zero rows (``share``), ``mean`` and standard ``deviation``."""
    density = count("*") / n_rows
    nonzero_mean = avg("value")
    variance = density * (
        exact_variance(col("value")) + (1 - density) * nonzero_mean * nonzero_mean
    )
    moments_df = (
        design.rows.select(
            inline(arrays_zip("indices", "values")).alias("index", "value")
        )
        .groupBy("index")
        .agg(
            density.alias("share"),
            (density * nonzero_mean).alias("mean"),
            sqrt(variance).alias("deviation"),
        )
        .filter(col("deviation") > 0)
    )
    names_df = design.features.select(
        "feature", (col("position") - 1).cast("int").alias("index")
    )
    return moments_df.join(names_df.hint("merge"), "index")
