"""Fit independent regressions in parallel: one per group, or one per rolling window of months."""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    element_at,
    explode,
    expr,
    sequence,
    trunc,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseflow.features.matrix import FeatureMatrix, iter_dense_blocks
from caseflow.functions.columns import column
from caseflow.functions.times import month_of
from caseflow.models.elimination import (
    DEFAULT_THRESHOLDS,
    EliminationResult,
    EliminationThresholds,
    eliminate_dense,
    elimination_solver,
)
from caseflow.models.fits import COEFFICIENT_SCHEMA, Fit
from caseflow.models.logistic import measure_on_spark
from caseflow.models.passes import Solver, run_solver, combine_solvers
from caseflow.models.regression import Regression
from caseflow.models.summary import MatrixSummary, merge_summaries, summarize_groups
from caseflow.operators.skew import lookup_join
from caseflow.runtime import materialize

# Maximum number of values (rows times columns) a task holds in memory to fit one group: 256 MB.
MAX_TASK_CELLS = 2**25


def eliminate_per_group(
    matrix: FeatureMatrix,
    target: str,
    group: str,
    min_rows: int,
    thresholds: EliminationThresholds = DEFAULT_THRESHOLDS,
    max_task_cells: int = MAX_TASK_CELLS,
) -> DataFrame:
    """Run backward elimination for each group with at least ``min_rows`` rows, and return the final coefficients.

    Elimination runs on the executors from each group's summary, so rows are normally not shuffled. Only groups
    with a binary target need their rows again: each small group is fitted inside a task, and all large groups
    are fitted together, sharing distributed passes over their materialized rows.
    """
    feature_names = matrix.names
    rows_df = matrix.rows.where(column(target).isNotNull()).withColumnRenamed(
        group, "group"
    )
    matrix = matrix.with_rows(rows_df)
    summaries_df = materialize(
        summarize_groups(matrix, [target], "group").where(
            col("summary.n_rows") >= min_rows
        )
    )
    is_binary = element_at("summary.n_nonzero", -1) == element_at("summary.n_ones", -1)
    fits_in_task = col("summary.n_rows") * (len(feature_names) + 2) <= max_task_cells

    def fit_from_summary(summary: MatrixSummary) -> Fit:
        return eliminate_dense(
            Regression(feature_names, summary, len(feature_names) + 1), thresholds
        ).fit

    result_dfs = [_fit_summaries(summaries_df.where(~is_binary), fit_from_summary)]
    binary_df = summaries_df.where(is_binary)
    for size_filter, eliminate_fn in (
        (fits_in_task, _eliminate_in_tasks),
        (~fits_in_task, _eliminate_on_driver),
    ):
        if not binary_df.where(size_filter).isEmpty():
            result_dfs.append(
                eliminate_fn(matrix, target, binary_df.where(size_filter), thresholds)
            )
    return reduce(DataFrame.union, result_dfs).withColumnRenamed("group", group)


def fit_rolling_months(
    matrix: FeatureMatrix, target: str, time: str, months: int, min_rows: int
) -> DataFrame:
    """Fit least squares on all features over a trailing window of ``months`` months, for each ``end_month`` with rows.

    Rows are summarised once per month, and each window merges its monthly summaries. Windows with fewer than
    ``min_rows`` rows, a constant target or no unique fit are omitted.
    """
    feature_names = matrix.names
    target_index = len(feature_names) + 1
    valid_df = matrix.rows.where(column(target).isNotNull() & column(time).isNotNull())
    monthly_matrix = matrix.with_rows(
        valid_df.withColumn("_month", trunc(column(time).cast("date"), "month"))
    )
    monthly_df = materialize(summarize_groups(monthly_matrix, [target], "_month"))
    end_months = sequence(
        "group", add_months("group", months - 1), expr("INTERVAL 1 MONTH")
    )
    windowed_df = monthly_df.withColumn("group", explode(end_months)).join(
        monthly_df.select("group"), "group", "left_semi"
    )

    def fit_window(summary: MatrixSummary) -> Fit | None:
        fit = Regression(feature_names, summary, target_index).ols(feature_names)
        return (
            fit
            if fit.converged and summary.low[target_index] < summary.high[target_index]
            else None
        )

    coefficients_df = _fit_summaries(
        merge_summaries(windowed_df).where(col("summary.n_rows") >= min_rows),
        fit_window,
    )
    return coefficients_df.withColumn(
        "group", month_of(col("group"))
    ).withColumnRenamed("group", "end_month")


def _fit_summaries(
    summaries_df: DataFrame, fit_fn: Callable[[MatrixSummary], Fit | None]
) -> DataFrame:
    schema = _result_schema(summaries_df)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, record in zip(batch["group"], batch["summary"], strict=True):
                if fit := fit_fn(MatrixSummary.from_record(record)):
                    yield _result_batch(group, fit, schema)

    return summaries_df.mapInArrow(fit_partition, schema)


def _eliminate_in_tasks(
    matrix: FeatureMatrix,
    target: str,
    groups: DataFrame,
    thresholds: EliminationThresholds,
) -> DataFrame:
    feature_names = matrix.names
    schema = _result_schema(groups)

    def fit_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block = np.vstack(
            [
                chunk
                for batch in batches
                for chunk in iter_dense_blocks(batch, len(feature_names))
            ]
        )
        regression = Regression(
            feature_names,
            MatrixSummary.of_block(block),
            len(feature_names) + 1,
            lambda trials: [t.measure(block) for t in trials],
        )
        yield _result_batch(key[0], eliminate_dense(regression, thresholds).fit, schema)

    rows_df = matrix.rows.select("group", *matrix.numeric_columns([target]))
    filtered_df = lookup_join(
        rows_df, groups.select("group"), ["group"], "left_semi", match_nulls=True
    )
    return filtered_df.groupBy("group").applyInArrow(fit_group, schema)


def _eliminate_on_driver(
    matrix: FeatureMatrix,
    target: str,
    groups: DataFrame,
    thresholds: EliminationThresholds,
) -> DataFrame:
    """Coordinate elimination from the driver for groups too large for a single task.

    There can only be a few such groups, so it is safe to collect their summaries.
    """
    spark = groups.sparkSession
    feature_names = matrix.names
    summaries = groups.toArrow()
    group_ids_df = spark.createDataFrame(
        summaries.select(["group"]).append_column("number", [range(len(summaries))])
    )
    rows_df = matrix.rows.select(
        "group", column(target), "values", *(["indices"] if matrix.is_sparse else [])
    )
    indexed_df = lookup_join(
        rows_df, group_ids_df, ["group"], match_nulls=True, lookup_rows=len(summaries)
    )
    materialized_matrix = matrix.with_rows(
        materialize(indexed_df.drop("group").sortWithinPartitions("number"))
    )

    def build_solver(
        group_id: int, record: pa.StructScalar
    ) -> Solver[EliminationResult]:
        regression = Regression(
            feature_names,
            MatrixSummary.from_record(record),
            len(feature_names) + 1,
            group=group_id,
        )
        return elimination_solver(regression, thresholds)

    solver = combine_solvers(
        build_solver(group_id, record)
        for group_id, record in enumerate(summaries["summary"])
    )
    results = run_solver(
        solver, partial(measure_on_spark, materialized_matrix, [target], group="number")
    )
    schema = _result_schema(groups)
    batches = (
        _result_batch(group, result.fit, schema)
        for group, result in zip(summaries["group"], results, strict=True)
    )
    return spark.createDataFrame(pa.Table.from_batches(batches), schema)


def _result_schema(grouped_df: DataFrame) -> StructType:
    return StructType(
        [grouped_df.schema["group"], *StructType.fromDDL(COEFFICIENT_SCHEMA)]
    ).toNullable()


def _result_batch(group: pa.Scalar, fit: Fit, schema: StructType) -> pa.RecordBatch:
    rows = [
        dict(zip(schema.names, (group.as_py(), *row), strict=True))
        for row in fit.coefficient_rows()
    ]
    return pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))
