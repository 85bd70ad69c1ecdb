"""Activity sequence analysis: process variants and frequent paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
)

from caseflow.functions.columns import column
from caseflow.log import LogSpec
from caseflow.operators.enrich import elapsed_span
from caseflow.operators.ordering import add_row_number
from caseflow.runtime import materialize

BLOCK_STEPS = 16_384


def rank_variants(
    sequenced: DataFrame, spec: LogSpec, block_steps: int = BLOCK_STEPS
) -> DataFrame:
    """Group cases by their complete activity sequence and rank the variants by frequency.

    Sequences are compared using a SHA-256 hash tree over blocks of ``block_steps`` steps, so a sequence of any
    length is compared in full without having to fit in a single row.
    """
    case, time = column(spec.case), column(spec.time)
    blocks = sequenced.groupBy(
        case, _block_index(col("step") - 1, block_steps).alias("block")
    ).agg(
        _collect_ordered("step", column(spec.activity)).alias("activities"),
        F.min(time).alias("created_at"),
        F.max(time).alias("last_at"),
    )
    traces = blocks.withColumns(
        {
            "digest": _digest(col("activities")),
            "step_count": size("activities"),
            "first_activity": element_at("activities", 1),
            "last_activity": element_at("activities", -1),
        }
    )
    for parent in (_block_index(col("block"), block_steps), lit(0)):
        traces = (
            traces.groupBy(case, parent.alias("parent"))
            .agg(
                _digest(_collect_ordered("block", col("digest"))).alias("digest"),
                F.sum("step_count").alias("step_count"),
                min_by("first_activity", "block").alias("first_activity"),
                max_by("last_activity", "block").alias("last_activity"),
                F.min("created_at").alias("created_at"),
                F.max("last_at").alias("last_at"),
            )
            .withColumnRenamed("parent", "block")
        )

    variant_cols = ["step_count", "first_activity", "last_activity"]
    variants = materialize(
        traces.groupBy("digest", *variant_cols)
        .agg(
            F.min(case).alias("example_case"),
            count("*").alias("n_cases"),
            avg(elapsed_span(spec)).alias("avg_span"),
        )
        .drop("digest")
    )
    share = col("n_cases") / variants.agg(F.sum("n_cases")).scalar()
    ranked = add_row_number(
        variants.withColumn("rarity", -col("n_cases")),
        ["rarity", "example_case"],
        "variant_no",
    )
    return ranked.select(
        "example_case",
        "variant_no",
        *variant_cols,
        "n_cases",
        share.alias("case_share"),
        "avg_span",
    )


def find_frequent_paths(
    sequenced: DataFrame,
    spec: LogSpec,
    length: int,
    one_in: int,
    block_steps: int = BLOCK_STEPS,
) -> DataFrame:
    """Find paths of ``length`` consecutive activities (n-grams) with a relative frequency of at least 1 / ``one_in``.

    Returns ``path`` (an array), ``n_runs`` and ``n_total``. Counts are exact: identical paths are partially
    aggregated before the shuffle, so a sketch would save little.
    """
    if not 1 <= length <= block_steps:
        raise ValueError(f"a path has 1 to {block_steps} steps")
    # Each block overlaps the first steps of the next, so every path is fully contained in the block where it starts.
    earliest_start = greatest(col("step") - length, lit(0))
    block_ids = sequence(
        _block_index(earliest_start, block_steps),
        _block_index(col("step") - 1, block_steps),
    )
    blocks = (
        sequenced.withColumn("_block", explode(block_ids))
        .groupBy(column(spec.case), "_block")
        .agg(_collect_ordered("step", column(spec.activity)).alias("activities"))
        .filter(size("activities") >= length)
    )
    start_positions = explode(sequence(lit(1), size("activities") - length + 1))
    path_counts = materialize(
        blocks.select("activities", start_positions.alias("start"))
        .groupBy(F.slice("activities", "start", length).alias("path"))
        .agg(count("*").alias("n_runs"))
    )
    with_total = path_counts.withColumn(
        "n_total", path_counts.agg(F.sum("n_runs")).scalar()
    )
    return with_total.filter(col("n_runs") * one_in >= col("n_total"))


def _block_index(index: Column, block_size: int) -> Column:
    return call_function("div", index, lit(block_size))


def _collect_ordered(order_col: str, value: Column) -> Column:
    """Collect a group's values, including nulls, into an array sorted by ``order_col``. Group size must be bounded."""
    return sort_array(collect_list(struct(order_col, value.alias("value"))))["value"]


def _digest(values: Column) -> Column:
    """Hash an array with SHA-256. JSON encoding keeps nulls, empty strings and embedded separators unambiguous."""
    return sha2(to_json(values), 256)
