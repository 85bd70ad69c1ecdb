"""Queries on design matrices with one feature per partner, customer or day, whose width grows with the data."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from caseflow.features.encoding import encode_cases
from caseflow.features.kinds import CATEGORY, infer_kinds
from caseflow.models.pruning import remove_dependent_features, sparse_rank
from caseflow.operators.enrich import sequence_events, summarize_cases
from caseflow.operators.skew import lookup_join
from caseflow.plans.analysis import estimate_effects
from caseflow.queries.invoices import invoice_log
from caseflow.runtime import local_table, materialize
from caseflow.sources.tables import read_table


def wide_design_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the design matrix rank as each case attribute, including partner, is added, to find redundant ones."""
    cases = materialize(summarize_cases(invoice_log(spark, data_dir)).drop("note"))
    catalog, matrix = encode_cases(
        cases, "case_key", infer_kinds(cases, cases.columns[1:]), keep=[]
    )
    cumulative_widths = list(accumulate(catalog.widths.values()))
    rows = zip(
        catalog.widths,
        catalog.widths.values(),
        cumulative_widths,
        sparse_rank(matrix, cumulative_widths),
        strict=True,
    )
    return local_table(
        spark,
        rows,
        "column_name string, n_features bigint, width bigint, matrix_rank bigint",
    )


def nested_order_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each order's customer, segment, nation and region, and drop linearly dependent indicators."""
    grouped_nations = read_table(spark, data_dir, "nation").groupBy(
        col("n_nationkey").alias("c_nationkey")
    )
    nation_regions = grouped_nations.agg(F.min("n_regionkey").alias("n_regionkey"))
    customers = lookup_join(
        read_table(spark, data_dir, "customer"), nation_regions, ["c_nationkey"], "left"
    )
    orders = read_table(spark, data_dir, "orders").withColumnRenamed(
        "o_custkey", "c_custkey"
    )
    column_kinds = dict.fromkeys(
        ["c_custkey", "c_mktsegment", "c_nationkey", "n_regionkey"], CATEGORY
    )
    orders = materialize(
        lookup_join(orders, customers, ["c_custkey"], "left").select(
            "o_orderkey", *column_kinds
        )
    )
    _, matrix = encode_cases(orders, "o_orderkey", column_kinds, keep=[])
    pruned_matrix, rank = remove_dependent_features(matrix)
    retained_features = pruned_matrix.name_table().select(
        "feature", lit(False).alias("dropped")
    )
    report = (
        matrix.name_table()
        .join(retained_features.hint("merge"), "feature", "left")
        .fillna({"dropped": True})
    )
    return report.withColumn("final_rank", lit(rank).cast("long"))


def wait_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of partner, day and activity on the waiting time, in hours, until a case's next step."""
    log = invoice_log(spark, data_dir)
    day = col("event_time").cast("date").alias("day")
    hours = (col("dur_out") / 3600).alias("hours")
    waits = (
        sequence_events(log)
        .filter(col("step_countdown") > 0)
        .select("case_key", day, "activity", hours)
    )
    waits = materialize(
        lookup_join(materialize(waits), log.case_lookup("partner"), ["case_key"])
    )
    _, matrix = encode_cases(
        waits,
        "case_key",
        dict.fromkeys(["partner", "day", "activity"], CATEGORY),
        ["hours"],
    )
    return estimate_effects(matrix, "hours")
