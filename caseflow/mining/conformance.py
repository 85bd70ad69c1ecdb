"""Conformance checking: discover a reference process from a log and measure how far each case's trace deviates.

The process is a directly-follows graph of transitions between activities. A trace is aligned with it by deleting and
inserting activities, which is a shortest-path problem whose state is the last activity kept. Each trace segment
therefore reduces to a state-to-state cost matrix, and segments combine by the min-plus product. This allows a case of
any length to be aligned in parallel, in segments of bounded size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    lit,
    sort_array,
    struct,
    substr,
    when,
    zip_with,
)

from caseflow.functions.columns import array_literal, column
from caseflow.log import ProcessLog
from caseflow.operators.enrich import order_case_steps
from caseflow.runtime import materialize

# Graph node names. Activity labels are prefixed with _MARK so they cannot collide with the three sentinel nodes.
_START = "start"
_END = "end"
_NO_LABEL = "null"
_MARK = "="


@dataclass(frozen=True)
class ReferenceProcess:
    """A directly-follows graph of the transitions that meet a minimum case frequency.

    Attributes:
        key: The name of the case key column.
        steps: The log events, each with its source (previous) and target (current) node.
        usual: The frequent transitions between nodes, with their case counts.
    """

    key: str
    steps: DataFrame
    usual: DataFrame

    def moves(self) -> DataFrame:
        """Return one row per transition. If ``from_start`` or ``to_end`` is true, the activity on that side is null."""

        def to_activity(node: Column) -> Column:
            return when(node.startswith(_MARK), substr(node, lit(len(_MARK) + 1)))

        return self.usual.select(
            (col("source") == _START).alias("from_start"),
            to_activity(col("source")).alias("from_activity"),
            to_activity(col("target")).alias("to_activity"),
            (col("target") == _END).alias("to_end"),
            "n_cases",
        )

    def conformance(self, stretch_steps: int = 1024) -> DataFrame:
        """Return each case's number of non-conforming transitions, alignment cost and fitness.

        ``cost`` is the minimum number of deletions and insertions that make the trace conform. ``fitness`` is
        ``1 - cost / worst_cost``, where the worst case deletes every event and inserts the shortest valid trace. Both
        are null if the process has no valid trace. ``stretch_steps`` sets the segment size and does not affect results.
        """
        if stretch_steps < 2:
            raise ValueError("a stretch must have room for two steps")
        edges = self.usual.select("source", "target").collect()
        nodes = [
            _START,
            *sorted({node for edge in edges for node in edge} - {_START, _END}),
            _END,
        ]
        node_ids = {node: i for i, node in enumerate(nodes)}
        adjacency = np.zeros((len(nodes),) * 2, bool)
        for source, target in edges:
            adjacency[node_ids[source], node_ids[target]] = True
        insert_costs = _shortest_path_lengths(adjacency) - 1

        aligned = _merge_segments(
            _align_segments(self.steps, nodes, insert_costs, stretch_steps),
            len(nodes),
            stretch_steps,
        )
        min_cost = array_min(
            zip_with(
                "costs",
                array_literal(insert_costs[:, -1], "double"),
                lambda a, b: a + b,
            )
        )
        cost = when(min_cost < math.inf, min_cost).cast("long")
        min_trace_length = float(insert_costs[0, -1])
        return aligned.select(
            col("case").alias(self.key),
            "step_count",
            "n_unusual",
            cost.alias("cost"),
            (1 - cost / (col("step_count") + min_trace_length)).alias("fitness"),
        )


def discover_reference_process(
    log: ProcessLog, min_share: float = 0.05
) -> ReferenceProcess:
    """Build a reference process from the transitions that occur in at least ``min_share`` of the cases.

    Null is treated as a distinct activity. The number of transitions kept is at most ``1 / min_share`` times the
    average number of distinct transitions per case.
    """
    if not 0 < min_share <= 1:
        raise ValueError("the share of cases must lie above 0, and at most at 1")

    def to_node(activity: Column) -> Column:
        return coalesce(concat(lit(_MARK), activity.cast("string")), lit(_NO_LABEL))

    spec, ordered = log.spec, order_case_steps(log)
    step_cols = {
        "_step": ordered.position(),
        "_size": ordered.size(),
        "_before": ordered.previous(spec.activity),
    }
    steps = materialize(
        ordered.with_columns(step_cols, lookup=log.case_lookup()).select(
            column(spec.case).alias("case"),
            col("_step").alias("step"),
            col("_size").alias("step_count"),
            when(col("_step") > 1, to_node(col("_before")))
            .otherwise(_START)
            .alias("source"),
            to_node(column(spec.activity)).alias("target"),
        )
    )
    end_edges = steps.filter(col("step") == col("step_count")).select(
        "case", "target", lit(_END)
    )
    edge_counts = (
        steps.select("case", "source", "target")
        .union(end_edges)
        .distinct()
        .groupBy("source", "target")
        .count()
    )
    frequent_edges = edge_counts.filter(
        col("count") >= math.ceil(Fraction(str(min_share)) * end_edges.count())
    )
    return ReferenceProcess(
        spec.case,
        steps,
        materialize(frequent_edges.withColumnRenamed("count", "n_cases")),
    )


def _shortest_path_lengths(adjacency: np.ndarray) -> np.ndarray:
    """Compute all-pairs shortest path lengths with Floyd-Warshall. Every path has at least one edge."""
    distances = np.where(adjacency, 1, np.inf)
    for via in range(len(distances)):
        distances = np.minimum(distances, distances[:, [via]] + distances[via])
    return distances


def _align_segments(
    steps: DataFrame, nodes: Sequence[str], insert_costs: np.ndarray, stretch_steps: int
) -> DataFrame:
    """Compute the non-conforming transition count and flattened ``costs`` matrix of each segment (``stretch``).

    A case's first segment has costs from the start state only; later segments have costs between all pairs of states.
    """

    def align(traces: pa.Array, segment_ids: pa.Array) -> pa.Array:
        n_sources = np.where(segment_ids.to_numpy() == 0, 1, len(insert_costs))
        costs = _compute_alignment_costs(
            traces.flatten().to_numpy(),
            traces.value_lengths().to_numpy(),
            n_sources,
            insert_costs,
        )
        offsets = np.append(0, np.cumsum(n_sources) * len(insert_costs)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, costs.ravel())

    # array_position is 1-based and returns 0 for an activity that is not in the reference process.
    source, target = (
        array_position(lit(nodes), col(name)).cast("int")
        for name in ("source", "target")
    )
    width = len(nodes) + 1
    is_deviation = array_literal(
        np.pad(insert_costs != 0, (1, 0), constant_values=1).ravel() * 1, "int"
    )
    end_deviation = when(
        col("step") == col("step_count"), is_deviation[target * width + len(nodes)]
    ).otherwise(0)
    segments = steps.groupBy(
        "case", "step_count", floor((col("step") - 1) / stretch_steps).alias("stretch")
    ).agg(
        F.sum(is_deviation[source * width + target] + end_deviation).alias("n_unusual"),
        _collect_ordered("step", greatest(target - 1, lit(0))).alias("path"),
    )
    return segments.withColumn(
        "costs", arrow_udf(align, "array<double>")("path", "stretch")
    ).drop("path")


def _compute_alignment_costs(
    codes: np.ndarray,
    lengths: np.ndarray,
    n_sources: np.ndarray,
    insert_costs: np.ndarray,
) -> np.ndarray:
    """Compute alignment costs for a batch of traces, starting each from the first ``n_sources`` states.

    Activities that must be deleted are encoded as the start node. Costs are tracked relative to deleting every
    activity, so each activity only updates the state reached by keeping it.
    """
    trace_ids = np.repeat(np.arange(len(lengths)), n_sources)
    rows = np.arange(len(trace_ids))
    starts = (np.cumsum(lengths) - lengths)[trace_ids]
    deltas = np.full((len(trace_ids), len(insert_costs)), np.inf)
    deltas[rows, rows - (np.cumsum(n_sources) - n_sources)[trace_ids]] = 0
    for step in range(lengths.max(initial=0)):
        rows = rows[lengths[trace_ids[rows]] > step]
        states = codes[starts[rows] + step]
        deltas[rows, states] = np.minimum(
            deltas[rows, states],
            (deltas[rows] + insert_costs.T[states]).min(axis=1) - 1,
        )
    return deltas + lengths[trace_ids, None]


def _merge_segments(segments: DataFrame, n_states: int, fan_in: int) -> DataFrame:
    """Tree-reduce the segments of each multi-segment case with the min-plus product, leaving one row per case."""

    def min_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            (left.reshape(-1, n_states, 1) + right.reshape(n_states, n_states))
            .min(axis=1)
            .ravel()
        )

    def merge_costs(groups: pa.Array) -> pa.Array:
        products = [
            reduce(min_plus, (costs.values.to_numpy() for costs in group.values))
            for group in groups
        ]
        return pa.array(products, pa.list_(pa.float64()))

    segments = materialize(segments)
    is_long = col("step_count") > fan_in
    long_cases = segments.filter(is_long)
    span = fan_in
    max_steps = segments.agg(F.max("step_count")).first()[0] or 0
    while span < max_steps:
        groups = long_cases.groupBy(
            "case", "step_count", floor(col("stretch") / fan_in).alias("stretch")
        )
        long_cases = groups.agg(
            F.sum("n_unusual").alias("n_unusual"),
            _collect_ordered("stretch", col("costs")).alias("costs"),
        )
        long_cases = long_cases.withColumn(
            "costs", arrow_udf(merge_costs, "array<double>")("costs")
        )
        span = span * fan_in
    return segments.filter(~is_long).unionByName(long_cases)


def _collect_ordered(order_col: str, value: Column) -> Column:
    return sort_array(collect_list(struct(order_col, value.alias("value"))))["value"]
