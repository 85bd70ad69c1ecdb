"""Connected components of a graph of document ids, by hooking and pointer jumping (Liu and Tarjan, 2019)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from caseflow.llm.salting import SaltingPlan
from caseflow.runtime import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Given edges (``doc_id``, ``linked_id``), map each id to the smallest id in its connected component.

    The smallest id of a component has no output row. Each iteration halves the depth of all trees and never increases
    the edge count. Iterations are materialized to truncate the lineage, and joins are salted to spread the edges of
    high-degree nodes across tasks.
    """
    high, low, parent, grandparent = map(col, ("high", "low", "parent", "grandparent"))
    edges = materialize(_normalize_edges(links, col("doc_id"), col("linked_id")))
    while not _has_converged(nodes := materialize(_summarize_nodes(edges))):
        salting_plan = SaltingPlan.of(nodes, ["node"])
        parents = nodes.filter(parent.isNotNull()).select("node", "parent")
        edges_with_parents = salting_plan.join(
            edges, parents.toDF("high", "parent"), ["high"]
        )
        edges_with_parents = salting_plan.join(
            edges_with_parents, parents.toDF("low", "grandparent"), ["low"], "left"
        )
        # Redirect each node's parent edge to its grandparent. Move every other edge to the parents of its endpoints.
        new_endpoint = when(low == parent, high).otherwise(parent)
        edges = materialize(
            _normalize_edges(
                edges_with_parents, new_endpoint, coalesce(grandparent, low)
            )
        )
    return edges.select(high.alias("doc_id"), low.alias("linked_id"))


def _summarize_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its degree (``size``) and its smallest lower-id neighbour (``parent``), if any."""
    endpoints = edges.select(
        stack(lit(2), "high", "low", "low", lit(None)).alias("node", "lower")
    )
    return endpoints.groupBy("node").agg(
        F.min("lower").alias("parent"), count("*").alias("size")
    )


def _has_converged(nodes: DataFrame) -> bool:
    """Check that every component is a star around its smallest id, i.e. no node with a parent has a second edge."""
    return nodes.filter(col("parent").isNotNull() & (col("size") > 1)).isEmpty()


def _normalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    return df.filter(src != dst).select(*endpoints).distinct()
