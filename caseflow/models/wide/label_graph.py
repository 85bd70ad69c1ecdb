"""The label co-occurrence graph, which is the sparse part of the Gram matrix X^T X.

Spark sums the products of columns that are non-zero in the same row. Columns that co-occur with a large share of all
others, such as months and channels, are *hubs* and move to the dense border. Once hubs are removed, the labels of a
single attribute have no edges, and those of nested attributes form trees. Crossed attributes can have as many edges as
there are rows. Those edges are never collected to the driver: multiplying by them takes one pass over the rows.

If there are many edges and only one high-cardinality attribute, no hubs are selected and all edges are stored as
``BipartiteLinks``.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    struct,
    when,
)

from caseflow.features.matrix import explode_entry_pairs
from caseflow.functions.columns import array_literal
from caseflow.models.wide.conjugate_gradients import LinearOperator
from caseflow.models.wide.crossing import BipartiteLinks
from caseflow.models.wide.entries import CooMatrix
from caseflow.operators.sums import add_up
from caseflow.runtime import materialize


@dataclass(frozen=True)
class Budget:
    """Limits on the data held in driver memory. They affect the execution strategy, never the result.

    Attributes:
        hubs: Maximum number of labels moved to the dense border. Each stores one value per remaining label.
        links_per_label: Average number of edges collected per label.
        spare_links: Number of additional edges allowed if that lets all edges be collected.
        pivot_links: Maximum degree at which a label is eliminated, since elimination connects all its neighbours.
        dense_core: Maximum number of labels in a remaining component that is solved as a dense matrix.
        crossing_links: Maximum number of bipartite edges collected to avoid distributed passes over them.
    """

    hubs: int = 256
    links_per_label: int = 4
    spare_links: int = 2**17
    pivot_links: int = 32
    dense_core: int = 2048
    crossing_links: int = 2**22


DEFAULT_BUDGET = Budget()


@dataclass(frozen=True)
class LabelGraph:
    """The Gram matrix of the label columns, indexed from 0.

    Attributes:
        diagonal: Each label's sum of squares.
        links: The off-diagonal entries collected to the driver, upper triangle only.
        remote_weights: Per label, an upper bound on the sum of absolute weights of its uncollected edges.
        multiply_remote: Multiplies by the uncollected edges in one pass over the rows.
        crossing: The uncollected edges, if there are no others and only one attribute has high cardinality.
    """

    diagonal: np.ndarray
    links: CooMatrix
    remote_weights: np.ndarray
    multiply_remote: LinearOperator | None = None
    crossing: BipartiteLinks | None = None

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the full label Gram matrix by ``vectors``."""
        product = self.diagonal[:, None] * vectors
        product += self.links.times(
            vectors, len(vectors)
        ) + self.links.transposed.times(vectors, len(vectors))
        return (
            product + self.multiply_remote(vectors)
            if vectors[self.remote_weights > 0].any()
            else product
        )

    def inner_products(self, vectors: np.ndarray) -> np.ndarray:
        """Return ``vectors.T @ G @ vectors``, where G is the label Gram matrix."""
        if not self.crossing:
            return vectors.T @ self.times(vectors)
        return vectors.T @ (
            self.diagonal[:, None] * vectors
        ) + self.crossing.inner_products(vectors)

    def among(self, keep: np.ndarray, budget: Budget) -> Self:
        """Return a graph for repeated products over the labels in the ``keep`` mask; other edges may be omitted."""
        if not self.crossing:
            return self
        bipartite = self.crossing.among(keep, budget.crossing_links)
        return replace(self, multiply_remote=bipartite.times, crossing=bipartite)


def find_labels(
    rows: DataFrame, is_candidate: np.ndarray, budget: Budget
) -> tuple[np.ndarray, LabelGraph, np.ndarray]:
    """Select labels from the candidates; return their mask, their graph and their cross products with the border."""
    n_columns = len(is_candidate)
    product_sum = F.sum(col("value_a") * col("value_b")).alias("product")
    gram_df = materialize(
        explode_entry_pairs(rows).groupBy("index_a", "index_b").agg(product_sum)
    )
    if leaves := _find_leaves(gram_df, is_candidate, budget):
        return is_candidate, *_build_bipartite_graph(
            gram_df, is_candidate, leaves, budget
        )
    degrees, weights = _count_links(gram_df, is_candidate)
    is_label = is_candidate & ~_find_hubs(degrees, budget)
    is_remote = np.zeros(n_columns, bool)
    max_degree_sum = 2 * (budget.links_per_label * n_columns + budget.spare_links)
    if degrees[is_label].sum() > max_degree_sum:
        degrees, weights = _count_links(gram_df, is_label)
        is_high_degree = degrees > budget.links_per_label
        is_remote = is_high_degree & (
            degrees.sum() > max_degree_sum and is_high_degree.sum() > budget.dense_core
        )

    to_collect_df = gram_df.filter(
        (_count_selected_endpoints(is_label) > 0) & ~_is_link_among(is_remote)
    )
    entries = CooMatrix(
        *(values.to_numpy() for values in to_collect_df.toArrow().columns)
    )
    n_labels = is_label.sum()
    index_map = np.where(is_label, np.cumsum(is_label), np.cumsum(~is_label)) - 1
    is_label_row = is_label[entries.rows]
    is_label_col = is_label[entries.columns]
    is_diag = entries.rows == entries.columns
    squares = entries[is_diag].renumbered(index_map)
    edges = entries[is_label_row & is_label_col & ~is_diag].renumbered(index_map)
    cross_terms = (
        entries[~is_label_col] + entries[~is_label_row].transposed
    ).renumbered(index_map)
    diagonal = np.zeros(n_labels)
    coupling = np.zeros((n_labels, n_columns - n_labels))
    diagonal[squares.rows], coupling[cross_terms.rows, cross_terms.columns] = (
        squares.values,
        cross_terms.values,
    )
    multiply = partial(
        _multiply_distributed,
        rows,
        np.where(is_remote, index_map, -1),
        diagonal * is_remote[is_label],
    )
    return (
        is_label,
        LabelGraph(diagonal, edges, (weights * is_remote)[is_label], multiply),
        coupling,
    )


def _filter_candidate_links(gram_df: DataFrame, is_candidate: np.ndarray) -> DataFrame:
    index_a = col("index_a")
    index_b = col("index_b")
    border = np.flatnonzero(~is_candidate).tolist()
    return gram_df.filter(
        (index_a < index_b) & ~index_a.isin(border) & ~index_b.isin(border)
    )


def _find_leaves(
    gram_df: DataFrame, is_candidate: np.ndarray, budget: Budget
) -> range | None:
    """Return the longest column range with no internal edges, if there are many edges and few labels outside it."""
    stats = (
        _filter_candidate_links(gram_df, is_candidate)
        .groupBy("index_a")
        .agg(F.min("index_b"), count("*"))
        .toArrow()
    )
    sources, min_neighbours, edge_counts = (
        values.to_numpy() for values in stats.columns
    )
    stops = np.full(len(is_candidate), len(is_candidate))
    prefix_counts = np.append(0, np.cumsum(is_candidate))
    stops[sources] = min_neighbours
    stops = np.minimum.accumulate(stops[::-1])[::-1]
    sizes = prefix_counts[stops] - prefix_counts[:-1]
    if (
        edge_counts.sum() <= budget.spare_links
        or is_candidate.sum() - sizes.max() > budget.dense_core
    ):
        return None
    return range(sizes.argmax(), stops[sizes.argmax()])


def _build_bipartite_graph(
    gram_df: DataFrame, is_candidate: np.ndarray, leaves: range, budget: Budget
) -> tuple[LabelGraph, np.ndarray]:
    """Build the graph of all candidates and their cross products with the border, without collecting leaf edges."""
    index_a = col("index_a")
    index_b = col("index_b")
    index_map = (np.cumsum(is_candidate) - 1).astype(np.int32)
    labels = np.flatnonzero(is_candidate)
    border = np.flatnonzero(~is_candidate).tolist()
    centres = labels[(labels < leaves.start) | (labels >= leaves.stop)]
    from_leaf, to_leaf = (
        endpoint.between(leaves.start, leaves.stop - 1)
        for endpoint in (index_a, index_b)
    )

    def reindex_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.append(0, np.cumsum(batch["indices"].value_lengths())).astype(
                np.int32
            )
            centre_indices = np.searchsorted(
                centres, batch["indices"].flatten().to_numpy()
            ).astype(np.int32)
            indices = batch["leaf"].to_numpy()
            leaf_indices = (indices - np.searchsorted(border, indices)).astype(np.int32)
            arrays = (
                leaf_indices,
                pa.ListArray.from_arrays(offsets, centre_indices),
                batch["values"],
            )
            yield pa.record_batch(list(arrays), names=["leaf", "indices", "values"])

    def sum_by_label(rows: DataFrame, label_col: Column) -> np.ndarray:
        indices, values = (
            column.to_numpy()
            for column in rows.select(label_col, "product").toArrow().columns
        )
        return np.bincount(indices, values, len(is_candidate))[is_candidate].astype(
            float
        )

    edges_df = _filter_candidate_links(gram_df, is_candidate)
    leaf = when(from_leaf, index_a).otherwise(index_b)
    centre = when(from_leaf, index_b).otherwise(index_a)
    neighbours = collect_list(
        struct(centre.alias("indices"), col("product").alias("values"))
    ).alias("cells")
    adjacency_df = (
        edges_df.filter(from_leaf | to_leaf).groupBy(leaf.alias("leaf")).agg(neighbours)
    )
    adjacency_df = adjacency_df.select("leaf", "cells.indices", "cells.values")
    adjacency_df = materialize(
        adjacency_df.mapInArrow(
            reindex_batches, "leaf int, indices array<int>, values array<double>"
        )
    )
    abs_sum = aggregate("values", lit(0.0), lambda acc, x: acc + F.abs(x))
    leaf_ids, *sums = (
        values.to_numpy()
        for values in adjacency_df.select("leaf", size("values"), abs_sum)
        .toArrow()
        .columns
    )
    degrees, weights = (
        np.bincount(leaf_ids, values, len(labels)).astype(float) for values in sums
    )

    centre_edges = CooMatrix(
        *(
            values.to_numpy()
            for values in edges_df.filter(~from_leaf & ~to_leaf).toArrow().columns
        )
    )
    upper = np.zeros((len(centres), len(centres)))
    upper[
        np.searchsorted(centres, centre_edges.rows),
        np.searchsorted(centres, centre_edges.columns),
    ] = centre_edges.values
    bipartite = BipartiteLinks(
        adjacency_df, index_map[centres], upper + upper.T, degrees
    ).among(degrees > 0, budget.crossing_links)
    weights[bipartite.centres] = bipartite.centre_weights()

    coupling = np.empty((len(labels), len(border)))
    for position, index in enumerate(border):
        border_df = gram_df.filter((index_a == index) | (index_b == index))
        coupling[:, position] = sum_by_label(border_df, index_a + index_b - index)
    diagonal = sum_by_label(gram_df.filter(index_a == index_b), index_a)
    empty_edges = CooMatrix(*np.zeros((2, 0), int), np.zeros(0))
    return (
        LabelGraph(diagonal, empty_edges, weights, bipartite.times, bipartite),
        coupling,
    )


def _count_selected_endpoints(is_selected: np.ndarray) -> Column:
    flags = array_literal(is_selected.astype(int).tolist(), "int")
    return flags[col("index_a")] + flags[col("index_b")]


def _is_link_among(is_selected: np.ndarray) -> Column:
    return (col("index_a") < col("index_b")) & (
        _count_selected_endpoints(is_selected) == 2
    )


def _count_links(gram_df: DataFrame, is_selected: np.ndarray) -> np.ndarray:
    """Return each column's degree and sum of absolute edge weights in the subgraph of selected columns."""
    endpoints_df = gram_df.filter(_is_link_among(is_selected)).select(
        explode(array("index_a", "index_b")), "product"
    )
    indices, *sums = (
        endpoints_df.groupBy("col")
        .agg(count("*"), F.sum(F.abs("product")))
        .toArrow()
        .columns
    )
    stats = np.zeros((2, len(is_selected)))
    stats[:, indices.to_numpy()] = [values.to_numpy() for values in sums]
    return stats


def _find_hubs(degrees: np.ndarray, budget: Budget) -> np.ndarray:
    """Return a mask of the columns whose degree stays high after excluding edges to higher-degree columns."""
    ranks = np.argsort(np.argsort(-degrees, kind="stable"))
    is_hub = (degrees - ranks > budget.pivot_links) & (32 * degrees >= len(degrees))
    if is_hub.sum() <= budget.hubs:
        return is_hub
    return is_hub & (4 * degrees >= len(degrees)) & (ranks < budget.hubs)


def _multiply_distributed(
    rows: DataFrame, numbers: np.ndarray, squares: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Multiply the off-diagonal part of F^T F by ``vectors``, where F holds the columns with ``numbers >= 0``."""

    def accumulate_products(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        entries = CooMatrix.of_batch(batch)
        reindexed = CooMatrix(entries.rows, numbers[entries.columns], entries.values)
        remote = reindexed[reindexed.columns >= 0]
        acc += remote.transposed.times(remote.times(vectors, batch.num_rows), len(acc))

    return (
        add_up(rows, accumulate_products, *vectors.shape) - squares[:, None] * vectors
    )
