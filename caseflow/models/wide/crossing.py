"""Links between the labels of one high-cardinality attribute (the *leaves*) and the few other labels (the *centres*).

Leaves never co-occur, so they can all be eliminated at once, however many centres each is linked to. The link matrix
C is stored in a table with one row per leaf, and every product with C is one pass over that table. Memory use per
task is bounded regardless of the number of leaves.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caseflow.models.wide.entries import CooMatrix, split_into_blocks
from caseflow.models.wide.vectors import (
    to_list_array,
    to_matrix,
    fits_in_task_memory,
    build_vector_table,
)
from caseflow.operators.sums import add_up

# Minimum batch size regardless of vector length, so that the number of passes doesn't grow with the number of leaves.
VECTORS_PER_PASS = 12


@dataclass(frozen=True)
class BipartiteLinks:
    """The link matrix C. Leaf vectors have one entry per label, and centre vectors have one entry per centre.

    Attributes:
        table: One row per ``leaf``, with the ``indices`` of its centres and the matching cross products as ``values``.
        centres: The label indices of the centres.
        between: The centre-to-centre links, as a dense matrix.
        degrees: The number of table entries for each label.
    """

    table: DataFrame | list[pa.RecordBatch]
    centres: np.ndarray
    between: np.ndarray
    degrees: np.ndarray

    def among(self, mask: np.ndarray, max_links: int) -> Self:
        """Collect the links of the labels in ``mask`` to the driver, or return ``self`` if they exceed ``max_links``."""
        n_links = self.degrees[mask].sum()
        if n_links > max_links:
            return self

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (batch.filter(mask[batch["leaf"].to_numpy()]) for batch in batches)

        if not n_links or isinstance(self.table, list):
            return replace(
                self, table=list(filter_batches(self.table if n_links else []))
            )
        return replace(
            self,
            table=self.table.mapInArrow(filter_batches, self.table.schema)
            .toArrow()
            .to_batches(),
        )

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the full symmetric link matrix by ``vectors``, which have one entry per label."""
        product = self.to_leaves(vectors[self.centres])
        product[self.centres] = (
            self.to_centres(vectors) + self.between @ vectors[self.centres]
        )
        return product

    def inner_products(self, vectors: np.ndarray) -> np.ndarray:
        """Compute ``vectors.T @ self.times(vectors)``, using symmetry to halve the number of passes."""
        centre_vectors = vectors[self.centres]
        cross_term = centre_vectors.T @ self.to_centres(vectors)
        return (
            cross_term + cross_term.T + centre_vectors.T @ self.between @ centre_vectors
        )

    def to_centres(self, vectors: np.ndarray) -> np.ndarray:
        """Compute ``C.T @ vectors``."""
        product = np.zeros((len(self.centres), vectors.shape[1]))
        for block in self._passes(vectors):
            product[:, block] = self._add_up(
                lambda links, leaf_values: links.T @ leaf_values,
                vectors[:, block],
                len(block),
            )
        return product

    def to_leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Compute ``C @ vectors``."""
        product = np.zeros((len(self.degrees), vectors.shape[1]))
        for block in self._passes(vectors):
            product[:, block] = self._per_leaf(
                lambda links, block_vectors=vectors[:, block]: links @ block_vectors,
                len(block),
            )
        return product

    def weighted_products(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``C.T @ diag(weights) @ C``."""
        return self._add_up(
            lambda links, leaf_weights: links.T @ (leaf_weights * links),
            weights[:, None],
            len(self.centres),
        )

    def quadratic_forms(self, matrix: np.ndarray) -> np.ndarray:
        """Compute the diagonal of ``C @ matrix @ C.T``."""
        return self._per_leaf(
            lambda links: np.einsum("ij,ij->i", links @ matrix, links)[:, None], 1
        )[:, 0]

    def centre_weights(self) -> np.ndarray:
        """Return the sum of absolute link values for each centre."""
        empty_vectors = np.zeros((len(self.degrees), 0))
        leaf_link_sums = self._add_up(
            lambda links, _: np.abs(links).sum(axis=0)[:, None], empty_vectors, 1
        )[:, 0]
        return leaf_link_sums + np.abs(self.between).sum(axis=0)

    def _passes(self, vectors: np.ndarray) -> list[np.ndarray]:
        return split_into_blocks(
            np.flatnonzero(vectors.any(axis=0)), len(self.degrees), VECTORS_PER_PASS
        )

    def _add_up(self, term_fn: Callable, vectors: np.ndarray, width: int) -> np.ndarray:
        """Sum ``term_fn`` over blocks of leaves, giving ``width`` values per centre.

        ``term_fn`` receives each block's links and the matching rows of ``vectors``.
        """
        n_centres, table, closure_vectors = len(self.centres), self.table, vectors
        if not isinstance(table, list) and not fits_in_task_memory(vectors):
            table, closure_vectors = (
                table.join(
                    build_vector_table(table.sparkSession, vectors, "leaf").hint(
                        "merge"
                    ),
                    "leaf",
                ),
                None,
            )

        def accumulate_batch(batch: pa.RecordBatch, total: np.ndarray) -> None:
            for chunk, links in _iter_dense_link_blocks([batch], n_centres):
                leaf_values = (
                    to_matrix(chunk["vector"], -1)
                    if closure_vectors is None
                    else closure_vectors[chunk["leaf"].to_numpy()]
                )
                total += term_fn(links, leaf_values)

        if not isinstance(table, list):
            return add_up(table, accumulate_batch, n_centres, width)
        total = np.zeros((n_centres, width))
        for batch in table:
            accumulate_batch(batch, total)
        return total

    def _per_leaf(
        self, map_fn: Callable[[np.ndarray], np.ndarray], width: int
    ) -> np.ndarray:
        """Map each leaf's links to ``width`` values. Each task returns results only for the leaves in its partition."""
        n_centres = len(self.centres)
        result = np.zeros((len(self.degrees), width))

        def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk, links in _iter_dense_link_blocks(batches, n_centres):
                yield pa.record_batch(
                    {"leaf": chunk["leaf"], "vector": to_list_array(map_fn(links))}
                )

        if isinstance(self.table, list):
            result_batches = map_batches(self.table)
        else:
            result_batches = (
                self.table.mapInArrow(map_batches, "leaf int, vector array<double>")
                .toArrow()
                .to_batches()
            )
        for batch in result_batches:
            result[batch["leaf"].to_numpy()] = to_matrix(batch["vector"], width)
        return result


def _iter_dense_link_blocks(
    batches: Iterable[pa.RecordBatch], n_centres: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield bounded-size slices of the batches, each with its links as a dense matrix."""
    for batch in batches:
        for block in split_into_blocks(np.arange(batch.num_rows), n_centres):
            chunk = batch.slice(block[0], len(block))
            links = np.zeros((len(block), n_centres))
            entries = CooMatrix.of_batch(chunk)
            links[entries.rows, entries.columns] = entries.values
            yield chunk, links
