"""A tall numeric matrix, stored as a DataFrame with one feature array per row.

Arrays keep query plans small regardless of the number of features. Unlike column names, they also allow
feature names that differ only in case or whitespace.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    struct,
    transform,
    zip_with,
)

from caseflow.functions.columns import (
    array_literal,
    column,
    columns,
    make_unique_names,
    require_columns,
)
from caseflow.functions.numbers import finite_or_zero
from caseflow.runtime import local_table

# Maximum number of values a task densifies at a time (32 MB).
_BLOCK_CELLS = 2**22

# Maximum length of an array literal, because Spark copies and prints literals at every planning step.
_MAX_LITERAL_SIZE = 2**14


@dataclass(frozen=True)
class FeatureMatrix:
    """Feature vectors with optional key and target columns.

    Attributes:
        rows: DataFrame with ``values``, an array of finite doubles. A sparse matrix also has ``indices``, the
            0-based feature index of each value; all other features are 0.
        names: Feature names in index order.
        glossary: Lookup table from ``alias`` to the original ``feature`` name, set when there are too many names to
            collect. In that case, ``names`` holds aliases with the same sort order as the original names.
    """

    rows: DataFrame
    names: tuple[str, ...]
    glossary: DataFrame | None = None

    @classmethod
    def from_columns(
        cls, df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
    ) -> Self:
        """Assemble numeric columns into features, filling nulls with 0 and passing through the ``keep`` columns."""
        require_columns(df, [*names, *keep], "feature table")
        values = array(*(finite_or_zero(column(name).cast("double")) for name in names))
        return cls(
            df.select(*columns(keep), values.cast("array<double>").alias("values")),
            tuple(names),
        )

    @property
    def is_sparse(self) -> bool:
        """Whether rows store only their non-zero features."""
        return "indices" in self.rows.columns

    def with_rows(self, df: DataFrame) -> Self:
        """Return a copy with the same features, backed by a filtered or extended DataFrame."""
        return replace(self, rows=df)

    def restrict(self, names: Sequence[str]) -> Self:
        """Return a sparse matrix with only the given features, reindexed in that order."""
        index_by_name = {name: index for index, name in enumerate(names)}
        new_indices = self._per_cell(
            [index_by_name.get(name, -1) for name in self.names], "int"
        )
        entries = zip_with(new_indices, "values", entry)
        # Exploding a single-element array keeps an unmaterialized encoding in codegen, separate from the
        # higher-order functions above.
        array_cols = [
            name for name in ("indices", "values") if name in self.rows.columns
        ]
        exploded_df = self.rows.withColumn(
            "_arrays", explode(array(struct(*array_cols)))
        )
        df = exploded_df.withColumns(
            {name: col("_arrays")[name] for name in array_cols}
        ).drop("_arrays")
        return type(self)(with_sparse_entries(df, entries), tuple(names), self.glossary)

    def dot(self, weights: Mapping[str, float]) -> Column:
        """Return each row's dot product with ``weights``. Missing weights default to 0."""
        aligned_weights = self._per_cell(
            [weights.get(name, 0.0) for name in self.names], "double"
        )
        products = zip_with(
            aligned_weights, "values", lambda weight, value: weight * value
        )
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    def to_columns(self) -> DataFrame:
        """Expand to one column per feature, resolving name collisions with ``make_unique_names``."""
        passthrough_cols = self.rows.drop("indices", "values").columns
        map_df = self.rows.withColumn(
            "values", map_from_arrays(self._indices(), "values")
        )
        feature_cols = (
            expr(f"coalesce(`values`[{index}], 0D)") for index in range(len(self.names))
        )
        names = self.name_table().toArrow().sort_by("position")["feature"].to_pylist()
        return map_df.select(*columns(passthrough_cols), *feature_cols).toDF(
            *make_unique_names([*passthrough_cols, *names])
        )

    def named(self, df: DataFrame, col_name: str) -> DataFrame:
        """Replace aliases in ``col_name`` with the original feature names, leaving other values unchanged."""
        if self.glossary is None:
            return df
        alias_df = self.glossary.select(
            col("alias").alias(col_name), col("feature").alias("_real")
        ).hint("merge")
        return (
            df.join(alias_df, col_name, "left")
            .withColumn(col_name, coalesce("_real", col_name))
            .select(df.columns)
        )

    def name_table(self) -> DataFrame:
        """Return a DataFrame of original feature names with their 1-based ``position`` (index + 1)."""
        rows = [(name, position) for position, name in enumerate(self.names, start=1)]
        return self.named(
            local_table(
                self.rows.sparkSession, rows, "feature string, position bigint"
            ),
            "feature",
        )

    def numeric_columns(self, targets: Sequence[str]) -> list[Column]:
        """Return the target and feature columns that ``iter_dense_blocks`` expects."""
        targets_col = array(*columns(targets)).cast("array<double>").alias("targets")
        return [
            targets_col,
            col("values"),
            *([col("indices")] if self.is_sparse else []),
        ]

    def _per_cell(self, lookup_values: Sequence[float], element_type: str) -> Column:
        """Map each row's feature indices to an ``int`` or ``double`` array of the matching ``lookup_values``."""
        if len(lookup_values) <= _MAX_LITERAL_SIZE:
            literal = array_literal(lookup_values, element_type)
            return transform(self._indices(), lambda index: literal[index])
        lookup = np.array(lookup_values, np.int32 if element_type == "int" else float)

        def gather_values(indices: pa.Array) -> pa.Array:
            offsets = np.append(
                0, np.cumsum(indices.value_lengths().fill_null(0))
            ).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, lookup[indices.flatten().to_numpy()], mask=indices.is_null()
            )

        return arrow_udf(gather_values, f"array<{element_type}>")(self._indices())

    def _indices(self) -> Column:
        return (
            col("indices")
            if self.is_sparse
            else transform("values", lambda _, index: index)
        )


def entry(index: Column, value: Column) -> Column:
    """Build the (index, value) struct for one sparse vector entry."""
    return struct(index.cast("int").alias("index"), value.cast("double").alias("value"))


def with_sparse_entries(df: DataFrame, entries: Column) -> DataFrame:
    """Set ``indices`` and ``values`` from an array of entries, skipping zeros and null or negative indices."""
    valid_entries = F.filter(entries, lambda x: (x["index"] >= 0) & (x["value"] != 0))
    sparse_cols = {"indices": col("_entries.index"), "values": col("_entries.value")}
    return (
        df.withColumn("_entries", valid_entries)
        .withColumns(sparse_cols)
        .drop("_entries")
    )


def explode_entry_pairs(df: DataFrame) -> DataFrame:
    """Explode each sparse row into all pairs of non-zero entries with ``index_a <= index_b``, including self-pairs."""
    entries_df = df.select(arrays_zip("indices", "values").alias("cells"))
    exploded_df = entries_df.select(
        "cells", inline("cells").alias("index_a", "value_a")
    )
    pairs_df = exploded_df.select(
        "index_a", "value_a", inline("cells").alias("index_b", "value_b")
    )
    return pairs_df.filter(col("index_a") <= col("index_b"))


def iter_dense_blocks(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """Split an Arrow batch of ``numeric_columns`` into dense blocks with columns ``[1, features..., targets...]``."""
    block_rows = max(_BLOCK_CELLS // (width + 1), 1)
    return (
        _to_dense_block(batch.slice(start, block_rows), width)
        for start in range(0, batch.num_rows, block_rows)
    )


def _to_dense_block(batch: pa.RecordBatch, width: int) -> np.ndarray:
    n_rows = batch.num_rows
    targets = batch["targets"].flatten().to_numpy().reshape(n_rows, -1)
    values = batch["values"].flatten().to_numpy()
    block = np.zeros((n_rows, 1 + width + targets.shape[1]), order="F")
    block[:, 0] = 1.0
    block[:, 1 + width :] = targets
    if "indices" in batch.schema.names:
        row_indices = np.repeat(
            np.arange(n_rows), batch["indices"].value_lengths().to_numpy()
        )
        block[row_indices, 1 + batch["indices"].flatten().to_numpy()] = values
    else:
        block[:, 1 : 1 + width] = values.reshape(n_rows, width)
    return block
