"""Label vocabularies and one-hot encoding, backed by DataFrames to support high-cardinality columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, lit, map_from_arrays, when

from caseflow.features.kinds import CATEGORY, NUMERIC, unpivot_attributes, cast_label
from caseflow.functions.columns import column, require_columns
from caseflow.functions.numbers import finite_or_zero
from caseflow.operators.ordering import OrderedGroups
from caseflow.operators.skew import lookup_join
from caseflow.runtime import local_table, materialize

# One-hot indicator features are named <column>_oh_<label>.
INDICATOR_INFIX = "_oh_"

CATALOGUE_SCHEMA = "column_name string, label string, feature string, position bigint"


@dataclass(frozen=True)
class Catalogue:
    """Labels and features for a set of attributes. Feature positions are 1-based, ordered by column and then label.

    Attributes:
        entries: One row per ``column_name`` and ``label``, with its ``feature`` and ``position``. ``label`` is null
            for numeric columns; ``feature`` and ``position`` are null for baseline labels.
        kinds: Kind of each attribute, in column order.
        n_labels: Number of labels per attribute.
    """

    entries: DataFrame
    kinds: Mapping[str, str]
    n_labels: Mapping[str, int]

    @property
    def features(self) -> DataFrame:
        """The entries that map to a feature, which excludes baseline labels."""
        return self.entries.filter(col("position").isNotNull())

    @property
    def widths(self) -> dict[str, int]:
        """The number of features per attribute."""
        return _count_features_per_column(self.kinds, self.n_labels)

    @property
    def width(self) -> int:
        """The total number of features."""
        return sum(self.widths.values())

    def look_up(
        self, df: DataFrame, value_col: str
    ) -> tuple[DataFrame, dict[str, str]]:
        """Left-join ``value_col`` from the entries onto ``df`` for each non-numeric attribute.

        Returns the joined DataFrame and a mapping from attribute to output column name. Unseen labels yield null.
        Small vocabularies are broadcast in full; for large ones, only the frequent labels are broadcast.
        """
        require_columns(df, self.kinds, "case table")
        output_cols, schema = {}, df.schema
        for name, kind in self.kinds.items():
            if kind != NUMERIC:
                output_cols[name] = f"_{value_col}_{len(output_cols)}"
                lookup_df = self.entries.filter(col("column_name") == name).select(
                    "label", value_col
                )
                keyed_df = df.withColumn("_label", cast_label(schema[name], kind))
                n_labels = self.n_labels.get(name, 0)
                df = lookup_join(
                    keyed_df,
                    lookup_df.toDF("_label", output_cols[name]),
                    ["_label"],
                    "left",
                    lookup_rows=n_labels,
                )
        return df.drop("_label"), output_cols


def count_labels(df: DataFrame, key: str, kinds: Mapping[str, str]) -> DataFrame:
    """Count the rows per ``column_name`` and ``label``, for all non-numeric columns in one pass."""
    label_kinds = {name: kind for name, kind in kinds.items() if kind != NUMERIC}
    if not label_kinds:
        return local_table(
            df.sparkSession, [], "column_name string, label string, n_cases bigint"
        )
    return (
        unpivot_attributes(df, key, label_kinds)
        .groupBy("column_name", "label")
        .agg(count("*").alias("n_cases"))
    )


def build_vocabulary(df: DataFrame, key: str, kinds: Mapping[str, str]) -> DataFrame:
    """Index each column's labels in code-point order. The last label is the baseline and gets no indicator."""
    label_groups = OrderedGroups(
        materialize(count_labels(df, key, kinds)), ["column_name"], ["label"]
    )
    indexed_df = label_groups.with_columns(
        {"label_no": label_groups.position(), "n_labels": label_groups.size()}
    )
    is_baseline = col("label_no") == col("n_labels")
    return indexed_df.select(
        "column_name", "label", "label_no", "n_cases", is_baseline.alias("is_baseline")
    )


def build_catalogue(df: DataFrame, key: str, kinds: Mapping[str, str]) -> Catalogue:
    """Build a catalogue with one feature per numeric column and one per non-baseline label."""
    vocabulary_df = materialize(build_vocabulary(df, key, kinds))
    n_labels = dict(vocabulary_df.groupBy("column_name").count().collect())
    offsets = dict(
        zip(
            kinds,
            accumulate(_count_features_per_column(kinds, n_labels).values(), initial=0),
            strict=False,
        )
    )
    numeric_rows = [
        (name, None, name, offsets[name] + 1)
        for name, kind in kinds.items()
        if kind == NUMERIC
    ]
    is_feature = ~col("is_baseline")
    labels_df = vocabulary_df.select(
        "column_name",
        "label",
        when(is_feature, concat("column_name", lit(INDICATOR_INFIX), "label")).alias(
            "feature"
        ),
        when(is_feature, _lookup_by_column(offsets) + col("label_no")).alias(
            "position"
        ),
    )
    return Catalogue(
        labels_df.union(local_table(df.sparkSession, numeric_rows, CATALOGUE_SCHEMA)),
        dict(kinds),
        n_labels,
    )


def encode_cells(
    df: DataFrame, key: str, kinds: Mapping[str, str], catalogue: Catalogue
) -> DataFrame:
    """Return ``feature``, ``position`` and ``value`` per row and attribute. Baseline labels have a null feature."""
    long_df = unpivot_attributes(df, key, kinds)
    join_keys = ["column_name", "label"]
    joined_df = lookup_join(
        long_df,
        catalogue.features,
        join_keys,
        "left",
        match_nulls=True,
        lookup_rows=catalogue.width,
    )
    indicator = col("feature").isNotNull().cast("double")
    value = when(col("kind") == NUMERIC, finite_or_zero(col("number"))).otherwise(
        indicator
    )
    return joined_df.select(
        column(key), "column_name", "feature", "position", value.alias("value")
    )


def one_hot_encode(df: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """Return the active indicator, if any, and the total encoding ``width`` for each row and categorical column."""
    kinds = dict.fromkeys(names, CATEGORY)
    catalogue = build_catalogue(df, key, kinds)
    encoded_df = encode_cells(df, key, kinds, catalogue).drop("value")
    return encoded_df.withColumn("width", lit(catalogue.width).cast("long"))


def _count_features_per_column(
    kinds: Mapping[str, str], n_labels: Mapping[str, int]
) -> dict[str, int]:
    return {
        name: 1 if kind == NUMERIC else max(n_labels.get(name, 0) - 1, 0)
        for name, kind in kinds.items()
    }


def _lookup_by_column(mapping: Mapping[str, int]) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[
        col("column_name")
    ]
