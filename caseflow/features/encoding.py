"""Encode case attributes or activity counts as numeric design matrices."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count, zip_longest
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    inline,
    lit,
    sort_array,
    when,
)

from caseflow.features.kinds import NUMERIC, cast_label, cast_number
from caseflow.features.matrix import FeatureMatrix, entry, with_sparse_entries
from caseflow.features.vocabulary import (
    CATALOGUE_SCHEMA,
    INDICATOR_INFIX,
    Catalogue,
    build_catalogue,
    count_labels,
)
from caseflow.functions.columns import array_literal, column, columns, require_columns
from caseflow.functions.numbers import finite_or_zero
from caseflow.log import LogSpec
from caseflow.operators.ordering import add_row_number
from caseflow.operators.skew import MAX_SLICES, lookup_join
from caseflow.runtime import local_table, materialize

# Activity count features are named cnt_<label>.
COUNT_PREFIX = "cnt_"

# Up to this many labels are matched against an array literal. Larger vocabularies use a hash join.
_MAX_INLINE_LABELS = 32

# Maximum number of labels to collect to the driver for a model. Beyond it, labels stay in DataFrames
# and features are referred to by generated aliases.
MAX_COLLECTED_LABELS = 256
_ALIAS_FORMAT = "f%012d"


@dataclass(frozen=True)
class AttributeEncoding:
    """Encoding of a single attribute: its kind and all its labels in code-point order."""

    name: str
    kind: str
    labels: tuple[str, ...] = ()

    @property
    def features(self) -> list[str]:
        """Feature names: the attribute name if numeric, otherwise one indicator per label except the last."""
        if self.kind == NUMERIC:
            return [self.name]
        return [f"{self.name}{INDICATOR_INFIX}{label}" for label in self.labels[:-1]]

    def number(self, df: DataFrame) -> Column:
        """Cast a numeric attribute to double, replacing missing, unparseable and non-finite values with 0."""
        return finite_or_zero(cast_number(df.schema[self.name]))


@dataclass(frozen=True)
class Encoding:
    """A fitted encoder whose attribute kinds and labels are fixed at fit time."""

    attributes: tuple[AttributeEncoding, ...]

    @classmethod
    def learn(cls, df: DataFrame, key: str, kinds: Mapping[str, str]) -> Self:
        """Fit by collecting all labels in ``df``. For high-cardinality attributes, use ``encode_cases``."""
        return cls.of_labels(
            kinds, count_labels(df, key, kinds).select("column_name", "label").collect()
        )

    @classmethod
    def of_labels(
        cls, kinds: Mapping[str, str], labels: Sequence[tuple[str, str]]
    ) -> Self:
        """Build an encoding from attribute kinds and (column, label) pairs."""
        labels_by_col = {
            name: tuple(sorted(label for col_name, label in labels if col_name == name))
            for name in kinds
        }
        return cls(
            tuple(
                AttributeEncoding(name, kind, labels_by_col[name])
                for name, kind in kinds.items()
            )
        )

    @property
    def features(self) -> tuple[str, ...]:
        """All feature names, ordered by attribute and then by label."""
        return tuple(
            feature for attribute in self.attributes for feature in attribute.features
        )

    def catalogue(self, spark: SparkSession) -> Catalogue:
        """Convert this encoding to a DataFrame-backed ``Catalogue``."""
        entries, positions = [], count(1)
        for attribute in self.attributes:
            for label, feature in zip_longest(attribute.labels, attribute.features):
                entries.append(
                    (
                        attribute.name,
                        label,
                        feature,
                        None if feature is None else next(positions),
                    )
                )
        return Catalogue(
            local_table(spark, entries, CATALOGUE_SCHEMA),
            {attribute.name: attribute.kind for attribute in self.attributes},
            {attribute.name: len(attribute.labels) for attribute in self.attributes},
        )

    def number_labels(self, df: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
        """Return the DataFrame and a 1-based label index for each non-numeric attribute; unseen labels map to 0."""
        require_columns(
            df, [attribute.name for attribute in self.attributes], "case table"
        )
        index_cols, schema = {}, df.schema
        for attribute in self.attributes:
            if attribute.kind != NUMERIC:
                label = cast_label(schema[attribute.name], attribute.kind)
                df, index_cols[attribute.name] = _index_labels(
                    df, label, attribute.labels, f"_label_{len(index_cols)}"
                )
        return df, index_cols

    def encode(self, df: DataFrame, keep: Sequence[str]) -> FeatureMatrix:
        """Encode any DataFrame that has these attributes. Unseen labels produce all-zero indicators."""
        df, index_cols = self.number_labels(df)
        entries, offset = [], 0
        for attribute in self.attributes:
            width = len(attribute.features)
            if attribute.kind == NUMERIC:
                entries.append(_numeric_entry(offset, attribute.number(df)))
            else:
                feature_indices = array_literal(
                    [-1, *range(offset, offset + width), -1], "int"
                )
                entries.append(
                    _indicator_entry(feature_indices[index_cols[attribute.name]])
                )
            offset += width
        return FeatureMatrix(_build_sparse_rows(df, keep, entries), self.features)


@dataclass(frozen=True)
class DesignMatrix:
    """A sparse design matrix that supports any number of features.

    Attributes:
        rows: One row per case: the key, any passthrough columns, and non-zero features as ``indices`` and ``values``.
        features: One row per ``feature``, with its 1-based ``position`` (index + 1).
        width: Number of features.
    """

    rows: DataFrame
    features: DataFrame
    width: int

    @classmethod
    def of(cls, matrix: FeatureMatrix) -> Self:
        """Convert a sparse ``FeatureMatrix``, storing its feature names in a DataFrame."""
        return cls(matrix.rows, matrix.name_table(), len(matrix.names))

    def cells(self) -> DataFrame:
        """Return one row per non-zero entry, with the case columns, ``feature``, ``position`` and ``value``."""
        case_cols = columns(self.rows.drop("indices", "values").columns)
        entries_df = self.rows.select(
            *case_cols, inline(arrays_zip("indices", "values"))
        ).select(
            *case_cols,
            (col("indices") + 1).alias("position"),
            col("values").alias("value"),
        )
        joined_df = lookup_join(
            entries_df, self.features, ["position"], lookup_rows=self.width
        )
        return joined_df.select(*case_cols, "feature", "position", "value")


def build_design_matrix(
    cases: DataFrame,
    key: str,
    kinds: Mapping[str, str],
    keep: Sequence[str] = (),
    max_collected: int = MAX_SLICES,
) -> DesignMatrix:
    """Encode materialized cases. Small vocabularies are applied without a shuffle; larger ones are joined."""
    labels = (
        count_labels(cases, key, kinds)
        .select("column_name", "label")
        .take(max_collected + 1)
    )
    if len(labels) <= max_collected:
        return DesignMatrix.of(
            Encoding.of_labels(kinds, labels).encode(cases, [key, *keep])
        )
    catalogue = build_catalogue(cases, key, kinds)
    encoded_df = _join_features(cases, catalogue, [key, *keep])
    return DesignMatrix(
        encoded_df, catalogue.features.select("feature", "position"), catalogue.width
    )


def encode_cases(
    cases: DataFrame, key: str, kinds: Mapping[str, str], keep: Sequence[str]
) -> tuple[Catalogue, FeatureMatrix]:
    """Fit a vocabulary on materialized cases and encode them for a model, passing through the ``keep`` columns."""
    labels = (
        count_labels(cases, key, kinds)
        .select("column_name", "label")
        .take(MAX_COLLECTED_LABELS + 1)
    )
    if len(labels) <= MAX_COLLECTED_LABELS:
        encoding = Encoding.of_labels(kinds, labels)
        return encoding.catalogue(cases.sparkSession), encoding.encode(cases, keep)
    catalogue = build_catalogue(cases, key, kinds)
    alias_df = _assign_feature_aliases(catalogue.features.select("feature", "position"))
    ranks = (
        alias_df.select("position", "place")
        .toArrow()
        .sort_by("position")["place"]
        .to_pylist()
    )
    aliases = tuple(_ALIAS_FORMAT % rank for rank in ranks)
    return catalogue, FeatureMatrix(
        _join_features(cases, catalogue, keep), aliases, alias_df
    )


def build_activity_count_matrix(
    cases: DataFrame, events: DataFrame, spec: LogSpec
) -> FeatureMatrix:
    """Build a matrix of event counts per case, with one feature per non-null activity that occurs in ``cases``."""
    activity = column(spec.activity).cast("string")
    counts_df = materialize(
        events.filter(activity.isNotNull())
        .groupBy(
            column(spec.case), concat(lit(COUNT_PREFIX), activity).alias("_feature")
        )
        .count()
        .join(cases, spec.case, "left_semi")
    )
    features_df, alias_df = (
        counts_df.select(col("_feature").alias("feature")).distinct(),
        None,
    )
    names = sorted(name for (name,) in features_df.take(MAX_COLLECTED_LABELS + 1))
    if len(names) <= MAX_COLLECTED_LABELS:
        counts_df, position = _index_labels(
            counts_df, col("_feature"), names, "_number"
        )
    else:
        alias_df, position = _assign_feature_aliases(materialize(features_df)), col(
            "_number"
        )
        names = [_ALIAS_FORMAT % rank for rank in range(1, alias_df.count() + 1)]
        positions_df = alias_df.select("feature", "place").toDF("_feature", "_number")
        counts_df = lookup_join(
            counts_df, positions_df, ["_feature"], lookup_rows=len(names)
        )
    entries = collect_list(entry(position - 1, col("count")))
    case_counts_df = counts_df.groupBy(column(spec.case)).agg(
        sort_array(entries).alias("_counts")
    )
    sparse_df = with_sparse_entries(
        cases.join(case_counts_df, spec.case, "left"), coalesce("_counts", array())
    )
    return FeatureMatrix(materialize(sparse_df.drop("_counts")), tuple(names), alias_df)


def _assign_feature_aliases(features_df: DataFrame) -> DataFrame:
    """Rank materialized features by name as ``place``, and add an ``alias`` with the same sort order."""
    ranked_df = add_row_number(features_df, features_df.columns, "place")
    return materialize(
        ranked_df.withColumn("alias", format_string(_ALIAS_FORMAT, "place"))
    )


def _join_features(
    cases: DataFrame, catalogue: Catalogue, keep: Sequence[str]
) -> DataFrame:
    """Encode cases as sparse rows, using one catalogue join per non-numeric attribute."""
    joined_df, position_cols = catalogue.look_up(cases, "position")
    entries, offset = [], 0
    for name, width in catalogue.widths.items():
        if name in position_cols:
            entries.append(
                _indicator_entry(coalesce(col(position_cols[name]) - 1, lit(-1)))
            )
        else:
            entries.append(
                _numeric_entry(offset, finite_or_zero(cast_number(cases.schema[name])))
            )
        offset += width
    return _build_sparse_rows(joined_df, keep, entries)


def _numeric_entry(index: int, value: Column) -> tuple[Column, Column]:
    return when(value != 0, index).otherwise(-1), value


def _indicator_entry(index: Column) -> tuple[Column, Column]:
    return index, (index >= 0).cast("double")


def _build_sparse_rows(
    df: DataFrame, keep: Sequence[str], entries: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Select the ``keep`` columns plus ``indices`` and ``values``, dropping empty entries (index -1, value 0)."""
    # Both arrays reference each cast value. Within one projection, subexpression elimination gives each shared
    # expression its own method, which keeps the generated code small enough for the JVM to compile.
    return df.select(
        *columns(keep),
        array_remove(
            array(*(index for index, _ in entries)).cast("array<int>"), -1
        ).alias("indices"),
        array_remove(
            array(*(value for _, value in entries)).cast("array<double>"), 0.0
        ).alias("values"),
    )


def _index_labels(
    df: DataFrame, label: Column, labels: Sequence[str], index_col: str
) -> tuple[DataFrame, Column]:
    """Return the DataFrame and the 1-based index of ``label`` in ``labels``, or 0 if it is not found.

    The DataFrame gains ``index_col`` only if the lookup requires a join.
    """
    if len(labels) <= _MAX_INLINE_LABELS:
        return df, array_position(lit(list(labels)).cast("array<string>"), label).cast(
            "int"
        )
    lookup_df = local_table(
        df.sparkSession, enumerate(labels, start=1), f"{index_col} int, _label string"
    )
    joined_df = lookup_join(
        df.withColumn("_label", label),
        lookup_df,
        ["_label"],
        "left",
        lookup_rows=len(labels),
    )
    return joined_df.drop("_label"), coalesce(index_col, lit(0))
