"""Tests for attribute kind inference, feature encoding and feature matrices."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, format_string, when

from caseflow.features.encoding import (
    Encoding,
    build_activity_count_matrix,
    build_design_matrix,
)
from caseflow.features.kinds import infer_kinds
from caseflow.features.matrix import FeatureMatrix
from caseflow.models.scoring import ScoringModel
from caseflow.operators.cohorts import Target
from caseflow.plans.analysis import (
    AnalysisSpec,
    analyse_cases,
    publish_results,
    read_reduced_table,
)
from caseflow.queries.invoices import LOG_SPEC, distinct_cases
from caseflow.runtime import local_table, materialize
from tests.support import as_if_huge, to_sorted_tuples

SCHEMA = "key int, `a.b` string, amount string, due string, same string"


@pytest.fixture
def cases(spark):
    rows = [
        (1, "b", "10.2", "2024-03-05", "x"),
        (2, "B", None, "04/01/2024", "x"),
        (3, None, "5.5", None, "x"),
    ]
    return local_table(spark, rows, SCHEMA)


def test_single_unparseable_value_makes_column_categorical(spark):
    rows = [
        ("2021", "12", "2024-03-05", "2024-03-05", None, None, True),
        ("66", "1d", None, "", None, None, False),
    ]
    df = local_table(
        spark,
        rows,
        "a string, b string, c string, d string, e string, f double, g boolean",
    )
    expected_kinds = [
        "numeric",
        "category",
        "month",
        "category",
        "category",
        "numeric",
        "category",
    ]
    assert list(infer_kinds(df, df.columns).values()) == expected_kinds
    assert infer_kinds(df, ["b", "a"], known={"a": "category"}) == {
        "b": "category",
        "a": "category",
    }


def test_rejects_nested_columns(cases):
    with pytest.raises(TypeError, match="nested"):
        infer_kinds(cases.withColumn("tags", array("same")), ["tags"])


def test_fitted_encoding_omits_baseline_and_unseen_labels(spark, cases):
    encoding = Encoding.learn(cases, "key", infer_kinds(cases, cases.columns[1:]))
    assert encoding.features == (
        "a.b_oh_B",
        "a.b_oh_None",
        "amount",
        "due_oh_2024-03",
        "due_oh_2024-04",
    )
    unseen_df = local_table(spark, [(4, "A", "1d", "2030-01-01", "y")], SCHEMA)
    assert to_sorted_tuples(
        encoding.encode(cases.union(unseen_df), ["key"]).to_columns()
    ) == [
        (1, 0, 0, 10, 1, 0),
        (2, 1, 0, 0, 0, 1),
        (3, 0, 1, 5.5, 0, 0),
        (4, 0, 0, 0, 0, 0),
    ]


def test_high_cardinality_column_is_encoded_via_join(spark):
    cases = spark.range(6002).select(
        col("id").alias("key"), format_string("%04d", "id").alias("code")
    )
    encoding = Encoding.learn(cases.filter("key < 6001"), "key", {"code": "category"})
    encoded_df = encoding.encode(cases, ["key"]).rows.select("key", "indices")
    assert to_sorted_tuples(encoded_df) == [
        *((key, [key]) for key in range(6000)),
        (6000, []),
        (6001, []),
    ]


def test_case_insensitive_name_collisions_get_unique_columns(spark):
    df = local_table(
        spark,
        [(1, [0, 1], [2.0, 3.0])],
        "key int, indices array<int>, values array<double>",
    )
    wide_df = materialize(
        FeatureMatrix(df, ("g_K01", "g_k01", "KEY", "g_k01#2")).to_columns()
    )
    assert wide_df.first().asDict() == {
        "key": 1,
        "g_K01": 2,
        "g_k01#2": 3,
        "KEY#2": 0,
        "g_k01#2#2": 0,
    }


def test_design_matrix_is_unchanged_when_labels_exceed_collect_limit(spark, odd_dir):
    cases = distinct_cases(spark, odd_dir).drop("note")
    kinds = infer_kinds(cases, cases.columns[1:])
    collected = build_design_matrix(cases, "case_key", kinds)
    with as_if_huge(spark, slice_rows=10):
        joined = build_design_matrix(cases, "case_key", kinds, max_collected=5)
        assert joined.width == collected.width
        assert to_sorted_tuples(joined.rows) == to_sorted_tuples(collected.rows)
        assert to_sorted_tuples(joined.features) == to_sorted_tuples(collected.features)


def test_matrix_feature_selection_and_dot_product(spark):
    df = local_table(
        spark,
        [(1, 2.0, None, 3.0), (2, 0.0, 5.0, 0.0)],
        "key int, a double, b double, c double",
    )
    matrix = FeatureMatrix.from_columns(df, ["a", "b", "c"], keep=["key"])
    assert to_sorted_tuples(matrix.restrict(["c", "a"]).to_columns()) == [
        (1, 3, 2),
        (2, 0, 0),
    ]
    assert to_sorted_tuples(matrix.restrict([]).to_columns()) == [(1,), (2,)]
    assert to_sorted_tuples(
        matrix.rows.select("key", matrix.dot({"a": 10.0, "b": 1.0}))
    ) == [(1, 20), (2, 5)]


def test_high_cardinality_training_and_scoring_do_not_collect_labels(spark, store):
    code = format_string("code %03d", col("id") % 400).alias("code")
    target = (
        when(col("id") % 400 == 7, 90).otherwise(0) + floor(col("id") / 400) % 2
    ).alias("_target_1")
    cases = spark.range(4000).select(col("id").alias("key"), code, target)
    analysis = analyse_cases(cases, "key", AnalysisSpec({"y": Target(())}))
    assert not any("code" in name for name in analysis.matrix.names)
    report = publish_results(analysis.results, store, analysis.matrix)
    assert to_sorted_tuples(report.coefficients.select("term")) == [
        ("code_oh_code 007",),
        ("const",),
    ]
    assert to_sorted_tuples(report.trace.filter("round_no < 3").select("term")) == [
        ("code_oh_code 000",),
        ("code_oh_code 001",),
    ]
    assert read_reduced_table(store, "y").columns == ["key", "code_oh_code 007"]

    analysis.scoring_model("y").save(store)
    new_cases = local_table(
        spark, [("code 007",), ("code 399",), ("new",)], "code string"
    )
    scores = (
        ScoringModel.load(store)
        .score(new_cases)
        .select(F.round("prediction", 9), "unseen")
    )
    assert to_sorted_tuples(scores) == [
        (0.5, []),
        (90.5, []),
        (0.5, ["code"]),
    ] and "code 007" not in str(store.current().notes)


def test_high_cardinality_activity_counts_use_aliases(spark):
    events = spark.range(900).select(
        (col("id") % 2).alias("case_key"), (col("id") % 300).alias("activity")
    )
    matrix = build_activity_count_matrix(
        spark.range(3).toDF("case_key"), events, LOG_SPEC
    )
    counts = matrix.restrict(matrix.names[:3]).to_columns()
    assert (
        counts.columns == ["case_key", "cnt_0", "cnt_1", "cnt_10"]
        and len(matrix.names) == 300
    )
    assert to_sorted_tuples(counts) == [(0, 3, 0, 3), (1, 0, 3, 0), (2, 0, 0, 0)]
