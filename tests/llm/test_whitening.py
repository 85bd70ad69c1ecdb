"""Check that whitening matches NumPy's SVD, even on ill-conditioned data where a covariance matrix loses precision."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from caseflow.llm.queries import whitened_embeddings
from caseflow.llm.whitening import fit_whitening, solve_triangle
from caseflow.runtime import local_table, materialize
from tests.llm.support import read_shared_rows
from tests.support import get_data_dir

INVALID_VECTORS = [None, [1.0, None, 2.0], [math.nan, 0.0, 0.0], [0.0, -math.inf, 0.0]]


def make_embeddings_df(spark, vectors):
    rows = [
        (vec_id, None if vector is None else list(vector), "extra")
        for vec_id, vector in enumerate(vectors)
    ]
    return materialize(
        local_table(
            spark, rows, "vec_id long, embedding array<double>, vector string"
        ).repartition(3)
    )


def test_substitution_solves_triangular_system():
    rng = np.random.default_rng(0)
    upper_triangular = np.triu(rng.normal(size=(7, 7))) + 4 * np.eye(7)
    rhs = rng.normal(size=(20, 7))
    np.testing.assert_allclose(
        solve_triangle(rhs, upper_triangular) @ upper_triangular, rhs, atol=1e-13
    )


def test_whitens_singular_values_spanning_ten_orders_of_magnitude(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(500, 11))
        * np.logspace(0, -10, 11)
        @ np.linalg.qr(rng.normal(size=(11, 11)))[0]
    )
    embeddings_df = make_embeddings_df(spark, vectors)
    model = fit_whitening(embeddings_df)
    _, singular_values, components = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    np.testing.assert_allclose(model.variances, singular_values**2 / 500, rtol=1e-5)
    np.testing.assert_allclose(
        np.abs(np.sum(model.components * components, axis=1)), 1, atol=1e-9
    )
    assert model.identity_error(embeddings_df) < 1e-5 and 3 <= model.passes <= 4
    assert (
        abs(
            np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[0] / model.variances[-1]
            - 1
        )
        > 0.5
    )


def test_skips_invalid_vectors_and_zero_pads_short_ones(spark):
    valid_vectors = [[1.0, 2.0, 3.0, 7.0]] * 2 + [
        [4.0, 0.0, 4.0],
        [0.0, 5.0, 5.0, 1.0],
        [],
        [2.0, 2.0, 4.0, 9.0],
    ]
    embeddings_df = make_embeddings_df(spark, [*valid_vectors, *INVALID_VECTORS])
    model = fit_whitening(embeddings_df)
    padded = np.array([vector + [0.0] * (4 - len(vector)) for vector in valid_vectors])
    np.testing.assert_allclose(
        model.variances,
        np.linalg.eigvalsh(np.cov(padded.T, bias=True))[:0:-1],
        rtol=1e-10,
    )
    whitened = [
        row[0]
        for row in embeddings_df.orderBy("vec_id")
        .select(model.apply(col("embedding")))
        .collect()
    ]
    np.testing.assert_allclose(
        np.cov(np.array(whitened[:6]).T, bias=True), np.eye(3), atol=1e-10
    )
    assert model.n_rows == 6 and whitened[6:] == [None] * 4


def test_equal_variances_yield_orthonormal_components(spark):
    embeddings_df = make_embeddings_df(spark, [*np.eye(3), *-np.eye(3)])
    model = fit_whitening(embeddings_df)
    assert (
        model.explained == pytest.approx([1 / 3] * 3)
        and model.identity_error(embeddings_df) < 1e-12
    )


@pytest.mark.parametrize(
    "vectors", [[], INVALID_VECTORS, [[0.1, 0.7]] * 3, [[0.0], []]], ids=str
)
def test_zero_variance_input_has_no_components(spark, vectors):
    embeddings_df = make_embeddings_df(spark, vectors)
    model = fit_whitening(embeddings_df)
    assert len(model.components) == 0 and model.identity_error(embeddings_df) == 0


def test_handles_fewer_vectors_than_dimensions(spark):
    model = fit_whitening(
        make_embeddings_df(spark, 1e6 + np.random.default_rng(2).normal(size=(4, 300)))
    )
    assert len(model.variances) == 3


def assert_report_matches(report_df, rows):
    quantized = {
        vec_id: np.floor(np.array(vector, float) * 256).astype(int)
        for vec_id, vector in rows
    }
    distinct = np.unique(list(quantized.values()), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variances, components = (
        array[..., ::-1] for array in np.linalg.eigh(np.cov(distinct.T, bias=True))
    )
    report_rows, signs = report_df.collect(), {}
    assert len(report_rows) == 4 * len(rows)
    for row in report_rows:
        x = quantized[row.vec_id]
        index = row.component - 1
        whitened = (x - sums / n) @ components[:, index] / math.sqrt(variances[index])
        assert (row.n, row.deviation) == (
            n,
            np.sum((n * x - sums) ** 2),
        ) and row.identity_error < 1e-10
        assert row.whitened == pytest.approx(
            whitened * signs.setdefault(index, np.sign(whitened * row.whitened))
        )
        assert row.explained == pytest.approx(variances[index] / variances.sum())


def test_report_matches_numpy_on_shared_embeddings(spark):
    rows = read_shared_rows("embeddings", "vec_id", "embedding")
    assert_report_matches(whitened_embeddings(spark, get_data_dir("sf0.01")), rows)


def test_report_deduplicates_vectors_before_fitting(spark, tmp_path):
    vectors = np.random.default_rng(3).normal(size=(12, 5))[[*range(12), 0, 0, 0, 5]]
    make_embeddings_df(spark, [*vectors, *INVALID_VECTORS]).write.parquet(
        f"{tmp_path}/some/embeddings.parquet"
    )
    assert_report_matches(
        whitened_embeddings(spark, f"{tmp_path}/some"), list(enumerate(vectors))
    )
    make_embeddings_df(spark, INVALID_VECTORS).write.parquet(
        f"{tmp_path}/none/embeddings.parquet"
    )
    assert whitened_embeddings(spark, f"{tmp_path}/none").isEmpty()
