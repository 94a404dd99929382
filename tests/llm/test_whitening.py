from __future__ import annotations

import math

import numpy as np
import pytest

from stockval.llm import jobs
from stockval.llm.whitening import fit_whitening, identity_error, whiten
from tests.compare import collect_rows
from tests.llm.corpus import read_sample_rows, table

pytestmark = pytest.mark.side_by_side

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None],
    [math.nan, 1.0],
    [1.0, -math.inf],
    [1e200, 0.0],
]


def create_vectors_df(spark, vectors):
    return table(spark, enumerate(vectors), VECTOR_SCHEMA).repartition(3)


def assert_matches_eigendecomposition(result_df, vectors, n_components):
    """Compare against NumPy PCA whitening. ``vectors`` maps each valid row's id to its vector."""
    points = np.floor(256 * np.array(list(vectors.values()), np.float64)).astype(
        np.int64
    )
    distinct_points = np.unique(points, axis=0)
    n = len(distinct_points)
    sums = distinct_points.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct_points.T, bias=True))
    top_indices = np.argsort(-eigenvalues)[:n_components]
    expected = (
        (points - sums / n)
        @ eigenvectors[:, top_indices]
        / np.sqrt(eigenvalues[top_indices])
    )

    actual = result_df.orderBy("vec_id", "component").toArrow()
    actual = {
        name: actual[name].to_numpy().reshape(-1, n_components)
        for name in actual.column_names
    }
    assert actual["vec_id"][:, 0].tolist() == list(vectors)
    assert (actual["component"] == np.arange(1, n_components + 1)).all() and (
        actual["n"] == n
    ).all()
    assert (actual["deviation"].T == ((n * points - sums) ** 2).sum(axis=1)).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert actual["whitened"] == pytest.approx(expected * signs, abs=1e-9)
    assert actual["explained"][-1] == pytest.approx(
        eigenvalues[top_indices] / eigenvalues.sum(), rel=1e-11
    )
    assert actual["identity_error"].max() < 1e-11


def test_sample_embeddings_match_eigendecomposition(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = {row["vec_id"]: row["embedding"] for row in rows}
    assert_matches_eigendecomposition(
        jobs.embedding_whitening(spark, sample_dir), vectors, 4
    )


def test_duplicates_are_fitted_once_but_preserved_in_output(spark, tmp_path):
    vectors = np.random.default_rng(0).standard_normal((90, 2)) * [1, 3]
    vectors[::3] = vectors[0]
    df = create_vectors_df(spark, [*vectors, *INVALID_VECTORS]).selectExpr(
        "*", "0 AS n", "0 AS whitened"
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = jobs.embedding_whitening(spark, str(tmp_path))
    assert_matches_eigendecomposition(result_df, dict(enumerate(vectors)), 2)


def test_recovers_components_when_covariance_is_ill_conditioned(spark):
    rng = np.random.default_rng(1)
    std_devs = np.geomspace(1, 1e-11, 12)
    noise = rng.standard_normal((2000, 12))
    left_basis, _ = np.linalg.qr(noise - noise.mean(axis=0))
    right_basis, _ = np.linalg.qr(rng.standard_normal((12, 12)))
    vectors = left_basis * std_devs * math.sqrt(2000) @ right_basis
    assert abs(np.linalg.eigvalsh(np.cov(vectors.T))[0]) > 100 * std_devs[-1] ** 2

    df = create_vectors_df(spark, vectors)
    model = fit_whitening(df)
    assert np.sqrt(model.variances) / std_devs == pytest.approx(1, abs=1e-4)
    assert np.abs(model.components @ right_basis.T) == pytest.approx(
        np.eye(12), abs=1e-4
    )
    assert identity_error(df, model) < 1e-4


def test_handles_large_offset_and_zero_variance_dimensions(spark):
    features = np.random.default_rng(2).integers(-50, 50, (300, 3)).astype(float)
    vectors = np.column_stack(
        [features, features[:, 0] - features[:, 1], np.full(300, 7.0)]
    )
    df = create_vectors_df(spark, vectors + 1e9)
    model = fit_whitening(df)
    expected = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[:1:-1]
    assert model.variances == pytest.approx(expected, rel=1e-10)
    assert identity_error(df, model) < 1e-10
    assert identity_error(
        create_vectors_df(spark, 2 * vectors + 1e9), model
    ) == pytest.approx(3)


def test_handles_equal_eigenvalues_invalid_rows_and_column_name_collisions(spark):
    square = [[1.0, 1.0], [1.0, -1.0], [-1.0, 1.0], [-1.0, -1.0]] * 2
    df = create_vectors_df(spark, [*square, [5.0] * 3, *INVALID_VECTORS])
    df = df.selectExpr("*", "0 AS whitened", "0 AS vector")
    model = fit_whitening(df)
    assert (model.count, model.explained) == (8, pytest.approx([0.5, 0.5]))
    whitened = [row.whitened for row in whiten(df, model).orderBy("vec_id").collect()]
    assert np.cov(np.array(whitened[:8]).T, bias=True) == pytest.approx(np.eye(2))
    assert whitened[8:] == [None] * 7


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]] * 3])
def test_degenerate_input_yields_no_components(spark, tmp_path, vectors):
    df = table(spark, enumerate(vectors), VECTOR_SCHEMA)
    model = fit_whitening(df)
    assert len(model.components) == identity_error(df, model) == 0
    assert collect_rows(whiten(df, model).select("whitened")) == [
        (v and [],) for v in vectors
    ]
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.embedding_whitening(spark, str(tmp_path)).collect() == []
