from math import inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayrank.llm import jobs, whitening
from stayrank.llm.eigen import pivoted_cholesky, principal_axes
from stayrank.llm.whitening import fit_whitening, max_covariance_error, whiten
from tests.helpers import column
from tests.llm.corpus import table


def embeddings(spark, vectors):
    return table(spark, enumerate(vectors), "vec_id long, embedding array<double>")


def whiten_with_svd(vectors):
    """Whiten the vectors using SVD, without computing a scatter matrix."""
    return np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    ).U * np.sqrt(len(vectors))


def assert_equal_up_to_signs(actual, expected, tolerance):
    assert (
        np.abs(actual * np.sign((actual * expected).sum(axis=0)) - expected).max()
        < tolerance
    )


@settings(deadline=None, max_examples=200)
@given(st.integers(1, 24), st.integers(0, 30), st.integers(0, 2**32))
def test_cholesky_and_principal_axes_reconstruct_scatter_matrix_of_any_rank(
    dimension, n_vectors, seed
):
    vectors = (
        np.random.default_rng(seed)
        .integers(-50, 50, (n_vectors, dimension))
        .astype(float)
    )
    scatter = vectors.T @ vectors
    rank = np.linalg.matrix_rank(vectors) if n_vectors else 0
    factor, (eigvals, axes) = pivoted_cholesky(scatter), principal_axes(scatter)
    assert factor.shape == axes.shape == (dimension, rank)
    assert all(
        np.count_nonzero(factor[:, step]) <= dimension - step for step in range(rank)
    )
    assert np.allclose(factor @ factor.T, scatter, atol=1e-6)
    assert np.allclose(axes * eigvals @ axes.T, scatter, atol=1e-6)
    assert np.allclose(axes.T @ axes, np.eye(rank), rtol=0, atol=1e-13)
    assert np.allclose(eigvals, np.linalg.eigvalsh(scatter)[::-1][:rank], atol=1e-6)


def test_preserves_small_eigenvalues_of_badly_scaled_matrix():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 12)) @ rng.normal(size=(12, 12))
    gram = vectors.T @ vectors
    scales = rng.permutation(np.logspace(-9, 9, 12))
    eigvals, _ = principal_axes(gram * np.outer(scales, scales))
    # The scales multiply to 1, and the smallest eigenvalue is the reciprocal of the inverse's largest eigenvalue.
    assert eigvals[0] / eigvals[-1] > 1e30 and eigvals.prod() == pytest.approx(
        np.linalg.det(gram), rel=1e-9
    )
    assert 1 / eigvals[-1] == pytest.approx(
        np.linalg.norm(np.linalg.inv(gram) / np.outer(scales, scales), 2), rel=1e-9
    )


def test_whitened_sample_matches_svd_reference(spark, sample_dir):
    vectors = np.array(
        column(jobs.read(spark, sample_dir, "embeddings").sort("vec_id"), "embedding")
    )
    actual = np.array(
        column(jobs.whiten_embeddings(spark, sample_dir).sort("vec_id"), "whitened")
    )
    assert_equal_up_to_signs(
        actual, whiten_with_svd(vectors)[:, : jobs.WHITENED_COMPONENTS], 1e-9
    )


def test_tree_aggregation_is_numerically_stable_with_large_offset(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 3)
    vectors = np.random.default_rng(1).integers(0, [5, 20, 80], (300, 3)).astype(float)
    vectors[:100] = vectors[0]
    df = embeddings(spark, (vectors + 1e15).tolist()).repartition(11)
    model = fit_whitening(df)
    whitened = whiten(df, model)
    assert_equal_up_to_signs(
        np.array(column(whitened.sort("vec_id"), "whitened")),
        whiten_with_svd(vectors),
        1e-12,
    )
    assert (
        max_covariance_error(whitened, model)
        < 1e-13
        < max_covariance_error(whitened.filter("vec_id >= 100"), model)
    )
    assert model.explained.sum() == pytest.approx(1)


def test_excludes_invalid_vectors_and_zero_variance_components(spark):
    valid = [[0.0, 0.0, 7.0], [0.0, 0.0, 7.0], [6.0, 8.0, 7.0], [6.0, 8.0, 7.0]]
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 10_000,
        *([1.0, value, 1.0] for value in (None, nan, inf, -inf)),
    ]
    df = embeddings(spark, valid + invalid).withColumns(
        dict.fromkeys(["whitened", "vector", "count"], F.lit("extra"))
    )
    model = fit_whitening(df, n_components=2)
    assert (model.count, *model.variances, *model.components[:, 0]) == pytest.approx(
        [4, 25, 0.6, 0.8, 0]
    )
    result = whiten(df, model)
    assert column(result, "whitened") == [
        pytest.approx([sign]) for sign in (-1, -1, 1, 1)
    ] + [None] * len(invalid)
    assert result.columns == df.columns


@pytest.mark.parametrize(
    ("vectors", "expected"), [([], []), ([None], [None]), ([[0.1, 0.3]] * 3, [[]] * 3)]
)
def test_zero_variance_input_yields_no_components(spark, vectors, expected):
    df = embeddings(spark, vectors)
    model = fit_whitening(df)
    assert (
        column(whiten(df, model), "whitened") == expected
        and max_covariance_error(whiten(df, model), model) == 0
    )


def test_repeated_eigenvalues_have_orthogonal_axes():
    eigvals, axes = principal_axes(np.full((5, 5), 1.0) + 2 * np.eye(5))
    assert eigvals == pytest.approx([7, 2, 2, 2, 2]) and np.allclose(
        axes.T @ axes, np.eye(5)
    )
