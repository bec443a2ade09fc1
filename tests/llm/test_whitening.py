from __future__ import annotations

import math

import numpy as np
import pytest

from lanecast.llm import queries
from lanecast.llm.eigen import leading_eigenpairs
from lanecast.llm.whitening import (
    MAX_DIMENSIONS,
    fit_whitening,
    max_covariance_error,
    whiten,
)
from tests.comparing import sorted_rows


def vectors(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    return df.selectExpr("*", "'a' AS x", "'b' AS cell", "map('c', 1) AS dimension")


def matrix_with_spectrum(eigenvalues) -> np.ndarray:
    eigenvectors = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2)
    )[0]
    return eigenvectors * eigenvalues @ eigenvectors.T


HARD_MATRICES = {
    "spread": matrix_with_spectrum(np.linspace(-3, 9, 70)),
    "graded": matrix_with_spectrum(10.0 ** -np.arange(40)),
    "repeated": matrix_with_spectrum([5.0] * 20 + [2.0] * 20 + [0.0] * 5),
    "nearly repeated": matrix_with_spectrum(1 + 1e-13 * np.arange(40)),
    "close pairs": np.diag(np.abs(np.arange(-10.0, 11)))
    + np.eye(21, k=1)
    + np.eye(21, k=-1),
    "blocks": np.kron(np.eye(6), matrix_with_spectrum([1.0, 2.0, 3.0])),
    "diagonal": np.diag([1.0, 7.0, 7.0, 0.0, 3.0]),
    "identity": np.eye(64) * 1e200,
    "rank one": np.ones((9, 9)) * 1e-200,
    "zero": np.zeros((3, 3)),
    "single": np.array([[4.0]]),
}


@pytest.mark.parametrize("name", HARD_MATRICES)
def test_leading_eigenpairs_are_accurate_and_orthogonal(name):
    matrix = HARD_MATRICES[name]
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 32)
    expected = np.linalg.eigvalsh(matrix)[::-1]
    tolerance = 1e-12 * np.abs(expected).max()
    np.testing.assert_allclose(eigenvalues, expected[:32], rtol=0, atol=tolerance)
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-12
    )


def test_whitening_matches_dense_solver_with_large_mean_offset(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(900, 12)) @ rng.normal(size=(12, 12)) + 1e9
    matrix[::3] = matrix[0]
    df = vectors(spark, list(enumerate(matrix.tolist())))
    model = fit_whitening(df, components=5)
    whitened_df = whiten(df, model)

    variances, eigenvectors = np.linalg.eigh(np.cov(matrix.T, bias=True))
    expected = ((matrix - matrix.mean(axis=0)) @ eigenvectors / np.sqrt(variances))[
        :, :-6:-1
    ]
    actual = np.array(
        [vector for _, vector in sorted_rows(whitened_df, "vec_id", "embedding")]
    )
    np.testing.assert_allclose(
        actual * np.sign(actual[0] * expected[0]), expected, atol=1e-5
    )
    np.testing.assert_allclose(model.explained, variances[:-6:-1] / variances.sum())
    assert whitened_df.dtypes == df.dtypes and max_covariance_error(whitened_df) < 1e-12


def test_handles_edge_case_rows_and_repeated_eigenvalues(spark):
    invalid_rows = [
        (1, None),
        (2, [math.nan, 1.0]),
        (3, [1.0, -math.inf]),
        (4, [None, 1.0]),
    ]
    symmetric_rows = [
        (5, [1.0, 0.0, 0.1]),
        (5, [-1.0, 0.0, 0.1]),
        (None, [0.0, 1.0]),
        (6, [0.0, -1.0]),
    ]
    df = vectors(spark, [*invalid_rows, *symmetric_rows, (7, []), (7, [])])
    model = fit_whitening(df)
    whitened_df = whiten(df, model)
    assert model.moments.count == 6 and model.variances == pytest.approx([1 / 3] * 2)
    norms = [
        (n, np.linalg.norm(vector))
        for n, vector in sorted_rows(whitened_df, "vec_id", "embedding")
    ]
    assert norms == [
        *((n, pytest.approx(3**0.5)) for n in (None, 5, 5, 6)),
        (7, 0),
        (7, 0),
    ]
    assert max_covariance_error(whitened_df) < 1e-12


@pytest.mark.parametrize("rows", [[], [(1, [])], [(n, [0.1, 0.7]) for n in range(7)]])
def test_zero_variance_yields_no_components(spark, rows, tmp_path):
    df = vectors(spark, rows)
    assert sorted_rows(whiten(df, fit_whitening(df)), "embedding") == [([],)] * len(
        rows
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.embedding_whitening(spark, str(tmp_path)).count() == 0


def test_deviation_is_null_on_long_overflow(spark, tmp_path):
    rows = [(1, [1e30]), (2, [1e30]), (3, [0.0]), (4, [0.0])]
    vectors(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = sorted_rows(
        queries.embedding_whitening(spark, str(tmp_path)), "deviation", "whitened"
    )
    assert actual == [(None, pytest.approx(sign)) for sign in (-1, -1, 1, 1)]


def test_rejects_embeddings_exceeding_max_dimensions(spark):
    with pytest.raises(ValueError, match="at most"):
        fit_whitening(vectors(spark, [(1, [0.0] * (MAX_DIMENSIONS + 9))]))
