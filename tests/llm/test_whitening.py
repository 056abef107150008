"""Test whitening against a double-precision eigensolver run on the full matrix."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from railtide.llm.eigen_refinement import refine_eigenvectors, symmetric_eigen
from railtide.llm.jobs import whiten_embeddings
from railtide.llm.whitening import fit_whitening, whiten
from tests.support import make_df, collect_sorted_tuples

SPECTRA = {
    "spread": np.linspace(1, 2, 40),
    "crowded": np.linspace(1, 2, 700),
    "closer than single precision": np.r_[
        1 + 1e-9 * np.arange(10), 3 + 1e-11 * np.arange(5), 7
    ],
    "clusters within clusters": np.r_[1, 1 + 1e-6, 1 + 1e-6 + 1e-13, 1 + 2e-6, 5, 9],
    "equal": np.r_[np.ones(12), np.zeros(12), 4],
    "all equal": np.full(9, 2.5),
    "graded": 10.0 ** -np.arange(0, 18, 0.5),
    "beyond the range of single precision": np.linspace(1, 2, 8) * 1e80,
    "one dimension": np.array([3.0]),
    "zero": np.zeros(4),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def make_embeddings_df(spark, vectors):
    return make_df(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenvectors_reach_double_precision(name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    scale = SPECTRA[name].max()
    eigenvalues, eigenvectors = symmetric_eigen(matrix)
    assert np.abs(eigenvalues - np.sort(SPECTRA[name])[::-1]).max() <= 1e-13 * scale
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        <= 1e-13 * scale
    )
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() <= 1e-13
    )


def test_refinement_step_doubles_precision_and_reports_clusters():
    def compute_residual(matrix, eigenvectors):
        rotated = eigenvectors.T @ matrix @ eigenvectors
        return np.abs(rotated - np.diag(np.diag(rotated))).max()

    def run_refinement_step(eigenvalues):
        matrix = make_matrix_with_spectrum(np.array(eigenvalues))
        initial = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(float)
        refined, clusters = refine_eigenvectors(matrix, initial)
        return (
            compute_residual(matrix, initial),
            compute_residual(matrix, refined),
            [c.tolist() for c in clusters],
        )

    initial_residual, refined_residual, clusters = run_refinement_step([1, 2, 3, 4.0])
    assert initial_residual > 1e-9 and refined_residual < 1e-13 and clusters == []
    assert run_refinement_step([1, 2, 2 + 1e-10, 4])[2] == [[1, 2]]


def test_whitening_fit_handles_large_mean_and_ignores_duplicates(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) + 1e7
    embeddings_df = make_embeddings_df(
        spark, [*vectors.tolist(), *[vectors[0].tolist()] * 150]
    ).repartition(5)
    model = fit_whitening(embeddings_df, components=5)

    centred = vectors - vectors.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / 300)
    expected = (centred @ axes / np.sqrt(variances))[:, :-6:-1]
    actual = np.array(
        [
            whitened
            for _, whitened in collect_sorted_tuples(whiten(embeddings_df, model))
        ]
    )
    assert actual[:300] * np.sign(actual[0] * expected[0]) == pytest.approx(
        expected, abs=1e-7
    )
    assert actual[300:] == pytest.approx(np.tile(actual[0], (150, 1)))
    assert model.explained == pytest.approx(
        variances[:-6:-1] / variances.sum(), rel=1e-10
    )
    assert model.count == 300 and model.identity_error < 1e-12


def test_invalid_vectors_return_null_and_zero_variance_components_are_dropped(spark):
    coplanar_vectors = [[x, y, x + y] for x in (0.0, 1.0, 5.0) for y in (0.0, 2.0)]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 2.0],
        [float("nan")] * 3,
        [0.0, 1.0, -float("inf")],
        [1.0],
    ]
    embeddings_df = make_embeddings_df(
        spark, coplanar_vectors + invalid_vectors
    ).withColumns(
        {
            name: lit("extra")
            for name in ("kept", "whitened", "size", "count", "cell", "a.b c")
        }
    )
    model = fit_whitening(embeddings_df)
    actual = [row.whitened for row in whiten(embeddings_df, model).collect()]
    assert model.count == 6 and actual[6:] == [None] * 6
    assert np.cov(np.array(actual[:6]).T, bias=True) == pytest.approx(
        np.eye(2), abs=1e-12
    )
    null_id_df = embeddings_df.withColumn("vec_id", lit(None).cast("long"))
    assert collect_sorted_tuples(whiten(null_id_df, model), "vec_id") == [(None,)] * 12


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [([], []), ([None, []], [None, None]), ([[1.0, 2.0]] * 2, [[], []])],
)
def test_fewer_than_two_distinct_vectors_have_no_components(spark, vectors, expected):
    embeddings_df = make_embeddings_df(spark, vectors)
    assert [
        row.whitened
        for row in whiten(embeddings_df, fit_whitening(embeddings_df)).collect()
    ] == expected


def test_job_whitens_all_input_vectors(spark, small_dir):
    actual = np.array(
        [
            whitened
            for _, whitened in collect_sorted_tuples(
                whiten_embeddings(spark, small_dir)
            )
        ]
    )
    assert len(actual) == spark.read.parquet(f"{small_dir}/embeddings.parquet").count()
    assert np.cov(actual.T, bias=True) == pytest.approx(
        np.eye(actual.shape[1]), abs=1e-10
    )
