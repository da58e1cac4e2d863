import math

import numpy as np
import pytest

from tests.llm.corpus import create_df
from tickerloom.llm import feast, whitening

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INTEGER_VECTOR_SCHEMA = "vec_id long, embedding array<long>"
SPECTRA = {
    "even": np.linspace(1, 2, 64),
    "steep": 0.5 ** np.arange(40),
    "tied": np.repeat([5.0, 3.0, 1.0], [3, 20, 20]),
    "almost tied": 1 + 1e-10 * np.arange(30),
    "low rank": np.repeat([2.0, 1.0, 0.0], [1, 2, 30]),
    "both signs": np.linspace(-3, 1, 25),
    "small": np.array([2.0, 1.0]),
    "zero": np.zeros(20),
}


def with_spectrum(values, seed=0):
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(values),) * 2)
    )
    matrix = basis * values @ basis.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("shape", [with_spectrum, np.diag], ids=["dense", "diagonal"])
def test_eigenpairs_are_accurate_to_double_precision(name, shape):
    matrix = shape(SPECTRA[name])
    eigenvalues, eigenvectors = feast.leading_eigenpairs(matrix, 8)
    assert eigenvalues == pytest.approx(np.sort(SPECTRA[name])[::-1][:8], abs=1e-13)
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() < 1e-13
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-13
    )


def test_inertia_counts_eigenvalues():
    shifts = np.linspace(-3.01, 1.01, 200)
    counts = feast.Inertia(with_spectrum(SPECTRA["both signs"])).above(shifts)
    assert list(counts) == list((SPECTRA["both signs"] > shifts[:, None]).sum(axis=1))


def test_projection_damps_only_eigenvalues_outside_contour_interior():
    eigenvalues = np.array([0.5, 0.45, 0.6, 0.7, 0.2, -1.0])
    filter_response = feast.project(
        np.diag(eigenvalues), 0.5, 0.1, np.eye(6)
    ).diagonal()
    assert filter_response == pytest.approx([1, 1, 0.5, 0, 0, 0], abs=1e-4)


def test_block_size_is_much_smaller_than_matrix_dimension():
    inertia = feast.Inertia(with_spectrum(SPECTRA["even"] / 2))
    block_sizes = [
        inertia.within(centre, 2 * radius)
        for centre, radius in feast.find_eigenvalue_intervals(inertia, 8)
    ]
    assert 0 < max(block_sizes) <= 12


def test_eigenvalue_count_check_detects_missing_eigenvector(monkeypatch):
    original_project = feast.project

    def project_without_last_axis(*args):
        return original_project(*args) * (np.arange(64) < 63)[:, None]

    monkeypatch.setattr(feast, "project", project_without_last_axis)
    with pytest.raises(ArithmeticError, match="eigenvalues around"):
        feast.leading_eigenpairs(np.diag(SPECTRA["even"]), 8)


def test_integer_vectors_with_large_offset_match_numpy_reference(spark):
    rng = np.random.default_rng(1)
    vectors = np.vstack([rng.integers(-500, 500, (300, 40)), np.full((150, 40), 7)])
    shifted_vectors = (vectors + 10**13).tolist()
    invalid_rows = [(900, None), (901, []), (902, [None] * 40), (903, [1, 2])]
    report = whitening.build_whitening_report(
        create_df(
            spark, [*enumerate(shifted_vectors), *invalid_rows], INTEGER_VECTOR_SCHEMA
        )
    )
    report = report.orderBy("vec_id", "component").toPandas()

    centred = vectors - vectors.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(vectors))
    expected = centred @ eigenvectors[:, :-9:-1] / np.sqrt(eigenvalues[:-9:-1])
    whitened = report.whitened.to_numpy().reshape(len(vectors), 8)
    assert (
        np.abs(whitened * np.sign(whitened[0] * expected[0]) - expected).max() < 1e-10
    )
    assert list(report.explained[:8]) == pytest.approx(
        eigenvalues[:-9:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert list(report.component[:8]) == list(range(1, 9))
    assert list(report.deviation[::8]) == list(
        ((450 * vectors - vectors.sum(axis=0)) ** 2).sum(axis=1)
    )
    assert set(report.n) == {450} and report.identity_error.max() < 1e-12


def test_deviation_is_exact_beyond_int64_range(spark):
    n = 10**10 + 1
    sums = (10**15 + 7, -3 * 10**12 - 1)
    vector = [100_400, -700]
    deviation_df = create_df(spark, [(1, vector)], INTEGER_VECTOR_SCHEMA).select(
        whitening.MeanVector(n, sums).deviation()
    )
    assert deviation_df.first()[0] == sum(
        (n * entry - total) ** 2 for entry, total in zip(vector, sums)
    )


def test_invalid_vectors_yield_null_and_zero_variance_components_are_dropped(spark):
    rows = [(1, [1.0, 1.0, 5.0]), (None, [3.0, 3.0, 5.0])] * 2
    rows += enumerate(
        [None, [], [1.0], [1.0, None, 1.0], [math.nan] * 3, [math.inf] * 3], 10
    )
    vectors_df = create_df(spark, rows, VECTOR_SCHEMA)
    model = whitening.fit(vectors_df)
    assert model.explained == pytest.approx([1])
    assert dict(vectors_df.select("vec_id", model.whitened()).collect()) == {
        1: pytest.approx([-1]),
        None: pytest.approx([1]),
        **dict.fromkeys(range(10, 16)),
    }


def test_identity_error_is_computed_on_evaluation_data(spark):
    model = whitening.fit(create_df(spark, [(1, [0.0]), (2, [2.0])], VECTOR_SCHEMA))
    higher_variance_df = create_df(spark, [(1, [10.0]), (2, [14.0])], VECTOR_SCHEMA)
    assert model.identity_error(higher_variance_df) == pytest.approx(3)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [])], [(1, [4, 5])] * 3])
def test_report_is_empty_for_degenerate_input(spark, rows):
    assert (
        whitening.build_whitening_report(
            create_df(spark, rows, INTEGER_VECTOR_SCHEMA)
        ).collect()
        == []
    )
