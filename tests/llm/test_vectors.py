"""Vector codes and whitening against plain numpy over all vectors."""

import numpy as np
import pytest

from sigmill.llm.spectrum import count_above, leading_eigenpairs
from sigmill.llm.vector_codes import compress
from sigmill.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, x int, code string, id string"


def table(spark, vectors, start=0):
    """Vectors with extra columns whose names the operators use themselves."""
    rows = [(start + i, None if v is None else [None if c is None else float(c) for c in v], 1, "c", "i")
            for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def clustered(rows, width, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(7, width))
    return centres[rng.integers(0, 7, rows)] + rng.normal(size=(rows, width)) * 0.3


ODD = [None, [], [None] + [0.0] * 7, [float("nan")] + [0.0] * 7, [float("inf")] + [0.0] * 7, [1.0, 2.0]]


def plain_codes(vectors, parts, entries, rounds):
    x = np.floor(np.array(vectors) * 1024).astype(np.int64)
    x = x.reshape(len(x), parts, -1).transpose(1, 0, 2)
    books = x[:, :entries].copy()
    distances = lambda p: ((x[p][:, None] - books[p][None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        for p in range(parts):
            nearest = distances(p).argmin(axis=1)
            for e in set(nearest):
                own = x[p][nearest == e]
                books[p, e] = own.sum(axis=0) // len(own)
    far = np.stack([distances(p) for p in range(parts)])
    return far.argmin(axis=2).T.tolist(), far.min(axis=2).sum(axis=0).tolist(), books


@pytest.mark.parametrize("vectors, entries, rounds", [
    (clustered(900, 8), 24, 6), (clustered(5, 8), 24, 3), (np.repeat(clustered(30, 8), 9, axis=0), 40, 4),
    (clustered(300, 8) * 9000, 24, 3)], ids=["clusters", "few rows", "repeated rows and ties", "large numbers"])
def test_codes_equal_comparing_all_parts_with_all_entries(spark, vectors, entries, rounds):
    rows, books = compress(table(spark, [*vectors, *ODD]), carried=["x"], parts=4, entries=entries, rounds=rounds)
    found = sorted(rows.collect(), key=lambda r: r["id"])
    codes, errors, expected = plain_codes(vectors, 4, entries, rounds)
    assert [r["code"] for r in found] == codes
    assert [r["error"] for r in found] == errors
    assert (books == expected).all() and {r["k0"] for r in found} == {1}


def test_bounds_save_comparisons(spark):
    rows, _ = compress(table(spark, clustered(2000, 8)), entries=64, rounds=10)
    assert rows.selectExpr("avg(compared)").first()[0] < 0.3 * 4 * 64


def test_counts_and_eigenpairs_of_awkward_matrices():
    rng = np.random.default_rng(5)
    turn, _ = np.linalg.qr(rng.normal(size=(12, 12)))
    for values in (np.arange(12.0), np.r_[5, 5, 5, 4, 4, np.zeros(7)], np.r_[1, 1 - 1e-9, 1 - 2e-9, np.full(9, 0.1)],
                   np.r_[1e6, 1, 1e-3, np.full(9, 1e-7)]):
        matrix = turn * values @ turn.T
        matrix = (matrix + matrix.T) / 2
        assert all(count_above(matrix, s) == (values > s).sum() for s in (0.5, 2.5, 4.5, -1.0))
        found, vectors = leading_eigenpairs(matrix, 5)
        expected = np.sort(values)[::-1][:5]
        expected = expected[expected > 1e-12 * values.sum()]
        assert np.allclose(found, expected, rtol=1e-9, atol=1e-13 * values.max())
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-10)
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * values.max()
    zero_diagonal = np.array([[0.0, 2.0], [2.0, 0.0]])
    assert [count_above(zero_diagonal, s) for s in (-3, 0, 3)] == [2, 1, 0]


def test_whitened_rows_equal_numpy(spark):
    vectors = clustered(700, 8)
    rows, model, error = whiten(table(spark, [*vectors, *ODD]), components=5)
    found = sorted(rows.collect(), key=lambda r: r["id"])
    x = np.floor(vectors * 1024).astype(np.int64) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert np.allclose(np.abs([r["whitened"] for r in found]), np.abs(expected), atol=1e-9)
    assert [r["deviation"] for r in found] == ((700 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert error < 1e-9 and model.n == 700


def test_whitening_leaves_out_components_without_variance(spark):
    flat = np.outer(np.arange(9), [1, 1, 0, 0])
    rows, model, _ = whiten(table(spark, flat))
    assert len(model.values) == 1 and {len(r["whitened"]) for r in rows.collect()} == {1}
    assert [r["whitened"] for r in whiten(table(spark, flat[:1]))[0].collect()] == [[]]


def test_no_usable_vectors(spark):
    assert whiten(table(spark, ODD[:5]))[0].count() == 0
    assert compress(table(spark, ODD[:5]))[0].count() == 0
