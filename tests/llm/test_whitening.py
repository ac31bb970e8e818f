import numpy as np
import pytest

from lakeshore.llm import whitening
from tests.llm.corpus import folder


def embeddings(spark, tmp_path, vectors):
    """A table of vectors with columns that are named like those the operator makes."""
    rows = [(i, v, 0, 1.0, "x") for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, whitened double, steps string")
    return folder(tmp_path, embeddings=df)


def steps(vectors):
    return np.floor(64 * np.array(vectors, dtype=np.float32).astype(float)).astype(np.int64) + 1_000_000


def test_components_match_the_covariance_of_distinct_vectors(spark, tmp_path):
    random = np.random.default_rng(5)
    vectors = (random.standard_normal((300, 6)) * [3, 2.5, 2, 1, 0.5, 0.2]).tolist()
    vectors += vectors[:1] * 200
    found = whitening.whitened_embeddings(spark, embeddings(spark, tmp_path, vectors)).toPandas()
    x = steps(vectors)
    points = np.unique(x, axis=0)
    n, sums = len(points), points.sum(axis=0)
    variances, vectors_ = np.linalg.eigh(np.cov(points.T, bias=True))
    assert len(found) == 500 * 6
    assert set(found.n) == {n} and found.identity_error.max() < 1e-10
    for component, some in found.groupby("component"):
        some = some.sort_values("vec_id")
        expected = (x - sums / n) @ vectors_[:, -component] / np.sqrt(variances[-component])
        signed = expected * np.sign(expected[0] * some.whitened.iloc[0])
        np.testing.assert_allclose(some.whitened, signed, atol=1e-8)
        np.testing.assert_allclose(some.explained, variances[-component] / variances.sum(), rtol=1e-9)
        assert some.deviation.tolist() == np.square(n * x - sums).sum(axis=1).tolist()


def test_odd_vectors_are_left_out_and_short_ones_end_in_zeros(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [1.0, None], [nan, 1.0], [1.0, -inf], [2.0], [2.0, 0.0], [0.0, 1.0], [1.0, 5.0], []]
    found = whitening.whitened_embeddings(spark, embeddings(spark, tmp_path, vectors)).toPandas()
    assert sorted(set(found.vec_id)) == [4, 5, 6, 7, 8]
    assert set(found.n) == {4}
    both = found.pivot(index="component", columns="vec_id", values="whitened")
    assert both[4].tolist() == both[5].tolist()


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_nothing_varies(spark, tmp_path, vectors):
    found = whitening.whitened_embeddings(spark, embeddings(spark, tmp_path, vectors))
    assert found.count() == 0
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


RANDOM = np.random.default_rng(9)


@pytest.mark.parametrize(
    "rows",
    [
        RANDOM.standard_normal((400, 40)),
        RANDOM.standard_normal((400, 40)) * np.logspace(0, -7, 40),
        RANDOM.standard_normal((50, 3)) @ RANDOM.standard_normal((3, 20)),
        RANDOM.standard_normal((4, 20)),
        np.kron(np.eye(4), RANDOM.standard_normal((6, 6))),
        np.diag([3.0, 3, 3, 1, 1, 0]),
        np.eye(12),
        np.ones((5, 1)),
    ],
    ids=["plain", "graded", "three directions", "few rows", "equal blocks", "repeated values", "all equal", "one entry"],
)
def test_singular_values_and_directions(rows):
    width = rows.shape[1]
    triangle = np.zeros((width, width))
    reduced = np.linalg.qr(rows, mode="r")
    triangle[: len(reduced)] = reduced
    diagonal, above, turned = whitening.bidiagonal(triangle)
    values = whitening.squared_singular_values(diagonal, above)
    expected = np.zeros(width)
    expected[: len(reduced)] = np.linalg.svd(rows, compute_uv=False)[:width] ** 2
    np.testing.assert_allclose(values, expected, atol=1e-13 * expected[0])
    top = values[values > 1e-20 * values[0]][:16]
    found = turned @ whitening.directions(diagonal, above, top)
    np.testing.assert_allclose(found.T @ found, np.eye(len(top)), atol=1e-11)
    np.testing.assert_allclose(rows.T @ (rows @ found), found * top, atol=1e-12 * top[0])


def test_triangles_of_many_partitions_are_joined(spark, monkeypatch):
    monkeypatch.setattr(whitening, "TRIANGLES", 2)
    rows = np.random.default_rng(1).integers(0, 50, (200, 3))
    points = spark.createDataFrame([(r.tolist(),) for r in rows], "steps array<long>").repartition(16)
    learnt = whitening.fit(points, "steps", 3)
    np.testing.assert_allclose(learnt.variances, np.linalg.eigvalsh(np.cov(rows.T, bias=True))[::-1])
