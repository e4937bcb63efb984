import numpy as np
import pytest

from parley.llm.whitening import cross_products, whiten


def test_bit_planes_give_exact_products():
    rng = np.random.default_rng(1)
    x = rng.integers(-1 << 61, 1 << 61, (70, 5))
    x[:, 1] = 7
    sums, products = cross_products(x)
    plain = x.astype(object)
    assert sums == plain.sum(0).tolist()
    assert (products == plain.T @ plain).all()


def test_vectors_match_a_plain_computation(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).tolist()
    vectors += [vectors[0], None, [], [1.0, None], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, whitened string, n int")
    got = whiten(table, 4).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * np.array(vectors[:301])).astype(int) + 1_000_000
    n, total = len(x), x.sum(0)
    value, direction = np.linalg.eigh(np.cov(x.T, bias=True))
    assert got.vec_id.tolist() == np.repeat(np.arange(n), 4).tolist() and set(got.n) == {n}
    assert got.deviation.astype(int).tolist() == np.repeat(((n * x - total) ** 2).sum(1), 4).tolist()
    white = got.whitened.to_numpy().reshape(n, 4)
    want = (x - total / n) @ direction[:, :1:-1] / np.sqrt(value[:1:-1])
    assert np.allclose(white * np.sign(white[0]), want * np.sign(want[0]), atol=1e-6)
    assert np.allclose(got.explained[:4], value[:1:-1] / value.sum())
    assert got.identity_error.max() < 1e-9


@pytest.mark.parametrize("vectors, rows", [([], 0), ([None, [None]], 0), ([[1.0, 2.0]], 2), ([[1.0, 1.0], [2.0, 1.0]], 4)])
def test_vectors_without_spread(spark, vectors, rows):
    table = spark.createDataFrame([(None, v) for v in vectors], "vec_id long, embedding array<float>")
    got = whiten(table).collect()
    assert len(got) == rows
    assert all((r.whitened is None) == (r.explained == 0) for r in got)


def test_huge_entries_stay_exact(spark):
    table = spark.createDataFrame([(1, [1e30, 0.0]), (2, [-1e3, 0.5])], "vec_id long, embedding array<float>")
    assert {abs(round(r.whitened)) for r in whiten(table, 1).collect()} == {1}
