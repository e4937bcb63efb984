import numpy as np
import pytest

from parley.llm.embeddings import grow, levels, near_vectors, trees_needed
from tests.llm.test_simhash import plain_components


def made(rng, groups, size, noise):
    """Invented vectors: groups around random centres, and some alone."""
    centres = rng.normal(size=(groups, 1, 24))
    near = centres + noise * rng.normal(size=(groups, size, 24))
    return np.concatenate([near.reshape(-1, 24), rng.normal(size=(400, 24))]).astype(np.float32)


@pytest.mark.parametrize("leaf", [20, 1000])
def test_recall_and_components(spark, monkeypatch, leaf):
    monkeypatch.setattr("parley.llm.embeddings.LEAF", leaf)
    x = made(np.random.default_rng(1), 30, 12, 0.12)
    x[5] = x[4]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    true = unit @ unit.T >= 0.95
    np.fill_diagonal(true, False)
    rows = near_vectors(spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)],
                                              "vec_id long, embedding array<float>, id int")).toPandas()
    rows = rows.sort_values("vec_id")
    assert len(rows) == len(x) and (rows.n_links <= true.sum(1)).all()
    assert rows.n_links.sum() >= (0.9 if leaf < 1000 else 1) * true.sum()
    want = plain_components(range(len(x)), np.argwhere(true).tolist())
    assert (rows.component_id == [want[i] for i in range(len(x))]).mean() >= (0.97 if leaf < 1000 else 1)
    assert (rows.kept == (rows.vec_id == rows.component_id)).all()


def test_odd_rows(spark):
    rows = [(0, None), (1, [0.0, 0.0]), (2, [1.0, None]), (3, [1.0, float("nan")]), (4, []), (5, [1.0, 2.0]),
            (6, [2.0, 4.0]), (7, [float("inf"), 1.0]), (8, [1.0, 2.0]), (9, [3.0])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(docs).collect()}
    assert got == {i: (2, 5, i == 5) if i in (5, 6, 8) else (0, i, True) for i in range(10)}
    assert near_vectors(docs.limit(0)).count() == 0 and near_vectors(docs.where("vec_id < 5")).count() == 5


def test_repeated_and_null_ids(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (1, [0.0, 1.0, 0.0]), (2, [0.0, 1.0, 0.1]), (None, [0.0, 0.0, 1.0]), (3, [0.1, 0.0, 1.0])]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id) for r in got) == [
        (0, 1, 3), (1, 0, 1), (1, 1, 1), (2, 1, 1), (3, 1, 3)]


@pytest.mark.parametrize("total", [50_000, 10**8, 10**10])
def test_pairs_at_the_threshold_meet_in_trees_of_any_depth(total):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side = rng.normal(size=x.shape)
    side -= (side * x).sum(1, keepdims=True) * x
    y = 0.95 * x + np.sqrt(1 - 0.95**2) * side / np.linalg.norm(side, axis=1, keepdims=True)
    met = np.zeros(len(x), bool)
    trees = trees_needed(levels(total), 0.95)
    for seed in range(trees):
        tree = grow(x, total, seed)
        (a, leaf_a), (b, leaf_b) = tree.leaves(x), tree.leaves(y)
        met[np.intersect1d(a + leaf_a * len(x), b + leaf_b * len(x)) % len(x)] = True
    assert met.mean() >= 0.93
