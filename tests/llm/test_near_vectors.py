"""Near duplicates among vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from epicurve.llm import near_vectors, queries


def _all_pairs(vectors, cosine=0.9):
    """(links, smallest id reached) of each id, from the full table of cosines."""
    ids = sorted(vectors)
    x = np.array([vectors[i] for i in ids], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= cosine
    first = np.arange(len(ids))
    while True:
        lower = np.where(near, first, len(ids)).min(1)
        if (lower == first).all():
            return {i: (int(n) - 1, ids[f]) for i, n, f in zip(ids, near.sum(1), first)}
        first = lower


def _found(df):
    return {r.vec_id: (r.n_links, r.component_id) for r in df.collect()}


def _cloud(rng, centre, n, spread):
    return [centre + spread * rng.standard_normal(len(centre)) / np.sqrt(len(centre)) for _ in range(n)]


def test_groups_larger_than_a_window(spark, monkeypatch):
    """A tight group, a loose one that its first vector does not reach, and many vectors of their own."""
    monkeypatch.setattr(near_vectors, "BLOCK", 90)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((2, 32))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    rows = [*_cloud(rng, centres[0], 400, 0.1), *_cloud(rng, centres[1], 300, 0.3), *rng.standard_normal((500, 32))]
    rows += [rows[0]] * 300
    vectors = dict(enumerate(np.array(rows)[rng.permutation(len(rows))]))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id bigint, embedding array<double>")
    assert _found(near_vectors.near_duplicates(df.repartition(5))) == _all_pairs(vectors)


def test_pairs_at_the_threshold(spark):
    """Pairs with cosines from 0.9 to 0.92: most are found, and nothing else is linked."""
    rng = np.random.default_rng(5)
    vectors = {}
    for i in range(1500):
        a, b = np.linalg.qr(rng.standard_normal((24, 2)))[0].T
        cosine = 0.9001 + 0.02 * rng.random()
        vectors[2 * i], vectors[2 * i + 1] = a, cosine * a + np.sqrt(1 - cosine**2) * b
    df = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id bigint, embedding array<double>")
    got, want = _found(near_vectors.near_duplicates(df)), _all_pairs(vectors)
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.9 * sum(n for n, _ in want.values())


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [1.0, None]), (7, [nan, 1.0]), (8, [inf, 1.0]),
        (9, [1.0]), (10, [5.0]), (None, [1.0, 0.0]), (12, [1e30, 0.0]), (12, [1e30, 0.0]), (13, [1.0, 0.0, 0.0]), (14, [-1.0, 0.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").selectExpr("*", "1 AS label", "2 AS size", "3 AS `a.b`")
    got = near_vectors.near_duplicates(df)
    assert got.count() == len(rows)
    alone = {i: (0, i) for i in (3, 4, 5, 6, 7, 8, 13, 14, None)}
    assert _found(got) == {1: (2, 1), 2: (2, 1), 12: (2, 1), 9: (1, 9), 10: (1, 9), **alone}
    assert near_vectors.near_duplicates(df.where("false")).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_stored_vectors(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    got, want = _found(queries.near_embeddings(spark, folder)), _all_pairs(vectors)
    assert got.keys() == want.keys() and all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in want.values())
    assert sum(got[i][1] == want[i][1] for i in want) >= 0.99 * len(want)
