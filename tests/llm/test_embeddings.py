"""Whitening and inner-product search against brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import pivot_search, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, x string, row string"


def usable(rows):
    return [(i, v) for i, v, *_ in rows if v and all(e is not None and math.isfinite(e) for e in v)]


@pytest.fixture(scope="module")
def vectors():
    """Clustered vectors, one of them very frequent, and odd rows."""
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 7))
    rows = [(i, (centres[i % 6] + rng.normal(size=7) / 9).astype(np.float32).tolist()) for i in range(500)]
    rows += [(500 + i, rows[3][1]) for i in range(250)]
    rows += [(900, None), (901, []), (902, [None] * 7), (903, [math.nan] * 7), (904, [math.inf] + [0.0] * 6), (905, [1.0] * 6)]
    rows += [(None, rows[3][1]), (100, rows[7][1]), (100, rows[7][1]), (910, [0.0] * 7)]
    random.Random(1).shuffle(rows)
    return [(*row, 1, "clash", None) for row in rows]


def plain_top(rows, divisor, k):
    rows = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v in usable(rows) if len(v) == 7]
    found = []
    for n, (query, x) in enumerate(rows):
        if query is not None and query % divisor == 0:
            hits = sorted((-int(x @ y), i is None, i or 0) for m, (i, y) in enumerate(rows) if m != n)[:k]
            found += [(query, rank + 1, None if none else i, -score) for rank, (score, none, i) in enumerate(hits)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("settings", [{}, {"block_rows": 60, "query_group": 5, "pivots": 5}, {"k": 1000, "block_rows": 300}])
def test_search_matches_brute_force(spark, vectors, settings):
    table = spark.createDataFrame(vectors, SCHEMA).repartition(4)
    got = pivot_search.top_products(table, F.col("vec_id") % 20 == 0, **settings)
    assert sorted(map(tuple, got.collect()), key=repr) == plain_top(vectors, 20, settings.get("k", 5))


def test_rings_without_better_hits_are_skipped(monkeypatch):
    rng = np.random.default_rng(2)
    centres = 1000 * rng.normal(size=(8, 16))
    x = np.floor(np.repeat(centres, 200, axis=0) + rng.normal(size=(1600, 16)))
    space = pivot_search.Space(pivot_search.choose_pivots(x, 8), float((x * x).sum(axis=1).max()))
    gaps = space.distances(x, query=False)
    import pyarrow as pa

    block = pa.table({
        "x": pa.array(x.astype(int).tolist()), "pivot": gaps.argmin(axis=1), "gap": gaps.min(axis=1),
        "vec_id": np.arange(1600), "row": np.arange(1600),
    })
    rings, visited = pivot_search.Rings(space, block), []
    scores = rings.scores
    monkeypatch.setattr(rings, "scores", lambda x, low, high: visited.append(high - low) or scores(x, low, high))
    query = x[:1] * (space.longest / (x[0] @ x[0])) ** 0.5
    rings.search(query, np.array([-1]), np.array([pivot_search.NO_FLOOR]), 5)
    assert 0 < sum(visited) <= 400


def test_scatter_is_exact():
    rng = np.random.default_rng(3)
    for low, high, n in ((0, 1, 1), (-5, 900, 130), (-(2**50), 2**50, 70)):
        x = rng.integers(low, high, (n, 4))
        sums, products = whitening.scatter(x)
        y = x.astype(object)
        assert sums.tolist() == y.sum(axis=0).tolist() and products.tolist() == (y.T @ y).tolist()


def test_whitening_matches_numpy(spark, vectors):
    table = spark.createDataFrame(vectors, SCHEMA).repartition(4)
    fitted = whitening.fit_whitening(table, 5)
    rows = whitening.whiten(table, fitted).collect()
    kept = [(i, np.floor(1024 * np.array(v)).astype(int) + 100_000) for i, v in usable(vectors) if len(v) == 7]
    x = np.array([v for _, v in kept])
    n, sums = len(x), x.sum(axis=0)
    assert fitted.n == n and fitted.sums == sums.tolist()
    want = sorted((repr(i), int(((n * v - sums) ** 2).sum())) for i, v in kept)
    assert sorted((repr(r.vec_id), int(r.deviation)) for r in rows) == want
    white = np.array([r.whitened for r in rows])
    assert np.abs(white.T @ white / n - np.eye(5)).max() < 1e-9 and fitted.identity_error < 1e-9
    variances = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(fitted.explained, variances[:5] / variances.sum(), rtol=1e-9)


def test_too_little_to_whiten(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert whitening.fit_whitening(none) is None and whitening.whiten(none, None).count() == 0
    assert pivot_search.top_products(none, F.lit(True)).count() == 0
    equal = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    fitted = whitening.fit_whitening(equal)
    assert [(r.vec_id, int(r.deviation), r.whitened) for r in whitening.whiten(equal, fitted).orderBy("vec_id").collect()] == [(1, 0, []), (2, 0, [])]
    # A single row asks and finds nothing.
    assert pivot_search.top_products(equal.limit(1), F.lit(True)).count() == 0
