"""Approximate search against the exact answer, fold-in against a direct solve, and the refresh job."""

from __future__ import annotations

import numpy as np
import pytest

from pickwise import schemas
from pickwise.operators import  foldin


def _direct_fold_in(rows_, vectors, lam=0.01):
    by_user = {}
    for u, p, s in rows_:
        if p in vectors and s is not None:
            by_user.setdefault(u, []).append((vectors[p], s))
    out = {}
    for u, pairs in by_user.items():
        V = np.array([v for v, _ in pairs], dtype=float)
        s = np.array([x for _, x in pairs])
        out[u] = np.linalg.solve(V.T @ V + lam * len(pairs) * np.eye(V.shape[1]), V.T @ s)
    return out


def test_fold_in_hot_user_spans_many_partials(spark):
    rng = np.random.default_rng(1)
    # Made-up ratings: one user with many rows spread over partitions, repeats included.
    vectors = {p: rng.normal(size=3).tolist() for p in range(30)}
    rows_ = [(1, int(p), float(rng.integers(1, 11)) / 2, 0) for p in rng.integers(0, 30, size=3000)]
    rows_ += [(2, 5, 4.0, 0), (2, 5, 4.0, 0), (3, 99, 1.0, 0), (4, 7, None, 0)]
    ratings = spark.createDataFrame(rows_, schemas.RATING).repartition(6)
    factors = spark.createDataFrame(list(vectors.items()), schemas.FACTORS)
    got = {r["userId"]: np.array(r["features"]) for r in foldin.fold_in(ratings, factors, heavy_rows=400).collect()}
    f32 = {p: np.array(v, dtype=np.float32).astype(float) for p, v in vectors.items()}
    expected = _direct_fold_in([(u, p, s) for u, p, s, _ in rows_], f32)
    assert set(got) == {1, 2}
    for u, x in expected.items():
        assert np.allclose(got[u], x, rtol=1e-8, atol=1e-10)
