"""The real-time scorer in batch against DuckDB and the hand-computed example."""

from __future__ import annotations

import math

import pytest
from conftest import assert_same, duck, duck_rows, rows

from pickwise import schemas
from pickwise.operators import neighbors
from pickwise.plans import events
from pickwise.plans import realtime as plan


@pytest.mark.parametrize("name,fn,sql,cols", [
    ("recent", plan.recent_ratings, plan.RECENT_RATINGS_SQL, ["userId", "pos", "productId", "score", "timestamp"]),
    ("candidates", plan.top_unseen_neighbors, plan.TOP_UNSEEN_NEIGHBORS_SQL, ["userId", "rank", "productId", "sim"]),
    ("evidence", plan.candidate_evidence, plan.CANDIDATE_EVIDENCE_SQL,
     ["userId", "productId", "weighted", "up", "down"]),
    ("scores", plan.score_latest_ratings, plan.SCORE_LATEST_RATINGS_SQL, ["userId", "rank", "productId", "score"]),
])
def test_scorer_steps_match_sql(spark, sf001, name, fn, sql, cols):
    assert_same(rows(fn(spark, sf001), cols), duck_rows(duck(sf001), sql))


def test_event_neighbors_match_sql(spark, sf001):
    got = rows(events.event_neighbors(spark, sf001))
    assert_same(got, duck_rows(duck(sf001), events.EVENT_NEIGHBORS_SQL))


def _example(spark):
    sims = [(1, 2, 0.9), (1, 3, 0.8), (1, 4, 0.7), (1, 5, 0.65), (2, 10, 0.9), (2, 11, 0.7), (2, 12, 0.8),
            (2, 13, 0.75), (3, 10, 0.6)]
    lists = {}
    for a, b, s in sims:
        lists.setdefault(a, []).append((b, s))
        lists.setdefault(b, []).append((a, s))
    neighbor_lists = spark.createDataFrame(sorted(lists.items()), schemas.NEIGHBOR_LIST)
    history = [(7, p, s, t) for t, (p, s) in enumerate(
        [(4, 1.0), (13, 4.5), (12, 2.0), (11, 3.0), (10, 5.0), (1, 4.0)], start=100)]
    history.append((8, 99, 4.0, 100))
    return spark.createDataFrame(history, schemas.RATING), neighbors.edges(neighbor_lists)


def test_backfill_matches_sql(spark, sf001):
    got = rows(plan.backfill_stream_recs(spark, sf001), ["userId", "recs"])
    def flat(nested):
        return sorted((u, i, r[0], r[1]) for u, recs in nested for i, r in enumerate(recs))
    expected = duck_rows(duck(sf001), plan.BACKFILL_STREAM_RECS_SQL)
    assert sorted(u for u, _ in got) == sorted(u for u, _ in expected)
    assert_same(flat(got), flat(expected))


def test_cold_start_fallback_matches_sql(spark, sf001):
    got = rows(plan.cold_start_fallback(spark, sf001), ["userId", "recs", "source"])
    assert_same(got, duck_rows(duck(sf001), plan.COLD_START_FALLBACK_SQL))
