"""Plan checks: no all-pairs joins, no row-at-a-time Python, no single-partition windows."""

from __future__ import annotations

import pytest

from pickwise.plans import events, realtime

QUERIES = [
    
    
    events.parse_rating_events, events.rejected_rating_events, events.parse_recent_ratings,
    events.similarity_edges, events.event_neighbors, realtime.recent_ratings, realtime.top_unseen_neighbors,
    realtime.candidate_evidence, realtime.score_latest_ratings,
    
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_plan_has_no_pairwise_join_or_row_udf(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan, banned
    assert "SinglePartition" not in plan


def test_recent_window_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(realtime.recent_ratings(spark, sf0001))
    assert "WindowGroupLimit" in plan
