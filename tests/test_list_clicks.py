"""Clicks on live lists, against a replay of the log one record at a time."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest
from conftest import duck

from pickwise.plans import list_clicks
from pickwise.plans.events import PARSE_RATING_EVENTS_SQL

VIEW = re.compile(r"GET /product/([0-9]+) 200 [0-9]+ms uid=([0-9]+)")


def replayed(tables):
    """Keeps every user's ratings as the log goes by, and scores a list at each rating event."""
    con = duck(tables)
    history, rated = defaultdict(list), defaultdict(set)
    for user, product, score, at in con.execute("SELECT userId, productId, score, timestamp FROM rating_history").fetchall():
        rated[user].add(product)
        if score is not None and at is not None:
            history[user].append((-at, product, -score))
    near = {}
    for product, recs in con.execute("SELECT productId, recs FROM neighbor_lists").fetchall():
        near[product] = {r["productId"]: r["score"] for r in recs if r and r["productId"] is not None}
    events = {tuple(r[:2]): r[2:] for r in con.execute(PARSE_RATING_EVENTS_SQL).fetchall()}
    standing, found = {}, {}
    log = con.execute("SELECT DISTINCT log_partition, log_offset, value, log_time::TIMESTAMP AS logged FROM app_log "
                      "ORDER BY logged, log_partition, log_offset").fetchall()
    for part, offset, value, _ in log:
        view = VIEW.search(value)
        if (part, offset) in events:
            user, product, score, at = events[part, offset]
            rated[user].add(product)
            history[user].append((-at, product, -score))
            recent = sorted(history[user])[:21]
            unseen = [(sim is None, -(sim or 0), c) for c, sim in near.get(product, {}).items() if c not in rated[user]]
            shown = {c for _, _, c in sorted(unseen)[:20] if any((near.get(c, {}).get(r) or 0) > 0.6 for _, r, _ in recent)}
            standing[user] = found[part, offset] = [user, shown, 0, 0]
        elif view and "PRODUCT_RATING_PREFIX:" not in value and int(view[2]) in standing:
            current = standing[int(view[2])]
            current[2] += 1
            current[3] += int(view[1]) in current[1]
    return {key: (user, len(shown), views, clicks) for key, (user, shown, views, clicks) in found.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clicks_equal_a_replay(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables beside the test data")
    got = {(r["log_partition"], r["log_offset"]): (r["userId"], r["listed"], r["views"], r["clicks"])
           for r in list_clicks.live_list_clicks(spark, tables).collect()}
    expected = replayed(tables)
    assert got == expected
    assert sum(views for _, _, views, _ in expected.values()) > 0
