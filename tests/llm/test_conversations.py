"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import random
import re
from heapq import heappop, heappush

import pytest

from pickwise.llm import conversations

LEGAL = re.compile(r"(s?(ua)+)?")


def cheapest(turns: str) -> tuple[int, str]:
    """Lowest cost and first audit of all edits, by trying them in order of cost and audit."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, i, roles = heappop(queue)
        if i == len(turns) and LEGAL.fullmatch(roles):
            return cost, audit
        state = (i, roles[-1:], len(roles) > 1, len(roles) == 0)
        if state in done:
            continue
        done.add(state)
        following = "u" if roles[-1:] in ("", "s", "a") else "a"
        heappush(queue, (cost + 2, audit + "I", i, roles + following))
        if i < len(turns):
            turn = turns[i]
            heappush(queue, (cost + 3, audit + "D", i + 1, roles))
            if turn != "x":
                stays = cost + turn.isupper()
                heappush(queue, (stays + 2, audit + "R", i + 1, roles + following))
                if turn.lower() == following or (turn.lower() == "s" and not roles):
                    heappush(queue, (stays, audit + "K", i + 1, roles + turn.lower()))


@pytest.mark.parametrize("block", [3, conversations.BLOCK])
def test_repairs_are_the_cheapest(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    r = random.Random(5)
    for _ in range(400):
        turns = "".join(r.choice("sSuUaAuauaoOx") for _ in range(r.randrange(10)))
        assert conversations.repair(turns) == cheapest(turns), turns


def test_long_conversation_is_repaired_in_blocks():
    turns = "s" + "ua" * 2000 + "x" + "ua" * 2000
    assert conversations.repair(turns) == (3, "K" * 4001 + "D" + "K" * 4000)


def test_reports(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "Two"),
        (3, 5, "assistant", "Alone."),
        (4, None, None, None), (4, None, "user", "  \t\n"),
        (None, 1, "user", "No id."), (None, 2, "tool", "Result."),
    ]
    got = {r["conv_id"]: r.asDict() for r in conversations.repaired_conversations(
        spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}

    def report(conv, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired):
        return {"conv_id": conv, "gaps": gaps, "blank": blank, "duplicate": duplicate, "truncated": truncated,
                "illegal": illegal, "cost": cost, "audit": audit,
                "repaired_sha256": hashlib.sha256(repaired.encode()).hexdigest()}

    assert got == {
        1: report(1, 0, 0, 0, 0, 0, 0, "KKK", "system:Be kind.\nuser:Hi!\nassistant:Hello."),
        2: report(2, 2, 0, 1, 1, 1, 4, "KDK", "user:One?\nassistant:Two"),
        3: report(3, 0, 0, 0, 0, 0, 2, "IK", "user:\nassistant:Alone."),
        4: report(4, 0, 2, 0, 0, 1, 6, "DD", ""),
        None: report(None, 0, 0, 0, 0, 1, 2, "KR", "user:No id.\nassistant:Result."),
    }
    empty = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversations.repaired_conversations(empty).count() == 0
