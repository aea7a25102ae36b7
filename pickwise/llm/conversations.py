"""Conversation structure repair: turns aligned to the alternation of user and assistant.

A well-formed conversation is empty, or an optional system turn followed by pairs of a
user turn and an assistant turn. Each turn can be kept, given the other role (rerole) or
deleted, and empty turns can be inserted; blank and duplicate turns must be deleted, and
a truncated turn that stays costs a little. The cheapest sequence of edits is found by
Wagner-Fischer alignment of the turns to the string of roles of every length that could
still be cheapest. The best cost so far bounds how far an alignment may stray from the
diagonal (Ukkonen's band). Among equally cheap results the backtraced audits are
compared, and the alphabetically first one wins.

Long conversations are aligned in blocks of ``BLOCK`` turns, from the last to the first:
what the turns after a block cost depends only on the role that has to come next, so the
result stays exact and the work grows with the number of turns.

Turns reach the aligner as one letter each, sorted by Spark. The texts are read in a
second sorted pass that applies the edits as they stream by, so no task ever holds the
texts of a conversation, however long it is.

Defined results: turns are ordered by turn number, nulls first, then role, then content;
a null text or role is an empty one; a role is judged by its first letter, and one that
starts with neither ``s``, ``u`` nor ``a`` can't be kept; a null conversation id is an
id like any other; other columns are ignored; an empty table stays empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm.tables import stored

# Costs of the edits, and of leaving a truncated turn in.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# Turns aligned at once.
BLOCK = 24
NEVER = 1 << 40

# What has been written so far, by what may come next: anything, the first pair after a
# system turn, a user turn (or the end), an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The turns to insert if the conversation stops there, and their cost.
AT_END = (("", 0), ("II", 2 * INSERT), ("", 0), ("I", INSERT))


def grammar(start: int, length: int) -> Iterator[tuple[str, int]]:
    """The role strings of ``length`` that may come at ``start``, and what may follow each."""
    first = "au" if start == ASSISTANT else "ua"
    roles = (first * (length // 2 + 1))[:length]
    yield roles, start if not length else ASSISTANT if roles[-1] == "u" else USER
    if start == START and length:
        roles = "s" + ("ua" * length)[:length - 1]
        yield roles, SYSTEM if length == 1 else ASSISTANT if roles[-1] == "u" else USER


def align(turns: str, roles: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits that turn ``turns`` into ``roles``, if they cost ``limit`` at most.

    Nothing is inserted after the last turn. Of equally cheap edits the first in the alphabet are given.
    """
    n, m = len(turns), len(roles)
    left, right = limit // DELETE, limit // INSERT  # how far deletions and insertions can lead from the diagonal
    rows = [{} for _ in range(n)] + [{m: 0}]
    for i in range(n - 1, -1, -1):
        turn, after, row = turns[i], rows[i + 1], rows[i]
        initial, stays = turn.lower(), TRUNCATED if turn.isupper() else 0
        for j in range(min(m, i + right), max(0, i - left) - 1, -1):
            best = after.get(j, NEVER) + DELETE
            if j < m:
                role = roles[j]
                if turn != "x":
                    if role == initial:
                        best = min(best, after.get(j + 1, NEVER) + stays)
                    elif role != "s":
                        best = min(best, after.get(j + 1, NEVER) + stays + REROLE)
                if role != "s":
                    best = min(best, row.get(j + 1, NEVER) + INSERT)
            if best <= limit:
                row[j] = best
    if 0 not in rows[0]:
        return None
    i = j = 0
    audit = []
    while i < n:
        cost, turn = rows[i][j], turns[i]
        if rows[i + 1].get(j, NEVER) + DELETE == cost:
            audit.append("D")
            i += 1
        elif j < m and roles[j] != "s" and rows[i].get(j + 1, NEVER) + INSERT == cost:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if roles[j] == turn.lower() else "R")
            i, j = i + 1, j + 1
    return rows[0][0], "".join(audit)


@lru_cache(maxsize=1 << 16)
def best_block(turns: str, start: int, after: tuple[int, ...]) -> tuple[int, str, int]:
    """Total cost, audit and what follows, for turns of which those after them cost ``after``."""
    n, best = len(turns), (NEVER, "", START)
    must_go = turns.count("x")
    limit = n * DELETE + after[start]  # deleting everything
    for length in sorted(range(2 * n + limit // INSERT + 1), key=lambda k: (abs(k - n + must_go), k)):
        # Turns to delete or insert at least, for this length.
        if must_go * DELETE + max(0, n - must_go - length) * DELETE + max(0, length - n + must_go) * INSERT > limit:
            continue
        for roles, following in grammar(start, length):
            found = align(turns, roles, limit - after[following]) if after[following] <= limit else None
            if found:
                best = min(best, (found[0] + after[following], found[1], following))
                limit = min(limit, best[0])
    return best


def repair(turns: str) -> tuple[int, str]:
    """The lowest cost of repairing ``turns`` (a letter each), and the first audit of that cost."""
    blocks = [turns[i:i + BLOCK] for i in range(0, len(turns), BLOCK)]
    after = [tuple(cost for _, cost in AT_END)]
    for block in reversed(blocks[1:]):
        costs = [best_block(block, start, after[-1])[0] for start in range(4)]
        after.append(tuple(costs))
    total, state, audit = 0, START, []
    for k, (block, costs) in enumerate(zip(blocks, reversed(after))):
        cost, edits, state = best_block(block, state, costs)
        total = total if k else cost
        audit.append(edits)
    return total, "".join(audit) + AT_END[state][0]


def letter() -> Column:
    """A turn as one letter: its role's initial (``o`` if that fits nowhere), as a capital if truncated; ``x`` if blank."""
    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), -1, 1)
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o")
    return F.when(last == "", "x").when(last.isin(".", "!", "?"), initial).otherwise(F.upper(initial))


REPORT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
          "audit string")
LEGAL = {"su", "ua", "au"}


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One report a conversation, from sorted rows of ``conv_id, turn, initial, letter, content``."""
    def report(conv, numbers, letters, initials, duplicate, blank) -> dict:
        cost, audit = repair("".join(letters))
        low, high, distinct = numbers
        return {"conv_id": conv, "gaps": high - low + 1 - distinct if distinct else 0, "blank": blank,
                "duplicate": duplicate, "truncated": sum(x.isupper() for x in letters),
                "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])), "cost": cost, "audit": audit}

    names = REPORT.replace(" bigint", "").replace(" string", "").split(", ")
    schema = pa.schema([(name, pa.string() if name == "audit" else pa.int64()) for name in names])
    current, state = None, None
    for batch in batches:
        done = []
        for conv, turn, initial, letter, content in zip(*(c.to_pylist() for c in batch.columns)):
            if state is None or conv != current:
                if state is not None:
                    done.append(report(current, *state[:-1]))
                current, state = conv, [[0, 0, 0], [], [], 0, 0, set()]
            numbers, letters, initials, _, _, seen = state
            if turn is not None and (not numbers[2] or turn != numbers[1]):
                numbers[:] = [numbers[0] if numbers[2] else turn, turn, numbers[2] + 1]
            if letter == "x":
                state[4] += 1
            elif content in seen:
                state[3] += 1
                letter = "x"
            seen.add(content)
            letters.append(letter)
            initials.append(initial)
        yield pa.RecordBatch.from_pylist(done, schema)
    if state is not None:
        yield pa.RecordBatch.from_pylist([report(current, *state[:-1])], schema)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The checksum of each repaired conversation: its audit comes first, then its turns in order."""
    def finish(conv, digest, edits, written):
        for _ in range(len(edits)):  # turns inserted at the end
            written = add(digest, written, None, "")
        return conv, digest.hexdigest()

    def add(digest, written, role, text):
        """Append a turn; without a role it takes the one that has to come next."""
        role = role or ("assistant" if written == "u" else "user")
        digest.update(f"{chr(10) if written else ''}{role}:{text}".encode())
        return role[0]

    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
    current, state = None, None
    for batch in batches:
        done = []
        for conv, role, text, audit in zip(*(c.to_pylist() for c in batch.columns)):
            if audit is not None:
                if state is not None:
                    done.append(finish(current, *state))
                current, state = conv, (hashlib.sha256(), bytearray(audit[::-1].encode()), "")
                continue
            digest, edits, written = state
            while (edit := chr(edits.pop())) == "I":
                written = add(digest, written, None, "")
            if edit != "D":
                written = add(digest, written, role if edit == "K" else None, text)
            state = digest, edits, written
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t.type) for k, t in enumerate(schema)], schema=schema)
    if state is not None:
        conv, value = finish(current, *state)
        yield pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([value])], schema=schema)


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """A report per conversation of ``turns`` (``conv_id, turn, role, text``), with the repaired text's checksum.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by their
    first fault; ``illegal`` counts neighbours whose roles can't follow each other; ``audit`` has a letter
    per edit: Keep, Rerole, Delete or Insert.
    """
    turns = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).withColumn(
        "content", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))
    order = ["conv_id", "turn", "role", "content"]
    light = turns.select("conv_id", "turn", "role", "content", F.substring("role", 1, 1).alias("initial"), letter().alias("letter"))
    reports = stored(light.repartition("conv_id").sortWithinPartitions(*order)
                     .select("conv_id", "turn", "initial", "letter", "content").mapInArrow(_audit, REPORT), "conversation-audits")
    nothing = F.lit(None)
    audits = reports.select("conv_id", nothing.cast("bigint").alias("turn"), nothing.cast("string").alias("role"),
                            nothing.cast("string").alias("text"), nothing.cast("string").alias("content"), "audit")
    both = audits.unionByName(turns.withColumn("audit", nothing.cast("string")))
    texts = (both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "content")
             .select("conv_id", "role", "text", "audit").mapInArrow(_apply, "conv_id bigint, repaired_sha256 string"))
    return reports.join(texts.withColumnRenamed("conv_id", "_conv"), F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")
