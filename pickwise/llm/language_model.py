"""Language-model scores by logistic context mixing over bits.

A text is coded bit by bit. For each bit, one predictor per context length (the last 0 to
``ORDER`` bytes, and the bits of the current byte so far) gives a probability from how often
0 and 1 followed in the training texts. The predictions are combined in the logistic domain
with weights gated by the longest context seen before and how often it was, and refined by a
table that maps a prediction to what really followed. The sum over all bits is the text's log
probability.

The distinct stretches of ``ORDER + 1`` bytes of all texts are kept in a table that grows with
them, with how often each occurs in the training texts. Stretches that share their last
``NEAR`` bytes of context lie in one group, so a group holds all that followed its longer
contexts, and their counts are exact. What followed shorter contexts is held by every task.
Weights are fitted to all training stretches, part by part, leaving out each bit's own
occurrence; Spark averages them by how much each part says about them.
Equal stretches have equal costs, worked out once. The most common ones are held by every
task, all others are looked up by a join.

A unigram word model gives a base score. Its most common words are held by every task; all
other words are looked up by a join. Words are identified by 64-bit hashes.

A-Z count as lower case. Defined results: a null text is empty and costs only its end;
without training texts all counts are zero; repeated rows are scored alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise.llm.tables import corpus_table, stored
from pickwise.llm.text import BYTE_CODES, LOWER, Stretches, mix, sums_by_text, text_blocks, words

ORDER = 6
# Bytes of context by which stretches are grouped. Contexts shorter than that have at most 2**24 continuations.
NEAR = 3
# Most words, and most stretches of bytes with their costs, that every task holds.
COMMON_WORDS, COMMON_STRETCHES = 1 << 17, 1 << 22
BLOCK_BYTES = 1 << 20
# Keys that a task gathers before it merges equal ones, and bytes of text per group of keys, about.
GATHERED, GROUP_BYTES = 1 << 20, 2 << 20
# Stretches that are predicted at once, about.
PART = 1 << 15
GATES = (ORDER + 2) * 8
BUCKETS = 33
PRIOR = 0.02
# Weights from which a part starts, and how many observations they and the refining table's start count for.
START, START_COUNTS, TABLE_COUNTS = np.array([0, 0, 0.08, 0.15, 0.2, 0.2, 0.35]), 20.0, 200.0
# Newton steps per part, how often each may be halved, and the share of the loss below which a gain ends them.
STEPS, HALVINGS, SETTLED = 5, 8, 1e-3


def stretches_of_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``ORDER`` bytes before it in one number, and where each text's begin.

    A text ends with a zero byte; what lies before its start counts as zeros.
    """
    n = np.diff(offsets) + 1
    bounds = np.append(0, np.cumsum(n))
    flat = np.zeros(bounds[-1], np.uint64)
    flat[np.arange(len(data)) + np.repeat(np.arange(len(n)), n - 1)] = LOWER[data]
    place = np.minimum(np.arange(len(flat)) - np.repeat(bounds[:-1], n), ORDER).astype(np.uint8)
    packed = flat.copy()
    for k in range(1, ORDER + 1):
        before = np.zeros_like(flat)
        before[k:] = flat[:-k]
        before[place < k] = 0
        packed |= before << np.uint64(8 * k)
    return packed, bounds


def followed(values: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How often the first 0 to 8 bits of each value's last byte followed the bytes before it; ``values`` are sorted."""
    out = np.zeros((9, len(values)), np.int64)
    if len(values):
        change = values[1:] ^ values[:-1]
        for b in range(9):
            starts = np.append(0, np.flatnonzero(change >> np.uint64(8 - b)) + 1)
            out[b] = np.repeat(np.add.reduceat(n, starts), np.diff(np.append(starts, len(values))))
    return out


def last_bytes(packed: np.ndarray, k: int) -> np.ndarray:
    return packed & np.uint64((1 << 8 * k) - 1)


def short_contexts(packed: np.ndarray, n: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each context length below ``NEAR``: the stretches, sorted, and what ``followed``."""
    out = []
    for k in range(NEAR):
        values, count = _merged([last_bytes(packed, k + 1)], [n])
        out.append((values, followed(values, count)))
    return out


def inputs(packed: np.ndarray, n: np.ndarray, short: list, own: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Predictions in the logistic domain (bit, stretch, context length), gates and bits of stretches.

    All stretches that share their last ``NEAR`` bytes of context must be there.
    ``own`` occurrences of each stretch are left out of the counts.
    """
    bits = (packed >> np.arange(7, -1, -1, dtype=np.uint64)[:, None]) & np.uint64(1) == 1
    x = np.empty((*bits.shape, ORDER + 1), np.float32)
    longest, often, seen = np.zeros(bits.shape, np.int64), np.zeros(bits.shape), np.ones(bits.shape, bool)
    for k in range(ORDER + 1):
        values = last_bytes(packed, k + 1)
        if k < NEAR:
            total = short[k][1][:, np.searchsorted(short[k][0], values)]
        else:
            order = np.argsort(values, kind="stable")
            total = np.empty((9, len(values)), np.int64)
            total[:, order] = followed(values[order], n[order])
        other = total[:-1] - total[1:]
        ahead = np.log((total[1:] - own + PRIOR) / (other + PRIOR))
        x[..., k] = np.where(bits, ahead, -ahead)
        seen &= total[:-1] > own
        longest += seen
        np.copyto(often, total[:-1] - own, where=seen)
    return x, longest * 8 + np.minimum(7, np.log2(often + 1).astype(np.int64)), bits


def stretch(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


LADDER = squash((np.arange(BUCKETS) - BUCKETS // 2) / 2)


def table_cells(mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The refining table's cell below a prediction, and the share of the next."""
    at = np.clip(stretch(np.clip(mixed, 1e-8, 1 - 1e-8)) * 2 + BUCKETS // 2, 0, BUCKETS - 1.001)
    return at.astype(int), at % 1


def costs(packed: np.ndarray, n: np.ndarray, short: list, weights: np.ndarray, refined: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each of the stretches, as for ``inputs``."""
    x, gate, bits = inputs(packed, n, short)
    out = np.zeros(len(packed))
    for b in range(8):
        mixed = squash(np.einsum("ik,ik->i", x[b], weights[gate[b]]))
        cell, part = table_cells(mixed)
        table = refined[gate[b], cell] * (1 - part) + refined[gate[b], cell + 1] * part
        p = np.clip((mixed + table) / 2, 1e-7, 1 - 1e-7)
        out += np.log10(np.where(bits[b], p, 1 - p))
    return out


def fitted(x: np.ndarray, bit: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights for one gate's predictions ``x`` by Newton steps, shortened until they help, and the likelihood's curvature there."""
    def state(w):
        p = squash(x @ w.astype(x.dtype)).astype(float)
        return START_COUNTS / 2 * ((w - START) ** 2).sum() - often @ np.log(np.where(bit, p, 1 - p) + 1e-9), p

    def curvature(p):
        return ((x * (often * p * (1 - p)).astype(x.dtype)[:, None]).T @ x).astype(float)

    w = START
    loss, p = state(w)
    for _ in range(STEPS):
        pull = x.T @ (often * (bit - p)).astype(x.dtype) + START_COUNTS * (START - w)
        step = np.linalg.solve(curvature(p) + START_COUNTS * np.eye(ORDER + 1), pull)
        for _ in range(HALVINGS):
            better, there = state(w + step)
            if better < loss:
                break
            step = step / 2
        else:
            break
        settled = loss - better < SETTLED * loss
        w, loss, p = w + step, better, there
        if settled:
            break
    return w, curvature(p)


def evidence(packed: np.ndarray, n: np.ndarray, short: list) -> np.ndarray:
    """What training stretches say about each gate's weights and refining table, as sums over occurrences.

    Per gate: the curvature of the likelihood at the weights that suit them best, its product with them, and
    how many bits, and how many ones, fell to each cell.
    """
    out = np.zeros((GATES, (ORDER + 1) * (ORDER + 2) + 2 * BUCKETS))
    x, gate, bits = inputs(packed, n, short, own=1)
    x, gate, bits, n = x.reshape(-1, ORDER + 1), gate.ravel(), bits.ravel(), np.tile(n, 8)
    order = np.argsort(gate, kind="stable")
    edges = np.searchsorted(gate[order], np.arange(GATES + 1))
    for g in np.flatnonzero(np.diff(edges)):
        rows = order[edges[g]:edges[g + 1]]
        seen, bit, often = x[rows], bits[rows], n[rows].astype(float)
        w, curve = fitted(seen, bit, often)
        cell, part = table_cells(squash(seen @ w))
        cell += part > 0.5
        out[g] = np.concatenate([curve.ravel(), curve @ w, np.bincount(cell, often, BUCKETS), np.bincount(cell, often * bit, BUCKETS)])
    return out


def _merged(keys: list, counts: list) -> tuple[np.ndarray, np.ndarray]:
    key, index = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(index, np.concatenate(counts), len(key)).astype(np.int64)


def gathered(docs: DataFrame) -> DataFrame:
    """``kind, group, keys, counts`` of ``text, known``: kind 0 for words of known texts, 1 for stretches of bytes of all.

    Counts are those in known texts. A task passes on one row per group of keys; groups are merged where they meet.
    """
    groups = max(1, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP_BYTES)

    def count(batches):
        held = {0: ([], []), 1: ([], [])}

        def rows(kind):
            key, n = _merged(*held[kind])
            held[kind] = ([], [])
            dealt = last_bytes(key >> np.uint64(8), NEAR) if kind else key
            group = (mix(dealt) % np.uint64(groups)).astype(np.int32)
            order = np.argsort(group, kind="stable")
            key, n, group = key[order].view(np.int64), n[order], group[order]
            found, starts = np.unique(group, return_index=True)
            edges = np.append(starts, len(key)).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), kind, np.int32)), pa.array(found), pa.ListArray.from_arrays(edges, pa.array(key)),
                 pa.ListArray.from_arrays(edges, pa.array(n.astype(np.int32)))], ["kind", "group", "keys", "counts"])

        for batch in batches:
            for known in (True, False):
                texts = batch.filter(pc.equal(batch.column(1), known)).column(0)
                for _, offsets, data in text_blocks(texts, BLOCK_BYTES):
                    found = {1: stretches_of_bytes(data, offsets)[0]}
                    if known:
                        starts, ends, _ = words(data, offsets)
                        found[0] = Stretches(BYTE_CODES[LOWER[data]]).hash(starts, ends)
                    for kind, values in found.items():
                        key, n = np.unique(values, return_counts=True)
                        held[kind][0].append(key)
                        held[kind][1].append(n * known)
                        if sum(map(len, held[kind][0])) > GATHERED:
                            key, n = _merged(*held[kind])
                            held[kind] = ([key], [n])
                            if len(key) > GATHERED // 2:
                                yield rows(kind)
        for kind in held:
            if held[kind][0]:
                yield rows(kind)

    def merge(table: pa.Table) -> pa.Table:
        keys, counts = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("keys", "counts"))
        key, n = _merged([keys], [counts])
        edges = pa.array([0, len(key)], pa.int32())
        return pa.table({"kind": table.column("kind")[:1], "group": table.column("group")[:1],
                         "keys": pa.ListArray.from_arrays(edges, pa.array(key)), "counts": pa.ListArray.from_arrays(edges, pa.array(n))})

    found = docs.select("text", "known").mapInArrow(count, "kind int, group int, keys array<bigint>, counts array<int>")
    return found.groupBy("kind", "group").applyInArrow(merge, "kind int, group int, keys array<bigint>, counts array<bigint>")


def each_group(batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys, sorted, and counts of each row of ``keys, counts``."""
    for batch in batches:
        for keys, counts in zip(batch.column(0), batch.column(1)):
            yield keys.values.to_numpy().view(np.uint64), counts.values.to_numpy()


def each_part(batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of stretches, about ``PART`` at a time; those with the same last ``NEAR`` bytes of context stay together."""
    for key, n in each_group(batches):
        near = mix(last_bytes(key >> np.uint64(8), NEAR))
        order = np.argsort(near, kind="stable")
        starts = np.flatnonzero(np.diff(near[order])) + 1
        cuts = starts[np.diff(starts // PART, prepend=0) > 0]
        yield from zip(np.split(key[order], cuts), np.split(n[order], cuts))


def flat(groups: DataFrame) -> DataFrame:
    """``key, n`` of grouped counts."""
    def rows(batches):
        for key, n in each_group(batches):
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

    return groups.select("keys", "counts").mapInArrow(rows, "key bigint, n bigint")


def near_counts(groups: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The last ``NEAR`` bytes of all stretches, and how often each occurs."""
    def rows(batches):
        held = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for key, n in each_group(batches):
            held = _merged([held[0], last_bytes(key, NEAR)], [held[1], n])
        yield pa.RecordBatch.from_arrays([pa.array(held[0].view(np.int64)), pa.array(held[1])], ["key", "n"])

    # At most 2**24 rows, and far fewer in any language.
    return held_table(groups.select("keys", "counts").mapInArrow(rows, "key bigint, n bigint").groupBy("key").agg(F.sum("n")))


def train(groups: DataFrame, near) -> tuple[np.ndarray, np.ndarray]:
    """Weights and refining table, learnt on all training stretches in ``groups``; ``near`` is a broadcast of ``near_counts``."""
    def learn(batches):
        short, total = short_contexts(*near.value), np.zeros((GATES, (ORDER + 1) * (ORDER + 2) + 2 * BUCKETS))
        for key, n in each_part(batches):
            if n.any():
                total += evidence(key[n > 0], n[n > 0], short)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    # One number per place of a table of fixed size.
    found = groups.select("keys", "counts").mapInArrow(learn, "place bigint, value double").groupBy("place").agg(F.sum("value")).toArrow()
    total = np.zeros((GATES, (ORDER + 1) * (ORDER + 2) + 2 * BUCKETS))
    total.reshape(-1)[found.column(0).to_numpy()] = found.column(1).to_numpy()
    curve, pull, n, ones = np.split(total, np.cumsum([(ORDER + 1) ** 2, ORDER + 1, BUCKETS]), axis=1)
    curve = curve.reshape(GATES, ORDER + 1, ORDER + 1) + START_COUNTS * np.eye(ORDER + 1)
    weights = np.linalg.solve(curve, (pull + START_COUNTS * START)[..., None])[..., 0]
    return weights, (ones + TABLE_COUNTS * LADDER) / (n + TABLE_COUNTS)


def priced(groups: DataFrame, near, learnt: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``key, n, worth`` of all stretches in ``groups``: how often each occurs in training texts, and its log probability."""
    def rows(batches):
        short = short_contexts(*near.value)
        for key, n in each_part(batches):
            cost = costs(key, n, short, *learnt)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n), pa.array(cost.astype(np.float32))],
                                             ["key", "n", "worth"])

    return groups.select("keys", "counts").mapInArrow(rows, "key bigint, n bigint, worth float")


def most_common(counts: DataFrame, most: int) -> DataFrame:
    """The most common keys of ``counts``: as many whole frequency classes as hold at most ``most``."""
    level = F.floor(F.log2(F.col("n") + 1) * 8).cast("int")
    total, least = 0, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    return counts.where(level >= (least if least is not None else 1 << 30))


def held_table(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys, sorted, and values of a table of bounded size."""
    found = rows.toArrow()
    key = found.column(0).to_numpy().view(np.uint64)
    order = np.argsort(key)
    return key[order], found.column(1).to_numpy()[order]


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key is, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), int), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def score(docs: DataFrame, training: Column) -> DataFrame:
    """Scores of all ``docs`` (``doc_id, text``) by models of those that ``training`` holds for."""
    known = F.coalesce(training, F.lit(False))
    counts = stored(gathered(docs.select("text", known.alias("known"))), "text-counts")
    by_word = flat(counts.where("kind = 0"))
    texts = docs.where(known).count()
    n, v = by_word.agg(F.sum("n"), F.count(F.lit(1))).first()
    n, v = (n or 0) + texts, v + (texts > 0)
    groups = counts.where("kind = 1")
    share = docs.sparkSession.sparkContext.broadcast
    near = share(near_counts(groups))
    by_stretch = stored(priced(groups, near, train(groups, near)), "stretch-costs")
    prices = share(held_table(most_common(by_stretch, COMMON_STRETCHES).select("key", "worth")))
    counted = share(held_table(most_common(by_word, COMMON_WORDS)))
    none, end = math.log10(0.5), math.log10(texts + 0.5)

    def scored(batches):
        keys, often = counted.value
        worth = np.append(np.log10(often + 0.5), none)
        priced_keys, price = prices.value
        price = np.append(price, 0).astype(float)
        for batch in batches:
            out = []
            for _, offsets, data in text_blocks(batch.column(1), BLOCK_BYTES):
                starts, ends, first = words(data, offsets)
                word = Stretches(BYTE_CODES[LOWER[data]]).hash(starts, ends)
                at, common = look_up(keys, word)
                packed, bounds = stretches_of_bytes(data, offsets)
                distinct, index = np.unique(packed, return_inverse=True)
                where, ready = look_up(priced_keys, distinct)
                cost, ready = price[np.where(ready, where, -1)][index], ready[index]
                out.append((np.diff(first) + 1, sums_by_text(common.astype(np.int64), first) + (texts > 0),
                            sums_by_text(np.where(common, worth[at], none), first) + end, sums_by_text(cost, bounds),
                            sums_by_text(~common, first), word[~common].view(np.int64),
                            sums_by_text(~ready, bounds), packed[~ready].view(np.int64)))
            columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0)] * 8
            rare = [pa.ListArray.from_arrays(np.append(0, np.cumsum(size)).astype(np.int32), pa.array(keys.astype(np.int64)))
                    for size, keys in (columns[4:6], columns[6:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c.astype(t)) for c, t in zip(columns[:4], ("i8", "i8", "f8", "f8"))), *rare],
                ["doc_id", "n_tokens", "n_known", "base", "held", "rare_words", "rare_stretches"])

    schema = docs.select("doc_id").schema
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("base", "double"), ("held", "double")):
        schema = schema.add(name, kind)
    for name in ("rare_words", "rare_stretches"):
        schema = schema.add(name, T.ArrayType(T.LongType()))
    rows = docs.select("doc_id", "text").mapInArrow(scored, schema)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "text-scores")

    def looked_up(column, worths, prefix):
        return (rows.select("row", F.explode(column).alias("key")).join(worths, "key").groupBy("row")
                .agg(F.count(F.lit(1)).alias(f"{prefix}_found"), F.sum("worth").alias(f"{prefix}_worth")))

    word_worths = by_word.select("key", (F.log10(F.col("n") + 0.5) - none).alias("worth"))
    found = rows.join(looked_up("rare_words", word_worths, "word"), "row", "left").join(
        looked_up("rare_stretches", by_stretch.select("key", "worth"), "stretch"), "row", "left")
    base = F.col("base") + F.coalesce("word_worth", F.lit(0.0)) - F.col("n_tokens") * math.log10(n + 0.5 * (v + 1))
    return found.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("word_found", F.lit(0))).alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"), base.alias("base_score"),
        (F.col("held") + F.coalesce("stretch_worth", F.lit(0.0))).alias("score"))


def held_out() -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document, with a word model's for comparison."""
    scores = score(corpus_table(spark, folder, "documents"), ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), *scores.columns[1:])
