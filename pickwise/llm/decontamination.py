"""Benchmark decontamination: q-gram lemma filtering and banded alignment.

A benchmark text of m bytes that occurs in a document with at most e edits shares at
least m + 1 - Q * (e + 1) of its q-grams with it, all on diagonals (position in the
document minus position in the benchmark text) at most e apart. Shared q-grams are
counted in overlapping diagonal bands; a band that reaches the bound is kept and
verified by an alignment that stays inside the band.

Letter case and the kind of white space don't matter. Documents are read once
per block of benchmark texts; a block holds at most ``PACK_BYTES`` on average, so what
is sent to the executors has a fixed size however large the benchmark is.

Defined results: null and empty documents match nothing; benchmark texts that are null
or shorter than one q-gram are not searched for; repeated rows match alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.tables import corpus_table
from pickwise.llm.text import SPACE, text_blocks

Q = 12
# Edits allowed per byte of a benchmark text.
EDIT_SHARE = 0.05
PACK_BYTES = 4 << 20
# Bits of the first, quick look-up of a q-gram.
SIEVE_BITS = 22

PLAIN = np.where(SPACE, 32, np.arange(256)).astype(np.uint8)


def grams(plain: np.ndarray) -> np.ndarray:
    """A 64-bit code of the ``Q`` bytes from each position."""
    n = max(0, len(plain) - Q + 1)
    code, width = plain.astype(np.uint64), 1
    while width < 8:
        code = code[:-width] | (code[width:] << np.uint64(8 * width)) if len(code) > width else code[:0]
        width *= 2
    return (code[:n] * np.uint64(0x9E3779B97F4A7C15)) ^ (code[Q - 8:Q - 8 + n] * np.uint64(0xC2B2AE3D27D4EB4F))


class Pattern:
    """Q-gram index of one block of benchmark texts."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids = ids
        self.texts = [PLAIN[np.frombuffer(t.encode(), np.uint8)] for t in texts]
        self.size = np.array([len(t) for t in self.texts])
        self.edits = np.minimum((self.size * EDIT_SHARE).astype(int), self.size // Q - 1)
        self.bound = self.size + 1 - Q * (self.edits + 1)
        self.band = 2 * int(self.edits.max()) + 2
        codes = [grams(t) for t in self.texts]
        item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
        place = np.concatenate([np.arange(len(c)) for c in codes])
        codes = np.concatenate(codes)
        order = np.argsort(codes, kind="stable")
        self.item, self.place = item[order], place[order]
        self.codes, self.first, self.count = np.unique(codes[order], return_index=True, return_counts=True)
        self.sieve = np.zeros(1 << SIEVE_BITS, bool)
        self.sieve[self.codes >> np.uint64(64 - SIEVE_BITS)] = True

    def search(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int]]:
        """Matches in a run of texts: index of the text, of the benchmark text, edits, end in the text."""
        plain = PLAIN[data]
        codes = grams(plain)
        at = np.flatnonzero(self.sieve[codes >> np.uint64(64 - SIEVE_BITS)])
        found = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        same = self.codes[found] == codes[at]
        at, found = at[same], found[same]
        text = np.searchsorted(offsets, at, "right") - 1
        inside = at + Q <= offsets[text + 1]
        at, found, text = at[inside], found[inside], text[inside]
        if not len(at):
            return []
        # One row per shared q-gram and place in the benchmark texts.
        count = self.count[found]
        which = np.repeat(self.first[found] - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
        at, text, item = np.repeat(at, count), np.repeat(text, count), self.item[which]
        diagonal = at - offsets[text] - self.place[which] + int(self.size.max())
        # Bands overlap by half, so any two diagonals within the edit budget share one.
        half = self.band // 2
        bands = np.concatenate([diagonal // half, diagonal // half - 1]) + 1
        span = int(bands.max()) + 1
        key = (np.tile(text, 2) * len(self.ids) + np.tile(item, 2)) * span + bands
        key, shared = np.unique(key, return_counts=True)
        pair, band = key // span, key % span - 1
        text, item = pair // len(self.ids), pair % len(self.ids)
        kept = shared >= self.bound[item]
        return self._verify(plain, offsets, text[kept], item[kept], band[kept] * half - int(self.size.max()))

    def _verify(self, plain, offsets, text, item, low) -> list[tuple[int, int, int, int]]:
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for t, i, d in zip(text.tolist(), item.tolist(), low.tolist()):
            edits, end = align(self.texts[i], plain[offsets[t]:offsets[t + 1]], d - int(self.edits[i]),
                               self.band + 2 * int(self.edits[i]))
            if edits <= self.edits[i]:
                best[t, i] = min(best.get((t, i), (edits, end)), (edits, end))
        return [(t, i, *found) for (t, i), found in best.items()]


def align(pattern: np.ndarray, text: np.ndarray, low: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn ``pattern`` into a stretch of ``text`` on ``width`` diagonals from ``low``, and its end."""
    step = np.arange(width)
    row = np.zeros(width, np.int64)
    begin = np.arange(low, low + len(pattern) + width)
    around = np.where((begin >= 0) & (begin < len(text)), text[np.clip(begin, 0, max(0, len(text) - 1))], 0) \
        if len(text) else np.zeros(len(begin), np.uint8)
    for i, char in enumerate(pattern):
        changed = row + (around[i:i + width] != char)
        changed[:-1] = np.minimum(changed[:-1], row[1:] + 1)
        # An inserted byte moves right within the row: a running minimum along it.
        row = np.minimum.accumulate(changed - step) + step
    k = int(row.argmin())
    return int(row[k]), low + len(pattern) + k


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits, ends_at`` for every benchmark text (``item_id, text``) found in a document.

    ``ends_at`` is the byte of the lower-cased document at which the passage ends.
    """
    items = benchmark.select("item_id", F.lower("text").alias("text")).where(F.octet_length("text") >= Q)
    packs = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PACK_BYTES)
    schema = docs.select("doc_id").schema
    for field in benchmark.select("item_id").schema:
        schema = schema.add(field)
    schema = schema.add("edits", "integer").add("ends_at", "long")
    result = docs.sparkSession.createDataFrame([], schema)
    for k in range(packs):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(packs)) == k).toArrow().to_pylist()
        if rows:
            pattern = Pattern([r["item_id"] for r in rows], [r["text"] for r in rows])
            held = docs.sparkSession.sparkContext.broadcast(pattern)
            result = result.union(docs.select("doc_id", F.lower("text")).mapInArrow(_searcher(held), schema))
    return result


def _searcher(held):
    def search(batches):
        pattern = held.value
        for batch in batches:
            for at, offsets, data in text_blocks(batch.column(1)):
                if found := pattern.search(data, offsets):
                    text, item, edits, end = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([at + t for t in text])), pa.array([pattern.ids[i] for i in item]),
                         pa.array(edits, pa.int32()), pa.array(end, pa.int64())],
                        ["doc_id", "item_id", "edits", "ends_at"])
    return search


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark text."""
    leaked = leaks(docs, benchmark).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("_leaked")), "left_anti")


def corpus_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark texts found in the documents of a corpus."""
    return leaks(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
