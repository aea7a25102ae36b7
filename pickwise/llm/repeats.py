"""Exact search for long repeats: every window of a fixed length that occurs twice.

The naive way names every window of every text and sorts the names. This does the same
for far fewer rows:

* Only sampled suffixes take part. Among the grams that start in a window's first
  ``reach`` places, the one with the smallest hash is the window's anchor. Equal windows
  have equal anchors in the same place, so comparing anchors loses no repeat.
* An anchor stands for all windows it may belong to. What these have in common is its
  ``core``, all they cover together its ``span``. Anchors are sorted into groups by core:
  alone in its group, an anchor has no repeated window. Anchors with equal spans settle
  all their windows at once.
* Only where one core has several spans, the anchor's windows are split into smaller
  ranges, whose cores are longer, and these are grouped again, down to single windows.

Names are 64-bit hashes; whatever is called a repeat agrees in two of them or in a window's
name within one group. Within a block of texts, equal spans are one row, and a core with
very many spans is split without being gathered, so no group grows with the number of
copies of a text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.llm.tables import stored
from pickwise.llm.text import BYTE_CODES, Stretches, mix, text_blocks

BLOCK_BYTES = 2 << 20
# Bytes of text whose anchors one group of the grouping step holds, about.
GROUP_BYTES = 8 << 20
# Different spans of one core in one block beyond which the core is split at once.
CROWD = 1000
NODE, REPEATED_NODE, SPAN, OPEN = range(4)
ROWS = "kind int, core bigint, span bigint, doc bigint, a int, b int"


class Scheme(NamedTuple):
    """What repeats are: ``length`` symbols; the ranges of places per level, the widest first."""

    length: int
    ranges: tuple[int, ...]
    # True: the first occurrence stays; False: all occurrences count.
    first_stays: bool
    # Symbols (bytes, or 64-bit names of words) and text bounds of a run of texts.
    symbols: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

    @property
    def reach(self) -> int:
        return self.ranges[0]


def coded(symbols: np.ndarray) -> np.ndarray:
    """64-bit values of symbols."""
    return BYTE_CODES[symbols] if symbols.dtype == np.uint8 else symbols


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` consecutive values; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        step *= 2
    return values


def anchors(hashes: Stretches, bounds: np.ndarray, scheme: Scheme) -> np.ndarray:
    """Places of the grams that are the smallest of some window."""
    n, gram = len(hashes.sums) - 1, scheme.length - scheme.reach + 1
    if n < scheme.length:
        return np.zeros(0, np.int64)
    start = np.arange(n - gram + 1)
    order = np.maximum((hashes.hash(start, start + gram) >> np.uint64(32)).astype(np.uint32), 1)
    least = sliding(order, scheme.reach, np.minimum)
    # Windows that reach into the next text don't count.
    crossing = np.zeros(len(least) + 1, np.int32)
    np.add.at(crossing, np.clip(np.maximum(bounds[1:] - scheme.length + 1, bounds[:-1]), 0, len(least)), 1)
    np.add.at(crossing, np.clip(bounds[1:], 0, len(least)), -1)
    least[np.cumsum(crossing[:-1]) > 0] = 0
    pad = np.zeros(scheme.reach - 1, np.uint32)
    return np.flatnonzero(sliding(np.concatenate([pad, least, pad]), scheme.reach, np.maximum) == order)


def same_as_before(x: np.ndarray) -> np.ndarray:
    """Whether each value equals the one before it."""
    return np.append(False, x[1:] == x[:-1])[:len(x)]


def merged(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of each document with overlapping ones joined."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order].astype(np.int64), end[order].astype(np.int64)
    if not len(doc):
        return doc, start, end
    group = np.cumsum(np.append(0, doc[1:] != doc[:-1]))
    wide = int(end.max()) + 1 - min(0, int(start.min()))
    furthest = np.maximum.accumulate(end + group * wide)
    new = np.append(True, start[1:] + group[1:] * wide > furthest[:-1])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(doc) - 1)
    return doc[new], start[new], furthest[last] - group[last] * wide


def batch(kind, core, span, doc, a, b) -> pa.RecordBatch:
    n = len(doc)
    whole = [np.broadcast_to(np.asarray(kind, np.int32), n), core, span, doc, a, b]
    types = (np.int32, np.int64, np.int64, np.int64, np.int32, np.int32)
    arrays = [pa.array((x.view(np.int64) if x.dtype == np.uint64 else np.ascontiguousarray(x).astype(t)))
              for x, t in zip(whole, types)]
    return pa.RecordBatch.from_arrays(arrays, ["kind", "core", "span", "doc", "a", "b"])


def passed_on(kind: int, doc: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Rows that grouping leaves alone; their keys only spread them."""
    spread = mix(doc.astype(np.int64).view(np.uint64) + a.astype(np.uint64))
    return batch(kind, spread, spread, doc, a, b)


def nodes(hashes: Stretches, left: np.ndarray, right: np.ndarray, at: np.ndarray, low: np.ndarray, width: int,
          doc: np.ndarray, place: np.ndarray, scheme: Scheme) -> list[pa.RecordBatch]:
    """Rows for the windows that start ``low`` to ``low + width - 1`` symbols before the anchors ``at``.

    ``left`` and ``right`` bound the text around the anchor, which is at ``place`` of document ``doc``.
    """
    length = scheme.length
    first, last = np.maximum(at - low - width + 1, left), np.minimum(at - low, right - length)
    real = first <= last
    left, right, at, low, doc, place, first, last = (
        x[real].astype(np.int64) for x in (left, right, at, low, doc, place, first, last))
    core = hashes.hash(at - low, at - low - width + 1 + length)
    begin, end = at - low - width + 1, at - low + length
    cut = (np.maximum(left - begin, 0) * 4096 + np.maximum(end - right, 0)).astype(np.uint64)
    span = mix(hashes.hash(np.maximum(begin, left), np.minimum(end, right)) + cut * np.uint64(0x9E3779B97F4A7C15))
    first, last = first - at + place, last - at + place
    order = np.lexsort((place - low, doc, span, core))
    core, span, doc, place, low, first, last = (x[order] for x in (core, span, doc, place, low, first, last))
    # The same stretch of one document, seen from two anchors or in a repeated row, is one.
    fresh = ~(same_as_before(core) & same_as_before(span) & same_as_before(doc) & same_as_before(place - low))
    core, span, doc, place, low, first, last = (x[fresh] for x in (core, span, doc, place, low, first, last))
    new_core = ~same_as_before(core)
    new = new_core | ~same_as_before(span)
    out = []
    if not new.all():
        out.append(passed_on(SPAN, *merged(doc[~new], first[~new], last[~new] + length)))
    repeated = np.append(new[1:] == 0, False)[new]
    core, span, doc, place, low, new_core = core[new], span[new], doc[new], place[new], low[new], new_core[new]
    kind = np.where(repeated, REPEATED_NODE, NODE)
    if width > 1 and len(core):
        group = np.cumsum(new_core) - 1
        starts = np.flatnonzero(new_core)
        crowded = (np.bincount(group) > CROWD)[group]
        if crowded.any():
            # Two rows tell other blocks that the core has several spans.
            out.append(passed_on(OPEN, doc[crowded], place[crowded], low[crowded]))
            if not scheme.first_stays and (many := crowded & repeated).any():
                # All windows of these are repeated; they stay open only for others.
                out.append(passed_on(SPAN, doc[many], first[new][many], last[new][many] + length))
            kept = ~crowded | (np.arange(len(core)) - starts[group] < 2)
            core, span, doc, place, low, kind = (x[kept] for x in (core, span, doc, place, low, kind))
    out.append(batch(kind, core, span, doc, place, low))
    return out


def grouped(rows: DataFrame, groups: int, width: int, scheme: Scheme, name: str) -> DataFrame:
    """Settle anchors by core and span: ``kind`` is SPAN (``a`` to ``b`` is repeated) or OPEN (``a`` is to be split)."""
    length = scheme.length

    def settle(table: pa.Table) -> pa.Table:
        kind, core, span, doc, a, b = (table.column(c).to_numpy() for c in ("kind", "core", "span", "doc", "a", "b"))
        done = kind >= SPAN
        passed = passed_on(SPAN, doc[kind == SPAN], a[kind == SPAN], b[kind == SPAN])
        opened = passed_on(OPEN, doc[kind == OPEN], a[kind == OPEN], b[kind == OPEN])
        kind, core, span, doc, a, b = (x[~done] for x in (kind, core, span, doc, a, b))
        order = np.lexsort((a - b, doc, span, core))
        kind, core, span, doc, a, b = (x[order] for x in (kind, core, span, doc, a, b))
        n = len(core)
        new_core = ~same_as_before(core)
        new = new_core | ~same_as_before(span)
        again = ~new & same_as_before(doc) & same_as_before(a - b)
        if scheme.first_stays:
            repeat = ~new & ~again
        else:
            group = np.cumsum(new) - 1
            repeat = (np.bincount(group, (~again).astype(int) + (kind == REPEATED_NODE)) > 1)[group] if n else new
        # Only the sides that lie in the text are known here; the reader clips the rest.
        found = passed_on(SPAN, *merged(doc[repeat], a[repeat] - b[repeat] - width + 1, a[repeat] - b[repeat] + length))
        batches = [passed, opened, found]
        if width > 1 and n:
            cores = np.cumsum(new_core) - 1
            split = new & (np.bincount(cores, new) > 1)[cores]
            batches.append(passed_on(OPEN, doc[split], a[split], b[split]))
        return pa.Table.from_batches(batches).select(["kind", "doc", "a", "b"])

    bucket = F.pmod("core", F.lit(groups)).alias("bucket")
    return stored(rows.groupBy(bucket).applyInArrow(settle, "kind int, doc bigint, a int, b int"), name)


def repeated_stretches(texts: DataFrame, scheme: Scheme) -> DataFrame:
    """``doc, stretches`` (arrays of ``a, b``): what repeated windows cover in ``texts`` (``doc, text``).

    Stretches may overlap and may reach over a text's edges.
    """
    length, reach = scheme.length, scheme.reach
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, size // GROUP_BYTES)

    def sampled(batches):
        for rows in batches:
            docs = rows.column(0).to_numpy()
            for at, offsets, data in text_blocks(rows.column(1), BLOCK_BYTES):
                values, bounds = scheme.symbols(data, offsets)
                hashes = Stretches(coded(values))
                found = anchors(hashes, bounds, scheme)
                text = np.searchsorted(bounds, found, "right") - 1
                yield from nodes(hashes, bounds[text], bounds[text + 1], found, np.zeros_like(found), reach,
                                 docs[at + text], found - bounds[text], scheme)

    levels = [grouped(texts.mapInArrow(sampled, ROWS), groups, reach, scheme, "repeats")]

    def contexts(batches):
        for rows in batches:
            docs, places = rows.column(0).to_numpy(), rows.column(2)
            for at, offsets, data in text_blocks(rows.column(1), BLOCK_BYTES):
                values, bounds = scheme.symbols(data, offsets)
                wanted = places.slice(at, len(offsets) - 1)
                text = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy(zero_copy_only=False))
                place = wanted.flatten().to_numpy()
                inside = place < np.diff(bounds)[text]
                text, place = text[inside], place[inside]
                middle = bounds[text] + place
                begin, end = np.maximum(middle - reach + 1, bounds[text]), np.minimum(middle + length, bounds[text + 1])
                # A few hundred bytes around each place where texts diverge.
                around = [values[b:e].tobytes() for b, e in zip(begin.tolist(), end.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[at + text]), pa.array(place.astype(np.int32)), pa.array((middle - begin).astype(np.int32)),
                     pa.array(around, pa.binary())], ["doc", "a", "before", "around"])

    open_rows = levels[0].where(F.col("kind") == OPEN)
    places = open_rows.groupBy("doc").agg(F.collect_set("a").alias("places"))
    around = stored(texts.join(places, "doc").select("doc", "text", "places").mapInArrow(
        contexts, "doc bigint, a int, before int, around binary"), "repeat-contexts")
    wide = reach
    for width in scheme.ranges[1:]:
        ranges = (levels[-1].where(F.col("kind") == OPEN).groupBy("doc", "a").agg(F.collect_set("b").alias("lows"))
                  .join(around, ["doc", "a"]).select("doc", "a", "before", "around", "lows"))
        rows = ranges.mapInArrow(_splitter(scheme, wide, width), ROWS)
        levels.append(grouped(rows, groups, width, scheme, "repeats"))
        wide = width
    covered = levels[0]
    for level in levels[1:]:
        covered = covered.union(level)
    return (covered.where(F.col("kind") == SPAN).groupBy("doc")
            .agg(F.collect_set(F.struct("a", "b")).alias("stretches")))


def _splitter(scheme: Scheme, wide: int, width: int):
    """Rows for ranges of ``width`` places within ranges of ``wide``, from the symbols around each anchor."""
    kind = scheme.symbols(np.zeros(0, np.uint8), np.zeros(1, np.int64))[0].dtype

    def split(batches):
        for rows in batches:
            for part in (rows.slice(i, 20_000) for i in range(0, rows.num_rows, 20_000)):
                doc, a, before = (part.column(i).to_numpy() for i in range(3))
                around, lows = part.column(3).to_pylist(), part.column(4)
                values = np.frombuffer(b"".join(around), kind)
                bounds = np.append(0, np.cumsum([len(x) // kind.itemsize for x in around]))
                row = np.repeat(np.arange(len(doc)), lows.value_lengths().to_numpy(zero_copy_only=False))
                low = lows.flatten().to_numpy().astype(np.int64)
                steps = np.arange(0, wide, width)
                row, low = np.repeat(row, len(steps)), (low[:, None] + steps).ravel()
                middle = bounds[row] + before[row]
                yield from nodes(Stretches(coded(values)), bounds[row], bounds[row + 1], middle, low, width,
                                 doc[row], a[row], scheme)
    return split


def covered(stretches, size: int) -> np.ndarray:
    """Which of ``size`` places the stretches cover."""
    edges = np.zeros(size + 1, np.int64)
    for s in stretches or ():
        edges[min(max(s["a"], 0), size)] += 1
        edges[min(max(s["b"], 0), size)] -= 1
    return np.cumsum(edges[:-1]) > 0
