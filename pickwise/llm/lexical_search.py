"""Ranked lexical search: documents grouped by the query terms that they hold.

Each query is a text; its score for a document adds up, over the query's terms, the
term's rarity times a share that grows with how often the document has it and shrinks
with the document's length. The ``count`` best documents of every query are found exactly:

* bit operations give every document a mask of the query's terms that it holds;
* documents with equal masks form a group, and what the group's terms can add at most
  bounds the scores of all of its documents;
* groups are scored from the highest bound down, until no group that is left can reach
  the worst document still on the list.

Documents are searched in chunks where they lie; only each chunk's best ones are shuffled.
A chunk starts from what earlier chunks of its task found, so most groups are never scored.

Terms are runs of ASCII letters and digits and of all other characters beyond ASCII, with
A-Z lower-cased, and are told apart by 64-bit hashes. All scores are whole numbers.

Defined results: null texts and texts without a term match nothing and are not counted;
queries that share an id are one query with the terms of all; rows that repeat a
document each take a rank; null document ids come last among equal scores; other columns
are ignored; without documents or queries the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.functions.recs import rank_within
from pickwise.llm.tables import corpus_table, stored
from pickwise.llm.text import BYTE_CODES, LOWER, Stretches, runs, sums_by_text, text_blocks

# Results per query.
COUNT = 50
# Query terms that are searched for in one pass over the documents; they are sent to every task.
PASS_TERMS = 500_000
# Matches (a document and a term) that are searched at once.
CHUNK = 2_000_000

TERM = np.zeros(256, np.uint8)
TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's terms in order, and where each text's begin."""
    starts, ends, first = runs(TERM[data], offsets)
    return Stretches(BYTE_CODES[LOWER[data]]).hash(starts, ends), first


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, offsets, data in text_blocks(batch.column("text")):
            hashes, first = term_hashes(data, offsets)
            rows = batch.column("item_id").take(pa.array(np.repeat(np.arange(at, at + len(offsets) - 1), np.diff(first))))
            yield pa.RecordBatch.from_arrays([rows, pa.array(hashes.view(np.int64))], ["item_id", "term"])


def matches(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, size, terms, times``: per document its number of terms, and which of ``vocabulary`` it holds how often."""
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = held.value
        for batch in batches:
            for at, offsets, data in text_blocks(batch.column("text")):
                hashes, first = term_hashes(data, offsets)
                n = len(offsets) - 1
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                found = known[place] == hashes
                keys = np.sort((np.repeat(np.arange(n), np.diff(first)) * len(known) + place)[found])
                starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
                doc, term = np.divmod(keys[starts], len(known))
                bounds = pa.array(np.searchsorted(doc, np.arange(n + 1)).astype(np.int32))
                times = np.diff(np.append(starts, len(keys)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, n), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(bounds, pa.array(term.astype(np.int32))),
                     pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32)))],
                    ["doc_id", "size", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id bigint, size bigint, terms array<int>, times array<int>")


class Chunk:
    """Documents with the terms they hold and what each term adds to their score."""

    def __init__(self, doc_ids: np.ndarray, bounds: np.ndarray, terms: np.ndarray, adds: np.ndarray):
        self.doc_ids, self.bounds, self.terms, self.adds = doc_ids, bounds, terms, adds
        order = np.argsort(terms, kind="stable")
        self.holders = np.repeat(np.arange(len(doc_ids)), np.diff(bounds))[order]
        self.by_term, self.adds_by_term = terms[order], adds[order]

    def masks(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each document, bits for the terms of ``query`` that it holds; and the most that each term adds."""
        words = np.zeros((-(-len(query) // 64), len(self.doc_ids)), np.uint64)
        most = np.zeros(len(words) * 64, np.int64)
        begin, end = np.searchsorted(self.by_term, query, "left"), np.searchsorted(self.by_term, query, "right")
        for bit in np.flatnonzero(end > begin):
            words[bit // 64][self.holders[begin[bit]:end[bit]]] |= np.uint64(1 << int(bit % 64))
            most[bit] = self.adds_by_term[begin[bit]:end[bit]].max()
        return words, most

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Exact scores of ``docs`` for the terms marked in ``wanted``."""
        sizes = np.diff(self.bounds)[docs]
        bounds = np.append(0, np.cumsum(sizes))
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[docs] - bounds[:-1], sizes)
        return sums_by_text(self.adds[at] * wanted[self.terms[at]], bounds)

    def search(self, query: np.ndarray, wanted: np.ndarray, best: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` best of ``best`` and this chunk, as rows of negative score and document id."""
        words, most = self.masks(query)
        docs = np.flatnonzero(words.any(axis=0))
        if not len(docs):
            return best
        order = docs[np.lexsort(words[:, docs])] if len(words) > 1 else docs[np.argsort(words[0, docs])]
        change = (words[:, order[1:]] != words[:, order[:-1]]).any(axis=0)
        starts = np.append(0, np.flatnonzero(change) + 1)
        ends = np.append(starts[1:], len(order))
        # The highest score that each mask allows, eight terms at a time.
        highest = np.zeros(len(starts), np.int64)
        bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
        for k, word in enumerate(words[:, order[starts]]):
            for byte in range(8):
                table = bits @ most[64 * k + 8 * byte:64 * k + 8 * byte + 8]
                highest += table[(word >> np.uint64(8 * byte)) & np.uint64(255)]
        ranked = np.argsort(-highest, kind="stable")
        done, step = 0, count
        while done < len(ranked):
            # Equal scores go by document id, so a group that can only draw level still counts.
            if len(best) == count and highest[ranked[done]] < -best[-1, 0]:
                break
            groups = ranked[done:done + step]
            found = np.concatenate([order[starts[g]:ends[g]] for g in groups])
            scores = self.scores(found, wanted)
            rows = np.stack([-scores, self.doc_ids[found]], axis=1)[scores > 0]
            best = np.concatenate([best, rows])
            best = best[np.lexsort((best[:, 1], best[:, 0]))][:count]
            done, step = done + step, step * 2
        return best


def best_documents(matched: DataFrame, queries: dict[int | None, np.ndarray], weights: np.ndarray,
                   total: int, length: int, count: int) -> DataFrame:
    """``item_id, doc_id, score``: each task's best documents for every query (term numbers by id)."""
    held = matched.sparkSession.sparkContext.broadcast((queries, weights))
    last = np.iinfo(np.int64).max  # stands for a null document id

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = held.value
        best = {item: np.zeros((0, 2), np.int64) for item in queries}

        def take(parts: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(parts).combine_chunks()
            terms = table.column("terms").combine_chunks()
            sizes = table.column("size").to_numpy()
            bounds = np.append(0, np.cumsum(terms.value_lengths().to_numpy()))
            numbers = terms.flatten().to_numpy()
            times = table.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
            damping = np.repeat(50 + 50 * sizes * total // length, np.diff(bounds))
            adds = weights[numbers] * (1_000_000_000 * times // (1000 * times + 20 * damping))
            chunk = Chunk(table.column("doc_id").fill_null(last).to_numpy(), bounds, numbers, adds)
            wanted = np.zeros(len(weights), np.int64)
            for item, query in queries.items():
                wanted[query] = 1
                best[item] = chunk.search(query, wanted, best[item], count)
                wanted[query] = 0

        parts, held_back = [], 0
        for batch in batches:
            parts.append(batch)
            held_back += len(batch.column("terms").flatten())
            if held_back >= CHUNK:
                take(parts)
                parts, held_back = [], 0
        if parts:
            take(parts)
        for item, rows in best.items():
            docs = pa.array(rows[:, 1], mask=rows[:, 1] == last)
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(rows), pa.int64()), docs, pa.array(-rows[:, 0])],
                                             ["item_id", "doc_id", "score"])

    return matched.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, count: int = COUNT) -> DataFrame:
    """``item_id, rank, doc_id, score``: the best ``docs`` (``doc_id, text``) for each of ``items`` (``item_id, text``)."""
    terms = stored(items.select(F.col("item_id").cast("bigint").alias("item_id"), "text")
                   .mapInArrow(_query_terms, "item_id bigint, term bigint").distinct(), "query-terms")
    passes = max(1, -(-terms.count() // PASS_TERMS))
    found = []
    for k in range(passes):
        part = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).toArrow()
        if not part.num_rows:
            continue
        vocabulary, numbers = np.unique(part.column("term").to_numpy().view(np.uint64), return_inverse=True)
        queries = {}
        for item, number in zip(part.column("item_id").to_pylist(), numbers):
            queries.setdefault(item, []).append(number)
        queries = {item: np.sort(np.array(q)) for item, q in queries.items()}
        matched = stored(matches(docs, vocabulary).where("size > 0"), "query-matches")
        total, length = matched.agg(F.count(F.lit(1)), F.sum("size")).first()
        if not total:
            continue
        holders = matched.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        weights = np.zeros(len(vocabulary), np.int64)
        for term, df in zip(holders.column("term").to_pylist(), holders.column("count").to_pylist()):
            weights[term] = floor(1000 * log((2 * total + 2) / (2 * df + 1)))
        found.append(best_documents(matched, queries, weights, total, length, count))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    ranked = rank_within(reduce(DataFrame.union, found), ["item_id"], [F.desc("score"), F.asc_nulls_last("doc_id")], count)
    return ranked.select("item_id", "rank", "doc_id", "score")


def corpus_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that best match each benchmark text."""
    return search(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
