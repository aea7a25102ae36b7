"""Exact top-k search by inner product, with an impact-ordered index.

Vectors are quantised to whole numbers. The index lists, for each dimension and
quantised value, the vectors that have it: a posting segment whose impact is the value.
Segments are processed from the largest impact down, each adding its share to the
scores of all its vectors. What a vector has not yet contributed is bounded by the
length of its remaining part times the length of the query. Once these bounds prove
that few vectors can still reach the top k, processing stops and those are scored
exactly; without such a proof it runs to the end, where scores are exact anyway.

Vectors and queries are cut into blocks. A task indexes one block of vectors and
answers one block of queries; the best of all blocks are merged in a last step that
sees k rows per query and block.

Defined results: vectors that are null, or hold null or non-finite components, take no
part; shorter vectors count as filled up with zeros; ties go to the smaller id; a query
never finds rows with its own id; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.functions.recs import rank_within
from pickwise.llm.tables import corpus_table, stored

SCALE = 64
TOP = 20
# Vectors and queries handled by one task.
VECTOR_BLOCK, QUERY_BLOCK = 8192, 1024
# Share of all scores that may be computed again when stopping early.
RESCORED = 0.02


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """Whole-number components, or null for a vector that can't be used."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def search_block(vectors: np.ndarray, queries: np.ndarray, top: int) -> np.ndarray:
    """Scores of every vector (rows) for every query (columns); only possible members of the top are exact.

    What can't be among the best ``top`` is at the smallest number.
    """
    item, dim = np.nonzero(vectors)
    value = vectors[item, dim]
    order = np.lexsort((dim, value, -np.abs(value)))
    item, dim, value = item[order], dim[order], value[order]
    cuts = np.flatnonzero((np.diff(value) != 0) | (np.diff(dim) != 0)) + 1
    starts = np.concatenate([[0], cuts]) if len(item) else np.zeros(0, int)
    ends = np.append(cuts, len(item))
    scores = np.zeros((len(vectors), len(queries)), np.int64)
    columns = np.ascontiguousarray(queries.T)
    left = (vectors.astype(float) ** 2).sum(axis=1)
    reach = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    whole, checked = left.sum(), 1.0
    for k, (a, b) in enumerate(zip(starts, ends)):
        scores[item[a:b]] += value[a] * columns[dim[a]]
        left[item[a:b]] -= float(value[a]) ** 2
        level_done = b == len(item) or abs(value[b]) != abs(value[a])
        # A proof is tried each time that the unseen part has shrunk to a quarter.
        if level_done and b < len(item) and len(vectors) > top and left.sum() < checked * whole / 4:
            checked = left.sum() / whole
            slack = np.sqrt(np.maximum(left, 0))[:, None] * reach * (1 + 1e-9) + 1e-6
            least = np.partition(scores - slack, -top, axis=0)[-top]
            possible = scores + slack >= least
            if possible.mean() <= RESCORED:
                v, q = np.nonzero(possible)
                exact = np.full_like(scores, np.iinfo(np.int64).min)
                for at in range(0, len(v), 1 << 16):
                    part = slice(at, at + (1 << 16))
                    exact[v[part], q[part]] = (vectors[v[part]] * queries[q[part]]).sum(axis=1)
                return exact
    return scores


def _padded(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), np.int64)
    for i, row in enumerate(column.to_pylist()):
        out[i, :len(row)] = row
    return out


def top_k(vectors: DataFrame, queries: Column, top: int = TOP) -> DataFrame:
    """``query_id, rank, vec_id, score`` for each row of ``vectors`` (``vec_id, v``) that ``queries`` holds for."""
    usable = stored(vectors.where(F.col("v").isNotNull() & F.col("vec_id").isNotNull())
                    .select(F.col("vec_id").cast("bigint").alias("vec_id"), "v", queries.alias("asks")), "quantised")
    n, asking, width = usable.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("v"))).first()
    blocks, groups = max(1, -(-n // VECTOR_BLOCK)), max(1, -(-asking // QUERY_BLOCK))
    spread = F.xxhash64("vec_id")
    # Every block of vectors meets every block of queries, never row by row.
    held = usable.select("vec_id", "v", F.lit(False).alias("asks"), F.pmod(spread, F.lit(blocks)).cast("int").alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    asked = usable.where("asks").select("vec_id", "v", "asks", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                        F.pmod(spread, F.lit(groups)).cast("int").alias("group"))

    def answer(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        order = np.argsort(table.column("vec_id").to_numpy(), kind="stable")
        ids, v = table.column("vec_id").to_numpy()[order], _padded(table.column("v"), width)[order]
        asks = asks[order]
        q_ids, q, ids, v = ids[asks], v[asks], ids[~asks], v[~asks]
        none = np.iinfo(np.int64).min
        out = []
        if len(q) and len(v):
            # Rows with the query's own id don't count, so as many more must be exact.
            own_rows = int(np.unique(ids, return_counts=True)[1].max())
            scores = search_block(v, q, top + own_rows)
            for j, own in enumerate(q_ids):
                found = scores[:, j].copy()
                found[ids == own] = none
                if len(found) > top:
                    edge = np.partition(found, -top)[-top]
                    possible = np.flatnonzero(found >= edge)
                else:
                    possible = np.arange(len(found))
                possible = possible[found[possible] > none]
                best = possible[np.argsort(-found[possible], kind="stable")][:top]
                out.append((np.full(len(best), own), ids[best], found[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = held.unionByName(asked).groupBy("block", "group").applyInArrow(answer, "query_id bigint, vec_id bigint, score bigint")
    return rank_within(found, ["query_id"], [F.desc("score"), F.asc("vec_id")], limit=top).select(
        "query_id", "rank", "vec_id", "score")


def corpus_search(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors most similar to every twentieth vector."""
    vectors = corpus_table(spark, folder, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("v"))
    return top_k(vectors, F.col("vec_id") % 20 == 0)
