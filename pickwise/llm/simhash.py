"""SimHash near-duplicates, with candidates pruned by the pigeonring filter.

A document's fingerprint has one bit per position that is set in more than half of
its shingles' hashes. Two fingerprints are linked if at most ``MAX_BITS`` bits
differ, and documents connected by links form a group.

Candidates: the 64 bits are a ring of ``SEGMENTS`` segments. If two fingerprints
differ in at most t bits, then from some segment on, every chain of 1, 2, ... k
consecutive segments holds at most k * t / SEGMENTS differences. The first segments of
such a chain must be equal, which is the join key; the longer chains prune what the
join finds before the full Hamming distance is taken. Equal fingerprints are one row
from the start, so copies never pair up.

A key shared by more than ``CROWD`` different fingerprints is not paired. Its members
are linked through the values one bit away from them instead: two fingerprints differ
in at most two bits exactly if they share such a value. This is exact as well, and its
work grows with the number of fingerprints, not with its square.

Defined results: null, empty and blank texts have the fingerprint zero and are linked
like others; fewer words than a shingle make one shingle of all words; rows that
repeat an id share its group; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pickwise.llm.components import components
from pickwise.llm.tables import corpus_table, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SEGMENTS = 5
CROWD = 256

LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text; every repeat of a shingle counts."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(found) - shingle + 1)
    last = ends[-n:]
    hashes = np.fromiter((xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts[:n].tolist(), last.tolist())),
                         np.uint64, n)
    # Count set bits in eight byte-wide lanes, in runs too short to overflow a byte.
    padded = np.zeros(-(-n // 255) * 255, np.uint64)
    padded[:n] = hashes
    counts = np.stack([((padded >> np.uint64(k)) & LANES).reshape(-1, 255).sum(axis=1).view(np.uint8)
                       .reshape(-1, 8).sum(axis=0, dtype=np.int64) for k in range(8)], axis=1)
    bits = (counts.reshape(-1) * 2 > n).astype(np.uint64)
    return int((bits << np.arange(64, dtype=np.uint64)).sum())


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` of every document; ``fp`` holds the 64 bits as a signed number."""
    def hashed(batches):
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(hashed, docs.select("doc_id").schema.add("fp", "long"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _chains() -> list[list[int]]:
    """For each segment of the ring, the bit masks of the chains of 1, 2, ... segments that start there."""
    edges = [round(i * 64 / SEGMENTS) for i in range(SEGMENTS + 1)]
    parts = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(SEGMENTS)]
    return [[sum(parts[(i + j) % SEGMENTS] for j in range(k)) for k in range(1, SEGMENTS + 1)] for i in range(SEGMENTS)]


def links(values: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of different fingerprints ``fp`` that connect all within ``MAX_BITS`` bits."""
    chains = _chains()
    budgets = [k * MAX_BITS // SEGMENTS for k in range(1, SEGMENTS + 1)]
    equal = budgets.count(0)
    keys = F.array(*[F.struct(F.lit(i).alias("start"), F.col("fp").bitwiseAND(F.lit(_signed(c[equal - 1]))).alias("bits"))
                     for i, c in enumerate(chains)])
    keyed = values.select("fp", F.explode(keys).alias("k")).select("fp", "k.start", "k.bits")
    sizes = keyed.groupBy("start", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(keyed.join(sizes, ["start", "bits"]), "fingerprint-keys")

    few = shared.where(F.col("n") <= CROWD)
    differ = F.col("a").bitwiseXOR(F.col("b"))

    def within(i: int) -> Column:
        kept = F.lit(True)
        for mask, budget in list(zip(chains[i], budgets))[equal:]:
            kept = kept & (F.bit_count(differ.bitwiseAND(F.lit(_signed(mask)))) <= budget)
        return kept

    ring = F.coalesce(*[F.when(F.col("start") == i, within(i)) for i in range(SEGMENTS)])
    paired = (few.select("start", "bits", F.col("fp").alias("a"))
              .join(few.select("start", "bits", F.col("fp").alias("b")), ["start", "bits"])
              .where(F.col("a") < F.col("b")).where(ring).where(F.bit_count(differ) <= MAX_BITS).select("a", "b"))

    crowded = shared.where(F.col("n") > CROWD).select("fp").distinct()
    near = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)])
    around = crowded.select("fp", F.explode(near).alias("value"))
    first = around.groupBy("value").agg(F.min("fp").alias("a"), F.max("fp").alias("_b")).where(F.col("a") < F.col("_b"))
    starred = around.join(first, "value").where(F.col("a") < F.col("fp")).select("a", F.col("fp").alias("b"))
    return paired.union(starred).distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the smallest id that a document is connected to."""
    hashed = stored(fingerprints(docs, shingle), "fingerprints")
    values = stored(hashed.groupBy("fp").agg(F.min("doc_id").alias("least")), "fingerprint-values")
    roots = components(links(values.select("fp"))).withColumnRenamed("node", "fp")
    rooted = values.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    by_value = rooted.join(groups, "root").select("fp", "component_id")
    return hashed.join(by_value, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """The document with the smallest id of each group; of rows that repeat this id, one stays."""
    kept = (near_duplicates(docs, shingle).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("_kept")).distinct())
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept"))).drop("_kept").dropDuplicates(["doc_id"])


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return near_duplicates(corpus_table(spark, folder, "documents"))
