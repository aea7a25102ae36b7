"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. Whole copies that the target
certainly needs are dealt to all of the source's documents; what is left is
filled by a random sample: each document draws a uniform number, and documents
rank by the odds of that number divided by the odds of their inclusion. The
lowest ranks are taken until the source's words are reached, so the sample has a
fixed size and a rerun, which draws the same numbers, takes the same documents.

Running totals are kept per narrow band of the drawn number. A source with most
of the corpus is thus ranked by many tasks.

Defined results: a null text has no words; a null source is a source of its own,
last in order; documents without words are taken like others and add nothing; an
empty table gives an empty mix; equal rows are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.functions.recs import rank_in_sorted_groups
from pickwise.llm.tables import corpus_table, stored

WORD = r"[^\x20\x09-\x0D]+"
# Weights dealt to the sources in order, again and again.
WEIGHTS = (5.0, 2.0, 1.0)
# Words of the mix against words of the corpus, and the most copies of a document.
MIX_SHARE = 1.5
MAX_COPIES = 2.0
# Documents whose ranks one task orders together, about.
BAND_ROWS = 1_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = MIX_SHARE,
                   most: float = MAX_COPIES) -> DataFrame:
    """Per ``source``: ``source_size`` and ``target`` words, from rows of ``source, size``.

    Targets are proportional to weight but stop at ``most`` times the source's
    size; what a full source leaves is shared again by weight. The level at which
    the remaining sources stand only rises, so each pass is one small aggregate.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    ranked = rank_in_sorted_groups(totals.withColumn("_all", F.lit(0)), "_all",
                                   [F.col("_all"), F.col("source").asc_nulls_last()])
    dealt = F.element_at(F.array(*map(F.lit, weights)), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    totals = stored(ranked.select("source", "source_size", "documents", dealt.alias("weight")), "source-sizes")
    limit = F.col("source_size") * most
    wanted = share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        capped = F.col("weight") * level > limit
        row = totals.agg(F.count_if(capped), F.sum(F.when(capped, limit)),
                         F.sum(F.when(~capped, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], (wanted - (row[1] or 0.0)) / row[2]
    return totals.select("source", "source_size", "documents",
                         F.least(limit, F.col("weight") * level).alias("target"))


def uniform(*keys: Column) -> Column:
    """A number in (0, 1) that depends on ``keys`` alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), *keys), 11) + 0.5) / float(1 << 53)


def mix_sources(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, source, size``) with ``source_size``, ``target`` and the ``copies`` the mix takes."""
    bands = max(1, (targets.agg(F.max("documents")).first()[0] or 0) // BAND_ROWS)
    t = targets.select(F.col("source").alias("_source"), "source_size", "target")
    drawn = (docs.join(t, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("_u", uniform(F.col("doc_id")))
             .withColumn("_share", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
             .withColumn("_whole", F.floor("_share"))
             .withColumn("_odds", F.col("_share") - F.col("_whole"))
             .withColumn("_rank", F.try_divide(F.col("_u") / (1 - F.col("_u")), F.col("_odds") / (1 - F.col("_odds"))))
             .withColumn("_band", F.floor(F.col("_u") * bands)))
    # Words in the bands before, then before the document within its band.
    by_band = Window.partitionBy("_s").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = (drawn.groupBy(F.col("source").alias("_s"), F.col("_band").alias("_b")).agg(F.sum("size").alias("_words"))
              .select("_s", "_b", F.coalesce(F.sum("_words").over(by_band), F.lit(0)).alias("_before")))
    within = (Window.partitionBy("source", "_band").orderBy("_rank", "_u", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.col("_before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    left = F.col("target") - F.col("_whole") * F.col("source_size")
    # The document at the edge is taken if that comes nearer to the target.
    sampled = (F.col("_odds") > 0) & (ahead + F.col("size") / 2 <= left)
    return (drawn.join(before, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_band") == F.col("_b")))
            .withColumn("copies", (F.col("_whole") + F.when(sampled, 1).otherwise(0)).cast("int"))
            .select(*docs.columns, "source_size", "target", "copies"))


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` of documents, ``size`` in words."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                       .cast("bigint").alias("size"))


def corpus_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    docs = stored(sized(corpus_table(spark, folder, "documents")), "document-sizes")
    return mix_sources(docs, source_targets(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeated(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """A row of ``docs`` for each ``copy`` (from 1) that ``mix`` (``doc_id, copies``) takes of it."""
    taken = mix.groupBy(F.col("doc_id").alias("_doc")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_doc")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_doc", "_copies"))
