"""Conversions between long-form ranked rows and nested recommendation lists.

Results stay long, ``(key, rank, productId, score)``, while they are computed;
they are nested into ``array<struct<productId, score>>`` only for storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise.session import checkpoint_root


def rank_within(df: DataFrame, keys: list[str], order: list[Column], limit: int | None = None,
                name: str = "rank") -> DataFrame:
    """Add a 1-based ``rank`` per group; keep ranks up to ``limit`` when given.

    With a limit, Spark plans a partial group limit before the shuffle, so each
    group sends at most ``limit`` rows per input partition across the network.
    """
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    if limit is not None:
        ranked = ranked.where(F.col(name) <= limit)
    return ranked


def rank_in_sorted_groups(df: DataFrame, group: str, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position within each ``group``, with rows globally sorted by ``order``.

    ``order`` must start with ``group``. Instead of one window task per group,
    the rows are range-partitioned and sorted across all tasks; a small table
    of row counts per (partition, group) gives each partition its offset within
    the group. A group holding most of the rows is therefore ranked by many
    tasks, and the result stays in ``order`` for storage.
    """
    # The sorted rows are checkpointed, so both readers below see the very same
    # partitions (whatever adaptive execution made of the shuffle) and the
    # lineage back to the input is cut.
    checkpoint_root(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ordered.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_seq"))
    spans = (tagged.groupBy("_part", group)
             .agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition and group it touches: about partitions + groups rows.
    offsets = spans.select(F.col("_part").alias("_p"), F.col(group).alias("_g"), "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    joined = tagged.join(F.broadcast(offsets),
                         (tagged["_part"] == offsets["_p"]) & tagged[group].eqNullSafe(offsets["_g"]))
    position = (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("int")
    return joined.select(*df.columns, position.alias(name))


def nest_ranked(df: DataFrame, key: str, rank: str = "rank", item: str = "productId",
                score: str = "score", out: str = "recs") -> DataFrame:
    """One row per ``key`` with its items as ``recs``, ordered by ``rank``."""
    entries = F.sort_array(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(item).alias("i"),
                                                   F.col(score).alias("s"))))
    return (df.groupBy(key).agg(entries.alias("_entries"))
            .select(key, F.transform("_entries", lambda e: F.struct(
                e["i"].cast("bigint").alias("productId"), e["s"].cast("double").alias("score"))).alias(out)))


def explode_recs(df: DataFrame, key: str, recs: str = "recs") -> DataFrame:
    """Long form of a nested list: ``(key, pos, productId, score)``, ``pos`` 1-based.

    Null entries are skipped but keep their position.
    """
    return (df.select(key, F.posexplode(recs).alias("pos", "rec"))
            .where(F.col("rec").isNotNull())
            .select(key, (F.col("pos") + 1).alias("pos"),
                    F.col("rec.productId").alias("productId"), F.col("rec.score").alias("score")))


def empty_recs() -> Column:
    """An empty ``array<struct<productId, score>>`` literal."""
    return F.array().cast("array<struct<productId:bigint,score:double>>")
