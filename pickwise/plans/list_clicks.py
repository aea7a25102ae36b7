"""Do live lists work? Rebuilds the list behind every logged rating and counts the clicks on it.

Run on its own::

    python -m pickwise.plans.list_clicks --log PATH --ratings PATH --neighbors PATH --out FOLDER

Each rating event produced a list for its user, scored on what was known at that moment. The
list stood until the user's next rating event. The job writes ``ListClicks``, a row per
event with the page views meanwhile and how many of them opened a listed product, and
``ListClickShare``, the share of all page views under a list that did.
"""

from __future__ import annotations

import argparse
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise import schemas
from pickwise.functions.recs import rank_within
from pickwise.operators import neighbors, realtime
from pickwise.session import build_session, scratch_path
from pickwise.sources.logs import KEY_COLUMNS, RATING_MARKER, once_per_record, rating_events
from pickwise.sources.tables import overwrite, read_neighbor_lists, read_ratings, read_table, table_path

CLICKS_TABLE = "ListClicks"
SHARE_TABLE = "ListClickShare"
PAGE_VIEW = r"GET /product/([0-9]+) 200 [0-9]+ms uid=([0-9]+)"
# The order in which records were logged.
LOG_ORDER = ["log_time", *KEY_COLUMNS]


def page_views(log: DataFrame) -> DataFrame:
    """``userId, productId`` and log position of every opened product page."""
    def number(group: int) -> Column:
        return F.regexp_extract("value", PAGE_VIEW, group).try_cast("bigint")

    return (log.where(~F.col("value").contains(RATING_MARKER) & F.col("value").rlike(PAGE_VIEW))
            .select(*LOG_ORDER, number(2).alias("userId"), number(1).alias("productId")))


def _recent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The newest ratings at the time of each event, from a user's stored ratings and then their events in log order."""
    user, newest = None, []
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if row["userId"] != user:
                user, newest = row["userId"], []
            newest.append((-row["timestamp"], row["productId"], -row["score"]))
            newest = sorted(newest)[:realtime.RECENT_COUNT]
            if row["log_offset"] is not None:
                found += [(row["log_partition"], row["log_offset"], product, -score) for _, product, score in newest]
        columns = list(zip(*found)) or [(), (), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.float64()))],
            [*KEY_COLUMNS, "productId", "score"])


def lists_at_events(events: DataFrame, history: DataFrame, edge_table: DataFrame) -> DataFrame:
    """``list, productId``: the products that each event's list had. ``list`` is the event's log position.

    ``events`` have ``log_time``. A later event of the user does not count for an earlier list.
    """
    name = F.struct(*KEY_COLUMNS).alias("userId")  # the scorer makes a list per value of this column
    order = F.struct(*LOG_ORDER)
    stored = realtime.recent_ratings(history).join(events.select("userId").distinct(), "userId", "left_semi")
    rated = stored.select("userId", "productId", "score", "timestamp").unionByName(
        events.select("userId", "productId", "score", "timestamp", *LOG_ORDER), allowMissingColumns=True)
    # One pass over each user's ratings, so an active user costs no more per event than any other.
    recent = (rated.repartition("userId").sortWithinPartitions("userId", *[F.asc_nulls_first(c) for c in LOG_ORDER])
              .select("userId", "productId", "score", "timestamp", *KEY_COLUMNS)
              .mapInArrow(_recent, "log_partition int, log_offset bigint, productId bigint, score double"))

    # When a user first rated a product: null for stored ratings.
    first = (history.select("userId", "productId", F.lit(True).alias("stored"), F.lit(None).alias("at"))
             .unionByName(events.select("userId", "productId", F.lit(False).alias("stored"), order.alias("at")))
             .groupBy(F.col("userId").alias("_user"), F.col("productId").alias("_product"))
             .agg(F.max("stored").alias("_stored"), F.min("at").alias("_first")))
    offered = (events.select("userId", "productId", name.alias("list"), order.alias("at")).join(edge_table, "productId")
               .select("userId", "list", "at", F.col("neighborId").alias("productId"), "sim"))
    seen = (F.col("userId") == F.col("_user")) & (F.col("productId") == F.col("_product")) & (
        F.col("_stored") | (F.col("_first") <= F.col("at")))
    unseen = offered.join(first, seen, "left_anti").select(F.col("list").alias("userId"), "productId", "sim")
    candidates = rank_within(unseen, ["userId"], [F.col("sim").desc(), F.col("productId").asc()],
                             limit=realtime.CANDIDATE_COUNT)
    evidence = realtime.candidate_evidence(candidates, recent.select(name, "productId", "score"), edge_table)
    return evidence.select(F.col("userId").alias("list"), "productId")


def list_clicks(log: DataFrame, history: DataFrame, edge_table: DataFrame) -> DataFrame:
    """``log_partition, log_offset, userId, listed, views, clicks`` for every rating event of ``log``."""
    spark = log.sparkSession
    work = scratch_path(spark, "list-clicks")
    records = once_per_record(log)
    times = records.where(F.col("value").contains(RATING_MARKER)).select(*LOG_ORDER)
    rating_events(log).join(times, KEY_COLUMNS).write.parquet(f"{work}/events")
    events = spark.read.parquet(f"{work}/events")
    lists_at_events(events, history, edge_table).write.parquet(f"{work}/lists")
    lists = spark.read.parquet(f"{work}/lists")

    position = F.struct(*KEY_COLUMNS)
    both = page_views(records).withColumn("list", F.lit(None)).unionByName(
        events.select(*LOG_ORDER, "userId", F.lit(None).alias("productId"), position.alias("list")))
    standing = F.last("list", ignorenulls=True).over(Window.partitionBy("userId").orderBy(*LOG_ORDER))
    # Views of the same product under the same list are counted before they meet the list.
    views = (both.withColumn("standing", standing).where(F.col("list").isNull() & F.col("standing").isNotNull())
             .groupBy(F.col("standing").alias("list"), "productId").agg(F.count(F.lit(1)).alias("views")))
    clicked = views.join(lists.withColumn("listed", F.lit(True)), ["list", "productId"], "left").groupBy("list").agg(
        F.sum("views").alias("views"), F.sum(F.when(F.col("listed"), F.col("views")).otherwise(0)).alias("clicks"))
    lengths = lists.groupBy("list").agg(F.count(F.lit(1)).cast("int").alias("listed"))
    nothing = F.lit(0)
    return (events.select(*KEY_COLUMNS, "userId", position.alias("list")).join(lengths, "list", "left")
            .join(clicked, "list", "left")
            .select(*KEY_COLUMNS, "userId", *[F.coalesce(c, nothing).alias(c) for c in ("listed", "views", "clicks")]))


def run_clicks(log: DataFrame, history: DataFrame, edge_table: DataFrame, out_dir: str) -> dict[str, str]:
    """Overwrite both tables in ``out_dir``."""
    paths = {CLICKS_TABLE: overwrite(list_clicks(log, history, edge_table), table_path(out_dir, CLICKS_TABLE))}
    totals = log.sparkSession.read.parquet(paths[CLICKS_TABLE]).agg(F.sum("views").alias("views"), F.sum("clicks").alias("clicks"))
    paths[SHARE_TABLE] = overwrite(totals.withColumn("share", F.try_divide("clicks", "views")), table_path(out_dir, SHARE_TABLE))
    return paths


def _run(spark: SparkSession, log: str, ratings: str, lists: str, out_dir: str) -> dict[str, str]:
    return run_clicks(read_table(spark, log, schemas.LOG_RECORD), read_ratings(spark, ratings),
                      neighbors.edges(read_neighbor_lists(spark, lists)), out_dir)


def live_list_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks on the list behind every rating in the stored log."""
    paths = [table_path(tables_dir, name) for name in ("app_log", "rating_history", "neighbor_lists")]
    return spark.read.parquet(_run(spark, *paths, scratch_path(spark, "list-click-tables"))[CLICKS_TABLE])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Measure clicks on live recommendation lists")
    for name in ("--log", "--ratings", "--neighbors", "--out"):
        parser.add_argument(name, required=True)
    args = parser.parse_args(argv)
    _run(build_session("pickwise-list-clicks"), args.log, args.ratings, args.neighbors, args.out)


if __name__ == "__main__":
    main()
