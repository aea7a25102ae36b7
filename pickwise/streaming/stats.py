"""Popularity statistics kept current as rating events stream in.

The stored ratings are aggregated once into partial sums (count, score sum,
scored count per product and month). The stream keeps the same partial sums
for its own events in Structured Streaming state and, every micro-batch,
writes the rows that changed. Reading a table adds the newest stream row of
each key to the stored partials, so the result equals a batch aggregate over
stored ratings plus every event seen, however the events were batched.

Run on its own::

    python -m pickwise.streaming.stats --log PATH --ratings PATH --out FOLDER --checkpoint FOLDER [--once]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise.functions.timefns import year_month
from pickwise.operators import stats
from pickwise.plans.events import PARSE_RATING_EVENTS_SQL
from pickwise.session import build_session, scratch_path
from pickwise.sources.logs import parse_payload, rating_records
from pickwise.sources.tables import overwrite, read_ratings, table_path
from pickwise.streaming import common

BASE_TABLE = "StoredPartials"
MONTHLY_UPDATES = "monthly_updates"

_PRODUCT_SCHEMA = T.StructType([
    T.StructField("productId", T.LongType()), T.StructField("count", T.LongType()),
    T.StructField("score_sum", T.DoubleType()), T.StructField("score_n", T.LongType())])
_MONTHLY_SCHEMA = T.StructType([
    T.StructField("productId", T.LongType()), T.StructField("yearmonth", T.IntegerType()),
    T.StructField("count", T.LongType())])

_ALL_RATINGS = f"""
SELECT productId, score, timestamp FROM rating_history
UNION ALL SELECT productId, score, timestamp FROM ({PARSE_RATING_EVENTS_SQL})
"""

# Oracle SQL (DuckDB): product statistics over stored ratings plus logged events.
STREAM_PRODUCT_STATS_SQL = f"""
SELECT productId, count(*) AS count, avg(score) AS avg FROM ({_ALL_RATINGS}) GROUP BY productId
"""

# Oracle SQL (DuckDB): monthly counts (UTC) over stored ratings plus logged events.
STREAM_MONTHLY_RATING_COUNTS_SQL = f"""
SELECT productId,
       CAST(year(to_timestamp(timestamp) AT TIME ZONE 'UTC') * 100
            + month(to_timestamp(timestamp) AT TIME ZONE 'UTC') AS INTEGER) AS yearmonth,
       count(*) AS count
FROM ({_ALL_RATINGS}) GROUP BY ALL
"""


def valid_events(log_stream: DataFrame, replay_horizon: str | None = None) -> DataFrame:
    """Valid rating events of a log stream, once per record."""
    parsed = parse_payload(common.once_per_record(rating_records(log_stream), replay_horizon))
    return parsed.where(F.col("reason").isNull()).select(
        "log_partition", "log_offset", "userId", "productId", "score", "timestamp")


def start_stats(log_stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False,
                zone: str = "UTC", replay_horizon: str | None = None):
    """Start the stream that keeps per-product and per-month partial sums."""
    events = valid_events(log_stream, replay_horizon).withColumn(
        "yearmonth", year_month(F.col("timestamp"), zone))
    partials = (events.groupBy("productId", "yearmonth")
                .agg(F.count(F.lit(1)).alias("count"), F.sum("score").alias("score_sum"),
                     F.count("score").alias("score_n")))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        common.write_batch(batch, f"{out_dir}/{MONTHLY_UPDATES}", batch_id)

    return common.start(partials, per_batch, checkpoint, available_now=available_now, output_mode="update")


def write_base(ratings: DataFrame, out_dir: str, zone: str = "UTC") -> str:
    """Aggregate the stored ratings once into partial sums by product and month."""
    return overwrite(stats.monthly_partials(ratings, zone), table_path(out_dir, BASE_TABLE))


def _current_partials(spark: SparkSession, out_dir: str) -> DataFrame:
    base = spark.read.parquet(table_path(out_dir, BASE_TABLE))
    updates = common.read_batches(spark, f"{out_dir}/{MONTHLY_UPDATES}", T.StructType(
        [*_MONTHLY_SCHEMA.fields[:2], *_PRODUCT_SCHEMA.fields[1:]]))
    if updates is None:
        return base
    value = F.struct("count", "score_sum", "score_n")
    latest = (updates.groupBy("productId", "yearmonth").agg(F.max_by(value, "batch_id").alias("v"))
              .select("productId", "yearmonth", "v.*"))
    return (base.unionByName(latest).groupBy("productId", "yearmonth")
            .agg(F.sum("count").alias("count"), F.sum("score_sum").alias("score_sum"),
                 F.sum("score_n").alias("score_n")))


def read_product_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """``productId, count, avg`` over stored ratings and every event seen."""
    return stats.product_counts_and_means(_current_partials(spark, out_dir))


def read_monthly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``productId, yearmonth, count`` over stored ratings and every event seen."""
    return stats.monthly_counts(_current_partials(spark, out_dir))


def _run(spark: SparkSession, tables_dir: str) -> str:
    work = scratch_path(spark, "stream-stats")
    write_base(read_ratings(spark, table_path(tables_dir, "rating_history")), f"{work}/out")
    query = start_stats(common.file_log_stream(spark, table_path(tables_dir, "app_log")),
                        f"{work}/out", f"{work}/checkpoint", available_now=True)
    common.run_to_end(query)
    return f"{work}/out"


def stream_product_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-product counts and means after streaming the stored log over the stored ratings."""
    return read_product_stats(spark, _run(spark, tables_dir))


def stream_monthly_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts after streaming the stored log over the stored ratings."""
    return read_monthly_counts(spark, _run(spark, tables_dir))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Keep popularity statistics current from the log")
    parser.add_argument("--log", required=True)
    parser.add_argument("--ratings", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--zone", default="UTC")
    parser.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)
    spark = build_session("pickwise-stream-stats")
    write_base(read_ratings(spark, args.ratings), args.out, args.zone)
    start_stats(common.file_log_stream(spark, args.log), args.out, args.checkpoint,
                available_now=args.once, zone=args.zone).awaitTermination()


if __name__ == "__main__":
    main()
