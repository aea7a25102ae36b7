"""Streaming filter from the application log to the rating topic.

Each rating record's payload is forwarded once, keyed by the user id that
starts it (so one user's ratings stay in order on one partition of the
rating topic); records whose payload is empty go to a reject output instead.

Run on its own::

    python -m pickwise.streaming.log_to_ratings --log PATH --out FOLDER --checkpoint FOLDER [--once]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise.session import build_session, scratch_path
from pickwise.sources.logs import KEY_COLUMNS, rating_messages, rating_records
from pickwise.streaming import common

MESSAGES = "messages"
REJECTS = "rejects"

MESSAGE_SCHEMA = T.StructType([
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# Oracle SQL (DuckDB): rating messages forwarded from the log, once per record.
STREAM_LOG_TO_RATINGS_SQL = r"""
WITH r AS (
  SELECT DISTINCT ON (log_partition, log_offset) log_partition, log_offset,
         regexp_replace(split_part(value, 'PRODUCT_RATING_PREFIX:', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS payload
  FROM app_log WHERE contains(value, 'PRODUCT_RATING_PREFIX:')
)
SELECT log_partition, log_offset, split_part(payload, '|', 1) AS key, payload FROM r WHERE payload <> ''
"""


def forward_batch(out_dir: str, kafka: dict[str, str] | None = None):
    """The per-batch step: publish messages and rejects for one micro-batch."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            messages = rating_messages(batch)
            rejects = batch.where(F.col("payload") == "").select(
                *KEY_COLUMNS, "payload", F.lit("empty_payload").alias("reason"))
            common.write_batch(messages, f"{out_dir}/{MESSAGES}", batch_id)
            common.write_batch(rejects, f"{out_dir}/{REJECTS}", batch_id)
            if kafka:
                # A batch that is retried publishes again; readers know a message by its log position.
                position = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value"))
                                     for c in KEY_COLUMNS])
                (messages.select("key", F.col("payload").alias("value"), position.alias("headers"))
                 .write.format("kafka").options(**kafka).save())
        finally:
            batch.unpersist()
    return run


def start_forwarding(log_stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = False,
                     replay_horizon: str | None = None, kafka: dict[str, str] | None = None):
    """Start the forwarding query: rating records once each, published per micro-batch."""
    records = common.once_per_record(rating_records(log_stream), replay_horizon)
    return common.start(records, forward_batch(out_dir, kafka), checkpoint, available_now=available_now)


def read_messages(spark: SparkSession, out_dir: str) -> DataFrame:
    """Forwarded messages, one per record."""
    table = common.read_batches(spark, f"{out_dir}/{MESSAGES}", MESSAGE_SCHEMA)
    if table is None:
        return spark.createDataFrame([], MESSAGE_SCHEMA)
    return table.select(*MESSAGE_SCHEMA.fieldNames())


def stream_log_to_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the forwarding stream over the stored log to its end; returns the forwarded messages."""
    work = scratch_path(spark, "log-to-ratings")
    query = start_forwarding(common.file_log_stream(spark, f"{tables_dir.rstrip('/')}/app_log.parquet"),
                             f"{work}/out", f"{work}/checkpoint", available_now=True)
    common.run_to_end(query)
    return read_messages(spark, f"{work}/out")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Forward rating messages from the log")
    parser.add_argument("--log", help="Parquet log folder or file (replay)")
    parser.add_argument("--kafka-servers", help="read the log topic and publish to the rating topic")
    parser.add_argument("--log-topic", default="log")
    parser.add_argument("--rating-topic", default="recommender")
    parser.add_argument("--out", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--replay-horizon", help="forget records after this time, such as '1 day'; "
                                                 "a later replay would be published again")
    parser.add_argument("--once", action="store_true", help="process what is available, then stop")
    args = parser.parse_args(argv)
    spark = build_session("pickwise-log-to-ratings")
    if args.kafka_servers:
        stream = common.kafka_log_stream(spark, args.kafka_servers, args.log_topic)
        kafka = {"kafka.bootstrap.servers": args.kafka_servers, "topic": args.rating_topic}
    else:
        stream, kafka = common.file_log_stream(spark, args.log), None
    query = start_forwarding(stream, args.out, args.checkpoint, available_now=args.once,
                             replay_horizon=args.replay_horizon, kafka=kafka)
    query.awaitTermination()


if __name__ == "__main__":
    main()
