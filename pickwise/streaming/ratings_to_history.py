"""Append the rating topic's messages to the stored ratings.

The rating topic carries plain ``userId|productId|score|timestamp`` messages, as
``streaming.log_to_ratings`` publishes them. Each valid one becomes a row of the rating
table, where statistics, retraining and backfills find it; malformed ones go to a reject
table. A message that was published or delivered more than once adds one row, because
messages carry the position of the log record they come from.

Run on its own::

    python -m pickwise.streaming.ratings_to_history --messages PATH | --kafka-servers HOSTS \
        --ratings TABLE --rejects TABLE --checkpoint FOLDER [--stream NAME] [--format parquet] \
        [--option compression=zstd ...] [--replay-horizon "1 day"] [--once]
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise.plans.events import PARSE_RATING_EVENTS_SQL
from pickwise.session import build_session, scratch_path
from pickwise.sources.history import append_batch
from pickwise.sources.logs import KEY_COLUMNS, parse_payload
from pickwise.sources.tables import read_ratings, table_path
from pickwise.streaming import common, log_to_ratings

# Appends collect for so long, which keeps the files of the rating table from becoming many and small.
APPEND_INTERVAL = "1 minute"
STREAM = "rating-topic"

# Reference SQL (DuckDB): the stored ratings and one row per valid message.
STREAM_RATINGS_TO_HISTORY_SQL = f"""
SELECT userId, productId, score, timestamp FROM rating_history
UNION ALL SELECT userId, productId, score, timestamp FROM ({PARSE_RATING_EVENTS_SQL})
"""


def file_rating_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rating topic as ``log_to_ratings`` keeps it in files."""
    # A batch that is published again replaces its files; the new ones hold the same messages.
    reader = spark.readStream.schema(T.StructType([*log_to_ratings.MESSAGE_SCHEMA.fields,
                                                   T.StructField(common.BATCH_COLUMN, T.LongType())]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("ignoreMissingFiles", True).parquet(path).select(*KEY_COLUMNS, "payload")


def kafka_rating_stream(spark: SparkSession, bootstrap_servers: str, topic: str = "recommender",
                        starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The rating topic read from Kafka. A message without a log position is known by its place in the topic."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets).option("includeHeaders", True))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return topic_messages(reader.load())


def topic_messages(records: DataFrame) -> DataFrame:
    """``log_partition, log_offset, log_time, payload`` of Kafka ``records`` with headers."""
    def position(name: str) -> Column:
        return F.get(F.filter("headers", lambda h: h["key"] == name), F.lit(0))["value"].cast("string").cast("bigint")

    logged = position("log_partition").isNotNull() & position("log_offset").isNotNull()
    return records.select(
        F.when(logged, position("log_partition")).otherwise(-1 - F.col("partition")).cast("int").alias("log_partition"),
        F.when(logged, position("log_offset")).otherwise(F.col("offset")).alias("log_offset"),
        F.col("timestamp").alias("log_time"), F.coalesce(F.col("value").cast("string"), F.lit("")).alias("payload"))


def start_appending(messages: DataFrame, table: str, rejects: str, checkpoint: str, stream: str = STREAM,
                    fmt: str = "parquet", options: dict[str, str] | None = None, replay_horizon: str | None = None,
                    available_now: bool = False):
    """Start the query that appends valid ``messages`` to the rating ``table`` and sets the others aside."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_payload(batch).persist()
        try:
            append_batch(parsed.where(F.col("reason").isNull()), table, stream, batch_id, fmt, options)
            common.write_batch(parsed.where(F.col("reason").isNotNull()).select(*KEY_COLUMNS, "payload", "reason"),
                               rejects, batch_id)
        finally:
            parsed.unpersist()

    return common.start(common.once_per_record(messages, replay_horizon), per_batch, checkpoint,
                        available_now=available_now, interval=APPEND_INTERVAL)


def stream_ratings_to_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the stored log's ratings, append them to a copy of the rating table, and return that table."""
    work = scratch_path(spark, "rating-topic")
    table = table_path(work, "Rating")
    read_ratings(spark, table_path(tables_dir, "rating_history")).write.parquet(table)
    log = common.file_log_stream(spark, table_path(tables_dir, "app_log"))
    common.run_to_end(log_to_ratings.start_forwarding(log, f"{work}/topic", f"{work}/forwarding", available_now=True))
    common.run_to_end(start_appending(file_rating_stream(spark, f"{work}/topic/{log_to_ratings.MESSAGES}"), table,
                                      f"{work}/rejects", f"{work}/appending", available_now=True))
    return read_ratings(spark, table)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Append the rating topic to the rating table")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--messages", help="the topic as files: the messages folder of the forwarding job")
    source.add_argument("--kafka-servers")
    parser.add_argument("--rating-topic", default="recommender")
    parser.add_argument("--ratings", required=True, help="the rating table to append to")
    parser.add_argument("--rejects", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--stream", default=STREAM, help="name of this consumer; a new checkpoint needs a new name")
    parser.add_argument("--format", default="parquet", help="file format of the rating table")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="option of that format")
    parser.add_argument("--replay-horizon", help="forget messages after this time; a later replay would add a row "
                                                 "(Kafka only)")
    parser.add_argument("--once", action="store_true", help="append what is available, then stop")
    args = parser.parse_args(argv)
    spark = build_session("pickwise-ratings-to-history")
    messages = (kafka_rating_stream(spark, args.kafka_servers, args.rating_topic) if args.kafka_servers
                else file_rating_stream(spark, args.messages))
    start_appending(messages, args.ratings, args.rejects, args.checkpoint, args.stream, args.format,
                    dict(option.split("=", 1) for option in args.option), args.replay_horizon,
                    args.once).awaitTermination()


if __name__ == "__main__":
    main()
