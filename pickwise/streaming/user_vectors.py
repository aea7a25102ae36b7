"""Keep user vectors current as ratings stream in, with product vectors held fixed.

A user's vector depends on their ratings only through a few sums that new ratings add to
(``operators.foldin.Sums``). The sums are kept per user in the state store, loaded once
from the stored ratings. A micro-batch so touches only the users who rated something, adds
their new ratings and solves their vectors again, without reading any old rating. Between
two retrains the offline lists can follow new ratings this way.

Run on its own::

    python -m pickwise.streaming.user_vectors --log PATH | --kafka-servers HOSTS --ratings PATH \
        --product-factors PATH --out FOLDER --checkpoint FOLDER [--replay-horizon "1 day"] [--once]
"""

from __future__ import annotations

import argparse
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from pickwise.operators.foldin import REG_PARAM, Sums, user_sums
from pickwise.session import build_session, scratch_path
from pickwise.sources.logs import KEY_COLUMNS, parse_payload, rating_records
from pickwise.sources.tables import read_factors, read_ratings, table_path
from pickwise.streaming import common
from pickwise.streaming.user_state import use_rocksdb

UPDATES = "user_vectors"
REJECTS = "rejects"
USER_VECTORS = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])


class UserVectorState(StatefulProcessor):
    """Keeps each user's sums; emits the vector of every user touched by a batch."""

    def __init__(self, reg_param: float = REG_PARAM):
        self.reg_param = reg_param

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.sums = handle.getValueState("sums", "sums binary")

    def add(self, sums: np.ndarray) -> np.ndarray:
        if self.sums.exists():
            sums = sums + np.frombuffer(self.sums.get()[0])
        self.sums.update((sums.tobytes(),))
        return sums

    def handleInitialState(self, key, initialState: Row, timerValues) -> None:
        self.add(sum(np.frombuffer(part) for part in initialState.parts))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        # In a fixed order, so that a retried batch adds up to the same.
        rated = sorted((row.log_partition, row.log_offset, row.score, list(row.features)) for row in rows)
        sums = self.add(Sums.of(np.array([r[3] for r in rated], float), np.array([r[2] for r in rated])))
        yield Row(userId=int(key[0]), features=Sums.solve(sums, self.reg_param).tolist())

    def close(self) -> None:
        pass


def start_vectors(log_stream: DataFrame, stored: DataFrame, product_factors: DataFrame, out_dir: str, checkpoint: str,
                  replay_horizon: str | None = None, available_now: bool = False, reg_param: float = REG_PARAM):
    """Start the query that rewrites the vectors of users who rate something in ``out_dir``.

    ``stored`` are the ratings from before the log. They are read once, when the checkpoint is new.
    """
    use_rocksdb(log_stream.sparkSession)
    parsed = parse_payload(common.once_per_record(rating_records(log_stream), replay_horizon))
    events = (parsed.where(F.col("reason").isNull()).select(*KEY_COLUMNS, "userId", "productId", "score")
              .join(product_factors.select(F.col("id").alias("productId"), "features"), "productId"))
    vectors = events.groupBy("userId").transformWithState(
        statefulProcessor=UserVectorState(reg_param), outputStructType=USER_VECTORS, outputMode="Append",
        timeMode="None", initialState=user_sums(stored, product_factors).groupBy("userId"))
    return common.start(vectors, lambda batch, batch_id: common.write_batch(batch, f"{out_dir}/{UPDATES}", batch_id),
                        checkpoint, available_now=available_now)


def start_rejects(log_stream: DataFrame, out_dir: str, checkpoint: str, replay_horizon: str | None = None,
                  available_now: bool = False):
    """Start the query that sets malformed rating records aside."""
    parsed = parse_payload(common.once_per_record(rating_records(log_stream), replay_horizon))
    rejects = parsed.where(F.col("reason").isNotNull()).select(*KEY_COLUMNS, "payload", "reason")
    return common.start(rejects, lambda batch, batch_id: common.write_batch(batch, f"{out_dir}/{REJECTS}", batch_id),
                        checkpoint, available_now=available_now)


def read_user_vectors(spark: SparkSession, out_dir: str, published: DataFrame) -> DataFrame:
    """``userId, features``: the newest vector of each user, the ``published`` one where no event came."""
    base = published.select(F.col("id").alias("userId"), F.col("features").cast("array<double>").alias("features"))
    updates = common.read_batches(spark, f"{out_dir}/{UPDATES}", USER_VECTORS)
    if updates is None:
        return base
    newest = updates.groupBy("userId").agg(F.max_by("features", common.BATCH_COLUMN).alias("features"))
    return newest.unionByName(base.join(newest.select("userId"), "userId", "left_anti"))


def stream_fold_in_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored log into the published user vectors; returns the vectors of all users."""
    stored = read_ratings(spark, table_path(tables_dir, "rating_history"))
    products = read_factors(spark, table_path(tables_dir, "product_factors"))
    work = scratch_path(spark, "user-vectors")
    log = table_path(tables_dir, "app_log")
    queries = [start_rejects(common.file_log_stream(spark, log), f"{work}/out", f"{work}/rejecting", available_now=True),
               start_vectors(common.file_log_stream(spark, log), stored, products, f"{work}/out", f"{work}/solving",
                             available_now=True)]
    for query in queries:
        common.run_to_end(query)
    return read_user_vectors(spark, f"{work}/out", read_factors(spark, table_path(tables_dir, "user_factors")))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Keep user vectors current from the application log")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--log", help="Parquet log folder or file (replay)")
    source.add_argument("--kafka-servers")
    parser.add_argument("--log-topic", default="log")
    parser.add_argument("--ratings", required=True, help="ratings from before the log")
    parser.add_argument("--product-factors", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--replay-horizon", help="forget records after this time, such as '1 day'; a later replay "
                                                 "would count again")
    parser.add_argument("--once", action="store_true", help="process what is available, then stop")
    args = parser.parse_args(argv)
    spark = build_session("pickwise-user-vectors")

    def log_stream() -> DataFrame:
        return (common.kafka_log_stream(spark, args.kafka_servers, args.log_topic) if args.kafka_servers
                else common.file_log_stream(spark, args.log, max_files_per_trigger=1))

    checkpoint = args.checkpoint.rstrip("/")
    queries = [start_rejects(log_stream(), args.out, f"{checkpoint}/rejects", args.replay_horizon, args.once),
               start_vectors(log_stream(), read_ratings(spark, args.ratings), read_factors(spark, args.product_factors),
                             args.out, f"{checkpoint}/vectors", args.replay_horizon, args.once)]
    if args.once:
        for query in queries:
            common.run_to_end(query)
    else:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
