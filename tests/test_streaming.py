"""Streaming jobs: results equal batch SQL, whatever the batching, arrival order or restarts."""

from __future__ import annotations

import datetime
import os
import random

import pyarrow.parquet as pq
import pytest
from conftest import assert_same, duck, duck_rows, rows

from pickwise.operators import neighbors
from pickwise.sources.tables import  read_table
from pickwise import schemas
from pickwise.streaming import  log_to_ratings, ratings_to_history, stats


def test_log_to_ratings_matches_sql(spark, sf001):
    got = rows(log_to_ratings.stream_log_to_ratings(spark, sf001))
    assert_same(got, duck_rows(duck(sf001), log_to_ratings.STREAM_LOG_TO_RATINGS_SQL))


def test_product_stats_match_sql(spark, sf001):
    assert_same(rows(stats.stream_product_stats(spark, sf001), ["productId", "count", "avg"]),
                duck_rows(duck(sf001), stats.STREAM_PRODUCT_STATS_SQL))


def test_monthly_counts_match_sql(spark, sf001):
    assert_same(rows(stats.stream_monthly_rating_counts(spark, sf001), ["productId", "yearmonth", "count"]),
                duck_rows(duck(sf001), stats.STREAM_MONTHLY_RATING_COUNTS_SQL))


def _flat(nested):
    return sorted((user, pos, rec[0], rec[1]) for user, recs in nested for pos, rec in enumerate(recs))


def _split_log(sf_dir: str, folder: str, pieces: int, seed: int) -> list[str]:
    """Cut the stored log into files by offset range, named in a shuffled order."""
    table = pq.read_table(os.path.join(sf_dir, "app_log.parquet"))
    order = list(range(pieces))
    random.Random(seed).shuffle(order)
    offsets = table.column("log_offset").to_pylist()
    cut = sorted(offsets)[:: max(1, len(offsets) // pieces)][1:pieces]
    paths = []
    for rank, piece in enumerate(order):
        lo = cut[piece - 1] if piece > 0 else -1
        hi = cut[piece] if piece < len(cut) else float("inf")
        mask = [lo < o <= hi if piece > 0 else o <= hi for o in offsets]
        part = table.filter(mask)
        path = os.path.join(folder, f"piece-{rank:02d}.parquet")
        paths.append((path, part))
    return paths


def _replay_source(sf_dir, tmp_path, seed):
    """Log pieces in shuffled order plus one piece delivered twice."""
    source = tmp_path / "log"
    source.mkdir()
    pieces = _split_log(sf_dir, str(source), 4, seed=seed)
    pieces.append((str(source / "replayed.parquet"), pieces[0][1]))
    return source, pieces


def test_kafka_messages_are_known_by_their_log_position(spark):
    def header(name, value):
        return {"key": name, "value": str(value).encode()}

    records = spark.createDataFrame([
        (b"1|2|3.0|4", 3, 10, datetime.datetime(2020, 1, 1), [header("log_partition", 7), header("log_offset", 99)]),
        (b"1|2|3.0|4", 3, 11, datetime.datetime(2020, 1, 1), None),
        (None, 0, 12, datetime.datetime(2020, 1, 1), [header("trace", "x")]),
    ], "value binary, partition int, offset bigint, timestamp timestamp, headers array<struct<key:string,value:binary>>")
    got = ratings_to_history.topic_messages(records).select("log_partition", "log_offset", "payload").collect()
    assert [tuple(r) for r in got] == [(7, 99, "1|2|3.0|4"), (-4, 11, "1|2|3.0|4"), (-1, 12, "")]
