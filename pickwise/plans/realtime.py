"""Batch form of the real-time scorer and the cold-start backfill of live lists.

Run on its own::

    python -m pickwise.plans.realtime backfill --ratings PATH --neighbors PATH --out PATH
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.operators import neighbors, realtime, stats
from pickwise.plans.events import SIMILARITY_EDGES_SQL
from pickwise.plans.statistics import MONTHLY_RATING_COUNTS_SQL
from pickwise.session import build_session, scratch_path
from pickwise.sources.tables import overwrite, read_neighbor_lists, read_ratings, table_path

LIVE_RECS_TABLE = "StreamRecs"

_STORED_HISTORY = "SELECT userId, productId, score, timestamp FROM rating_history"
_NEWEST_TRIGGER = "SELECT userId, productId AS trigger FROM r WHERE pos = 1"
_STORED_RATED = "SELECT DISTINCT userId, productId FROM rating_history"


def scorer_sql(history: str = _STORED_HISTORY, triggers: str = _NEWEST_TRIGGER, rated: str = _STORED_RATED) -> str:
    """DuckDB CTEs of the scorer over the given history, trigger and rated-set queries.

    Defines ``r`` (recent ratings), ``t`` (triggers), ``e`` (edges), ``c``
    (candidates), ``ev`` (evidence) and ``s`` (scores).
    """
    return f"""
WITH h AS (SELECT * FROM ({history}) WHERE score IS NOT NULL AND timestamp IS NOT NULL),
r AS (
  SELECT userId, productId, score, timestamp,
         CAST(row_number() OVER (PARTITION BY userId ORDER BY timestamp DESC, productId, score DESC) AS INTEGER) AS pos
  FROM h QUALIFY pos <= 21
),
t AS ({triggers}),
e AS ({SIMILARITY_EDGES_SQL}),
rated AS ({rated}),
c AS (
  SELECT t.userId, e.neighborId AS productId, e.sim,
         CAST(row_number() OVER (PARTITION BY t.userId ORDER BY e.sim DESC, e.neighborId) AS INTEGER) AS rank
  FROM t JOIN e ON e.productId = t.trigger
  WHERE NOT EXISTS (SELECT 1 FROM rated WHERE rated.userId = t.userId AND rated.productId = e.neighborId)
  QUALIFY rank <= 20
),
ev AS (
  SELECT c.userId, c.productId, avg(e.sim * r.score) AS weighted,
         count_if(r.score > 3) AS up, count_if(r.score <= 3) AS down
  FROM c JOIN r ON r.userId = c.userId
  JOIN e ON e.productId = c.productId AND e.neighborId = r.productId AND e.sim > 0.6
  GROUP BY ALL
),
s AS (
  SELECT userId, productId, weighted + log10(greatest(up, 1)) - log10(greatest(down, 1)) AS score FROM ev
)
"""


_SCORER_CTES = scorer_sql()

# Oracle SQL (DuckDB): each user's 21 newest ratings.
RECENT_RATINGS_SQL = _SCORER_CTES + "SELECT userId, pos, productId, score, timestamp FROM r"

# Oracle SQL (DuckDB): candidates of each user's newest rating.
TOP_UNSEEN_NEIGHBORS_SQL = _SCORER_CTES + "SELECT userId, rank, productId, sim FROM c"

# Oracle SQL (DuckDB): evidence behind each candidate's score.
CANDIDATE_EVIDENCE_SQL = _SCORER_CTES + "SELECT userId, productId, weighted, up, down FROM ev"

# Oracle SQL (DuckDB): scored and ranked candidates for every user.
SCORE_LATEST_RATINGS_SQL = _SCORER_CTES + """
SELECT userId, CAST(row_number() OVER (PARTITION BY userId ORDER BY score DESC, productId) AS INTEGER) AS rank,
       productId, score FROM s
"""

_EMPTY_RECS = "CAST([] AS STRUCT(productId BIGINT, score DOUBLE)[])"


def nested_lists_sql(users: str) -> str:
    """DuckDB tail after ``scorer_sql``: one ranked list per user of ``users``, empty when nothing scored."""
    return f"""
, ranked AS (
  SELECT userId, productId, score,
         row_number() OVER (PARTITION BY userId ORDER BY score DESC, productId) AS rk FROM s
)
SELECT u.userId,
       coalesce(list({{'productId': ranked.productId, 'score': ranked.score}} ORDER BY ranked.rk)
                FILTER (WHERE ranked.productId IS NOT NULL), {_EMPTY_RECS}) AS recs
FROM ({users}) u LEFT JOIN ranked USING (userId) GROUP BY u.userId
"""


# Oracle SQL (DuckDB): the rebuilt live table, one list per user with a scoreable rating.
BACKFILL_STREAM_RECS_SQL = _SCORER_CTES + nested_lists_sql("SELECT DISTINCT userId FROM h")


# Oracle SQL (DuckDB): the rebuilt live table with empty lists filled from the
# newest month's 20 most rated products the user has not rated.
COLD_START_FALLBACK_SQL = f"""
WITH b AS ({BACKFILL_STREAM_RECS_SQL}),
counts AS (SELECT * FROM ({MONTHLY_RATING_COUNTS_SQL}) WHERE yearmonth IS NOT NULL),
pop AS (
  SELECT productId, count, row_number() OVER (ORDER BY count DESC, productId) AS rk
  FROM counts WHERE yearmonth = (SELECT max(yearmonth) FROM counts)),
rated AS (SELECT DISTINCT userId, productId FROM rating_history),
unrated AS (
  SELECT b.userId, p.* FROM b, pop p
  WHERE len(b.recs) = 0
    AND NOT EXISTS (SELECT 1 FROM rated r WHERE r.userId = b.userId AND r.productId = p.productId)
  QUALIFY row_number() OVER (PARTITION BY b.userId ORDER BY p.rk) <= 20),
fill AS (
  SELECT userId, list({{'productId': productId, 'score': CAST(count AS DOUBLE)}} ORDER BY rk) AS recs
  FROM unrated GROUP BY userId)
SELECT b.userId,
       CASE WHEN len(b.recs) > 0 THEN b.recs ELSE coalesce(f.recs, {_EMPTY_RECS}) END AS recs,
       CASE WHEN len(b.recs) > 0 THEN 'scored' ELSE 'popular' END AS source
FROM b LEFT JOIN fill f USING (userId)
"""

def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    history = read_ratings(spark, table_path(tables_dir, "rating_history"))
    edge_table = neighbors.edges(read_neighbor_lists(spark, table_path(tables_dir, "neighbor_lists")))
    return history, edge_table


def run_backfill(history: DataFrame, edge_table: DataFrame, out: str) -> str:
    """Overwrite the live recommendation table with one list per user with a scoreable rating."""
    ranked = realtime.score_latest(history, edge_table)
    users = realtime.scoreable(history).select("userId")
    return overwrite(realtime.nest_lists(users, ranked), out)


def recent_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's 21 newest stored ratings, newest first."""
    history, _ = _inputs(spark, tables_dir)
    return realtime.recent_ratings(history)


def top_unseen_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most similar never-rated neighbours of each user's newest rated product."""
    history, edge_table = _inputs(spark, tables_dir)
    recent = realtime.recent_ratings(history)
    return realtime.top_unseen_neighbors(realtime.latest_triggers(recent), edge_table,
                                         realtime.rated_pairs(history))


def candidate_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean weighted rating and liked/disliked counts behind each candidate's score."""
    history, edge_table = _inputs(spark, tables_dir)
    recent = realtime.recent_ratings(history)
    candidates = realtime.top_unseen_neighbors(realtime.latest_triggers(recent), edge_table,
                                               realtime.rated_pairs(history))
    return realtime.candidate_evidence(candidates, recent, edge_table)


def score_latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked scored candidates for every user, triggered by their newest stored rating."""
    history, edge_table = _inputs(spark, tables_dir)
    return realtime.score_latest(history, edge_table)


def backfill_stream_recs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the live recommendation table from stored ratings; returns it."""
    history, edge_table = _inputs(spark, tables_dir)
    out = table_path(scratch_path(spark, "backfill"), LIVE_RECS_TABLE)
    return spark.read.parquet(run_backfill(history, edge_table, out))


def cold_start_fallback(spark: SparkSession, tables_dir: str, count: int = 20) -> DataFrame:
    """Rebuilt live lists where every empty list is filled from recent popularity.

    A user whose newest rating yields no scored candidate gets the ``count``
    most rated products of the newest month that the user has not rated instead,
    so the live service has something to show every user.
    """
    history, edge_table = _inputs(spark, tables_dir)
    lists = spark.read.parquet(run_backfill(history, edge_table,
                                            table_path(scratch_path(spark, "fallback"), LIVE_RECS_TABLE)))
    # The list of popular products grows until every empty list can be filled from it.
    newest = stats.newest_month(history).first()
    if newest["yearmonth"] is None:
        return realtime.fill_empty_lists(lists, history, [], count)
    length = 2 * count
    while True:
        top = stats.month_top(history, newest["yearmonth"], newest["since"], length).collect()
        filled = realtime.fill_empty_lists(lists, history, [(r["productId"], float(r["count"])) for r in top], count)
        short = filled.where((F.col("source") == "popular") & (F.size("recs") < count))
        if len(top) < length or short.isEmpty():
            return filled
        length *= 4


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Real-time scorer in batch")
    sub = parser.add_subparsers(dest="command", required=True)
    backfill = sub.add_parser("backfill", help="rebuild the live recommendation table")
    backfill.add_argument("--ratings", required=True)
    backfill.add_argument("--neighbors", required=True)
    backfill.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = build_session("pickwise-realtime")
    edge_table = neighbors.edges(read_neighbor_lists(spark, args.neighbors))
    run_backfill(read_ratings(spark, args.ratings), edge_table, args.out)


if __name__ == "__main__":
    main()
