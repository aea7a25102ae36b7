"""Batch views over the application log, the cached recent lists and the stored neighbour lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pickwise import schemas
from pickwise.operators import neighbors
from pickwise.sources import logs, recent
from pickwise.sources.tables import read_neighbor_lists, read_table, table_path

_PAYLOADS = r"""
WITH r AS (
  SELECT DISTINCT ON (log_partition, log_offset) log_partition, log_offset,
         regexp_replace(split_part(value, 'PRODUCT_RATING_PREFIX:', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS payload
  FROM app_log WHERE contains(value, 'PRODUCT_RATING_PREFIX:')
), s AS (SELECT *, string_split(payload, '|') AS p FROM r)
SELECT log_partition, log_offset, payload,
       payload <> '' AND len(p) >= 4
       AND NOT list_bool_or(list_transform(p, lambda x: regexp_matches(x, '[\x00-\x20]')))
       AND regexp_matches(p[1], '^-?[0-9]+$') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
       AND regexp_matches(p[2], '^-?[0-9]+$') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
       AND regexp_matches(p[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
       AND regexp_matches(p[4], '^-?[0-9]+$') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL AS valid,
       TRY_CAST(p[1] AS BIGINT) AS userId, TRY_CAST(p[2] AS BIGINT) AS productId,
       TRY_CAST(p[3] AS DOUBLE) AS score, TRY_CAST(p[4] AS BIGINT) AS timestamp
FROM s
"""

# Oracle SQL (DuckDB): valid rating events, once per log record.
PARSE_RATING_EVENTS_SQL = f"""
SELECT log_partition, log_offset, userId, productId, score, timestamp FROM ({_PAYLOADS}) WHERE valid
"""

# Oracle SQL (DuckDB): rejected rating records; the reason code is not compared.
REJECTED_RATING_EVENTS_SQL = f"""
SELECT log_partition, log_offset, payload FROM ({_PAYLOADS}) WHERE NOT valid
"""

# Oracle SQL (DuckDB): stored neighbour lists as edges, later duplicate entries winning.
SIMILARITY_EDGES_SQL = """
WITH e AS (
  SELECT productId, unnest(recs) AS rec, generate_subscripts(recs, 1) AS pos FROM neighbor_lists
)
SELECT productId, rec.productId AS neighborId, arg_max(rec.score, pos) AS sim
FROM e WHERE rec IS NOT NULL AND rec.productId IS NOT NULL GROUP BY ALL
"""

# Oracle SQL (DuckDB): valid entries of the cached recent lists.
PARSE_RECENT_RATINGS_SQL = r"""
WITH k AS (
  SELECT TRY_CAST(substr(list_key, 8) AS BIGINT) AS userId, items FROM recent_lists
  WHERE starts_with(list_key, 'userId:') AND regexp_matches(substr(list_key, 8), '^-?[0-9]+$')
), e AS (
  SELECT userId, unnest(items) AS entry, generate_subscripts(items, 1) AS pos FROM k
), p AS (
  SELECT userId, pos,
         regexp_replace(string_split(entry, ':')[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS a,
         regexp_replace(string_split(entry, ':')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS b
  FROM e WHERE entry IS NOT NULL
)
SELECT userId, CAST(pos AS INTEGER) AS pos, TRY_CAST(a AS BIGINT) AS productId, TRY_CAST(b AS DOUBLE) AS score
FROM p
WHERE regexp_matches(a, '^-?[0-9]+$') AND TRY_CAST(a AS BIGINT) IS NOT NULL
  AND regexp_matches(b, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
"""

# Oracle SQL (DuckDB): all stored neighbours of each valid rating event's product.
EVENT_NEIGHBORS_SQL = f"""
SELECT ev.log_partition, ev.log_offset, ev.userId, ev.productId, e.neighborId, e.sim
FROM ({PARSE_RATING_EVENTS_SQL}) ev JOIN ({SIMILARITY_EDGES_SQL}) e USING (productId)
"""


def read_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored application log with its declared schema."""
    return read_table(spark, table_path(tables_dir, "app_log"), schemas.LOG_RECORD)


def parse_rating_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rating events from ``app_log``, once per record."""
    return logs.rating_events(read_log(spark, tables_dir))


def rejected_rating_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating records with an empty or malformed payload, with a reason code."""
    return logs.rejected_events(read_log(spark, tables_dir))


def parse_recent_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached recent-rating lists as ``userId, pos, productId, score`` rows."""
    lists = read_table(spark, table_path(tables_dir, "recent_lists"), schemas.RECENT_LIST)
    return recent.parse_recent_lists(lists)


def similarity_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored neighbour lists as ``productId, neighborId, sim`` edges."""
    return neighbors.edges(read_neighbor_lists(spark, table_path(tables_dir, "neighbor_lists")))


def event_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored neighbour of each rating event's product."""
    events = logs.rating_events(read_log(spark, tables_dir))
    edges = neighbors.edges(read_neighbor_lists(spark, table_path(tables_dir, "neighbor_lists")))
    return neighbors.event_neighbors(events, edges)
