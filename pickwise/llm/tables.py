"""Tables the corpus jobs read, and tables they keep between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.session import scratch_path
from pickwise.sources.tables import read_table, table_path


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a corpus folder."""
    return read_table(spark, table_path(folder, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs only its running tasks, and the step is computed once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return read_table(df.sparkSession, path, df.schema)


# Pairs of numbers that are sent to every task rather than shuffling texts to them: about 100 MB at most.
BROADCAST_PAIRS = 2_000_000


def places_by_document(rows: DataFrame, name: str) -> DataFrame:
    """``_doc, places`` from stored ``rows`` of a document id and a place in it.

    The result is broadcast if there are few rows; beyond that, joins with it shuffle.
    """
    doc, place = rows.columns
    kept = stored(rows.distinct(), name)
    grouped = kept.groupBy(F.col(doc).alias("_doc")).agg(F.collect_set(place).alias("places"))
    return F.broadcast(grouped) if kept.count() <= BROADCAST_PAIRS else grouped
