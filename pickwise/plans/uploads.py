"""Rating uploads that can be corrected or taken back, with statistics that follow.

Run on its own::

    python -m pickwise.plans.uploads start    --ratings PATH --work FOLDER
    python -m pickwise.plans.uploads load     --uploads PATH --work FOLDER [--format text|parquet]
    python -m pickwise.plans.uploads withdraw --upload-file NAME --work FOLDER

Counts and score sums are kept per source: one for the stored ratings, one per upload file.
They add up to the popularity tables, so loading, correcting or withdrawing a file counts
that file alone and never reads the other ratings. The result is the same as if only the
files that are loaded now had ever been there.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise.functions.timefns import year_month
from pickwise.operators import stats
from pickwise.plans import ratings, statistics
from pickwise.session import build_session, scratch_path
from pickwise.sources.tables import overwrite, read_ratings, read_table, table_path
from pickwise.sources.uploads import distinct_lines, parse_uploads, valid_ratings

LOADED_TABLE = "LoadedRatings"
REJECTED_TABLE = "RejectedRatingLines"
SOURCES_TABLE = "StatisticsBySource"
# Source of the ratings that no upload brought. Uploads are named after their files.
STORED = "stored"
UPLOAD = "upload:"

BY_SOURCE = T.StructType([
    T.StructField("productId", T.LongType()),
    T.StructField("yearmonth", T.IntegerType()),
    T.StructField("count", T.LongType()),
    T.StructField("score_sum", T.DoubleType()),
    T.StructField("score_n", T.LongType()),
    T.StructField("source", T.StringType()),
])

# Reference SQL (DuckDB): statistics of the stored ratings and all uploads but the last.
WITHDRAW_UPLOAD_SQL = f"""
SELECT productId, count(*) AS count, avg(score) AS avg FROM (
  SELECT productId, score FROM rating_history
  UNION ALL SELECT productId, score FROM ({ratings.LOAD_RATINGS_SQL})
  WHERE upload_file <> (SELECT max(upload_file) FROM rating_uploads))
GROUP BY productId
"""


def count_sources(rated: DataFrame, sources: DataFrame, work: str, zone: str = "UTC") -> None:
    """Replace the counts of ``sources`` (``source``) by those of their ratings in ``rated``.

    A source without ratings keeps a row that counts nothing, which replaces what it had before.
    """
    counted = (rated.select("source", "productId", year_month(F.col("timestamp"), zone).alias("yearmonth"), "score")
               .groupBy("source", "productId", "yearmonth")
               .agg(F.count(F.lit(1)).alias("count"), F.sum("score").alias("score_sum"), F.count("score").alias("score_n")))
    overwrite(counted.unionByName(sources, allowMissingColumns=True).hint("rebalance", F.col("source")),
              table_path(work, SOURCES_TABLE), partition_by=["source"])


def write_statistics(spark: SparkSession, work: str) -> dict[str, str]:
    """Overwrite the popularity tables with what the sources add up to."""
    counted = read_table(spark, table_path(work, SOURCES_TABLE), BY_SOURCE).where(F.col("count").isNotNull())
    merged = overwrite(stats.merge_partials(counted), f"{work}/statistics/_partials")
    return statistics.write_tables(spark, spark.read.parquet(merged), f"{work}/statistics")


def run_start(stored: DataFrame, work: str) -> dict[str, str]:
    """Count the ratings that were there before any upload."""
    spark = stored.sparkSession
    count_sources(stored.withColumn("source", F.lit(STORED)), spark.createDataFrame([(STORED,)], "source string"), work)
    return write_statistics(spark, work)


def run_load(spark: SparkSession, lines: DataFrame, work: str) -> dict[str, str]:
    """Load upload files, in place of earlier versions of them, and bring the statistics up to date."""
    ratings.run_load(spark, lines, table_path(work, LOADED_TABLE), table_path(work, REJECTED_TABLE))
    source = F.concat(F.lit(UPLOAD), "upload_file").alias("source")
    rated = valid_ratings(parse_uploads(distinct_lines(lines)))
    count_sources(rated.select("*", source), lines.select(source).distinct(), work)
    return write_statistics(spark, work)


def run_withdraw(spark: SparkSession, upload_file: str, work: str) -> dict[str, str]:
    """Take back the ratings of ``upload_file`` and correct the statistics. A file that is not loaded changes nothing."""
    file = spark.createDataFrame([(upload_file,)], "upload_file string")
    # Like loading a corrected file without any line.
    for name, columns in ((LOADED_TABLE, ratings.LOADED_SCHEMA), (REJECTED_TABLE, ratings.schemas.UPLOAD_LINE)):
        nothing = spark.createDataFrame([], columns)
        overwrite(nothing.unionByName(file, allowMissingColumns=True), table_path(work, name), partition_by=["upload_file"])
    source = file.select(F.concat(F.lit(UPLOAD), "upload_file").alias("source"))
    overwrite(spark.createDataFrame([], BY_SOURCE).unionByName(source, allowMissingColumns=True),
              table_path(work, SOURCES_TABLE), partition_by=["source"])
    return write_statistics(spark, work)


def withdraw_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the stored ratings and all uploads, take the last upload back, and return the statistics."""
    work = scratch_path(spark, "withdrawal")
    run_start(read_ratings(spark, table_path(tables_dir, "rating_history")), work)
    lines = ratings.read_uploads(spark, table_path(tables_dir, "rating_uploads"))
    run_load(spark, lines, work)
    last = lines.agg(F.max("upload_file")).first()[0]
    return statistics.read_statistics(spark, run_withdraw(spark, last, work))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Load, correct and withdraw rating uploads")
    sub = parser.add_subparsers(dest="command", required=True)
    start = sub.add_parser("start", help="count the ratings from before any upload")
    start.add_argument("--ratings", required=True)
    load = sub.add_parser("load", help="load new or corrected files")
    load.add_argument("--uploads", required=True)
    load.add_argument("--format", choices=["text", "parquet"], default="text")
    withdraw = sub.add_parser("withdraw", help="take a file back")
    withdraw.add_argument("--upload-file", required=True)
    for command in (start, load, withdraw):
        command.add_argument("--work", required=True, help="folder of the loaded ratings and the statistics")
    args = parser.parse_args(argv)
    spark = build_session("pickwise-uploads")
    if args.command == "start":
        run_start(read_ratings(spark, args.ratings), args.work)
    elif args.command == "load":
        run_load(spark, ratings.read_uploads(spark, args.uploads, args.format), args.work)
    else:
        run_withdraw(spark, args.upload_file, args.work)


if __name__ == "__main__":
    main()
