"""Every past version of each catalog product, and the feed files between which it held.

Run on its own::

    python -m pickwise.plans.catalog_history --feed PATH --table FOLDER --out PATH [--format text|parquet]

``--table`` keeps what each feed file said about each product, partitioned by file; adding
a file again, or a corrected one, replaces its part. The versions at ``--out`` follow from
it in the order of the file names, so a file that arrives late takes its place by name.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise import schemas
from pickwise.plans.catalog import VALID_FEED_LINES_SQL, read_feed
from pickwise.session import build_session, scratch_path
from pickwise.sources.catalog import parse_feed
from pickwise.sources.tables import overwrite, read_table, table_path

DETAILS = ["name", "imageUrl", "categories", "tags"]
SEEN = T.StructType([*schemas.PRODUCT.fields, T.StructField("feed_file", T.StringType())])

# Reference SQL (DuckDB) for the versions.
CATALOG_HISTORY_SQL = f"""
WITH seen AS (
  SELECT * FROM ({VALID_FEED_LINES_SQL}) QUALIFY row_number() OVER (PARTITION BY productId, feed_file ORDER BY line_no DESC) = 1),
changes AS (
  SELECT *, lag((name, imageUrl, categories, tags)) OVER (PARTITION BY productId ORDER BY feed_file) AS earlier FROM seen)
SELECT productId, feed_file AS valid_from, lead(feed_file) OVER (PARTITION BY productId ORDER BY feed_file) AS valid_to,
       name, imageUrl, categories, tags
FROM changes WHERE earlier IS DISTINCT FROM (name, imageUrl, categories, tags)
"""


def add_files(feed: DataFrame, table: str) -> None:
    """Store what the files of ``feed`` say about each product; the last valid line of a file counts."""
    lines = parse_feed(feed).where("valid")
    seen = (lines.groupBy("productId", "feed_file").agg(F.max_by(F.struct(*DETAILS), "line_no").alias("_d"))
            .select("productId", "_d.*", "feed_file"))
    # A row without a product replaces what a corrected file no longer has.
    files = feed.select("feed_file").distinct()
    overwrite(seen.unionByName(files, allowMissingColumns=True).hint("rebalance", F.col("feed_file")), table,
              partition_by=["feed_file"])


def versions(seen: DataFrame) -> DataFrame:
    """``productId, valid_from, valid_to`` and the details of each version; ``valid_to`` is null for the current one."""
    by_file = Window.partitionBy("productId").orderBy("feed_file")
    details = F.struct(*DETAILS)
    first = F.row_number().over(by_file) == 1
    starts = (seen.withColumn("_starts", first | ~details.eqNullSafe(F.lag(details).over(by_file))).where("_starts"))
    return starts.select("productId", F.col("feed_file").alias("valid_from"),
                         F.lead("feed_file").over(by_file).alias("valid_to"), *DETAILS)


def run_history(spark: SparkSession, feed: DataFrame, table: str, out: str) -> str:
    """Add the files of ``feed`` to ``table`` and overwrite the versions at ``out``."""
    add_files(feed, table)
    seen = read_table(spark, table, SEEN).where(F.col("productId").isNotNull())
    return overwrite(versions(seen), out)


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of the products in the stored feed."""
    work = scratch_path(spark, "catalog-history")
    feed = read_feed(spark, table_path(tables_dir, "product_feed"))
    return spark.read.parquet(run_history(spark, feed, f"{work}/seen", table_path(work, "ProductHistory")))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Keep the history of the product catalog")
    for name in ("--feed", "--table", "--out"):
        parser.add_argument(name, required=True)
    parser.add_argument("--format", choices=["text", "parquet"], default="text")
    args = parser.parse_args(argv)
    spark = build_session("pickwise-catalog-history")
    run_history(spark, read_feed(spark, args.feed, args.format), args.table, args.out)


if __name__ == "__main__":
    main()
