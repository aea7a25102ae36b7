"""Product pages of the shop: details, popularity and named similar products in one row.

Run on its own::

    python -m pickwise.plans.pages --feed PATH --ratings PATH --neighbors PATH --out PATH \
        [--feed-format text|parquet] [--format parquet] [--option compression=zstd ...]

Every catalog product gets a page, rated or not: ``count`` is 0 and ``avg`` null without
ratings, and ``similar`` is an empty list without neighbours. Similar products carry the
name and image of their own catalog row; those that the catalog lacks are left out.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.operators.neighbors import edges
from pickwise.operators.stats import product_statistics
from pickwise.plans.catalog import UPSERT_PRODUCTS_SQL, merge_products, read_feed
from pickwise.session import build_session, scratch_path
from pickwise.sources.tables import read_neighbor_lists, read_ratings, table_path

PAGE_TABLE = "ProductPages"
SIMILAR = "array<struct<productId:bigint,name:string,imageUrl:string,score:double>>"

# Reference SQL (DuckDB) for the pages.
PRODUCT_PAGES_SQL = f"""
WITH catalog AS ({UPSERT_PRODUCTS_SQL}),
entries AS (
  SELECT productId AS page, unnest(recs).productId AS productId, unnest(recs).score AS score,
         generate_subscripts(recs, 1) AS place
  FROM neighbor_lists),
latest AS (
  SELECT page, productId, arg_max(score, place) AS score FROM entries
  WHERE productId IS NOT NULL AND score IS NOT NULL AND productId <> page GROUP BY ALL),
lists AS (
  SELECT page, list({{'productId': productId, 'name': name, 'imageUrl': imageUrl, 'score': score}}
                    ORDER BY score DESC, productId) AS named
  FROM latest JOIN catalog USING (productId) GROUP BY page),
totals AS (SELECT productId, count(*) AS count, avg(score) AS avg FROM rating_history GROUP BY productId)
SELECT c.productId, name, imageUrl, categories, tags, coalesce(count, 0) AS count, avg, coalesce(named, []) AS "similar"
FROM catalog c LEFT JOIN totals USING (productId) LEFT JOIN lists ON page = c.productId
"""


def pages(products: DataFrame, ratings: DataFrame, neighbor_lists: DataFrame) -> DataFrame:
    """One page per row of ``products`` (current catalog, one row per product)."""
    scored = neighbor_lists.withColumn("recs", F.filter("recs", lambda e: e["score"].isNotNull()))
    details = products.select(F.col("productId").alias("neighborId"), "name", "imageUrl")
    # Sorting on the negated score puts the best first and equal scores in order of their ids.
    entry = F.struct((-F.col("sim")).alias("order"), "neighborId", "name", "imageUrl", "sim")
    similar = (edges(scored).where(F.col("neighborId") != F.col("productId")).join(details, "neighborId")
               .groupBy("productId").agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
               .select("productId", F.transform("_entries", lambda e: F.struct(
                   e["neighborId"].alias("productId"), e["name"].alias("name"), e["imageUrl"].alias("imageUrl"),
                   e["sim"].alias("score"))).alias("similar")))
    return (products.join(product_statistics(ratings), "productId", "left").join(similar, "productId", "left")
            .select("productId", "name", "imageUrl", "categories", "tags",
                    F.coalesce("count", F.lit(0)).alias("count"), "avg",
                    F.coalesce("similar", F.array().cast(SIMILAR)).alias("similar")))


def run_pages(feed: DataFrame, ratings: DataFrame, neighbor_lists: DataFrame, out: str,
              fmt: str = "parquet", options: dict[str, str] | None = None) -> str:
    """Overwrite the page table at ``out``."""
    # The merged catalog is joined twice, so it is stored once.
    catalog = scratch_path(feed.sparkSession, "page-catalog")
    merge_products(None, feed).write.parquet(catalog)
    table = pages(feed.sparkSession.read.parquet(catalog), ratings, neighbor_lists)
    table.write.mode("overwrite").format(fmt).options(**(options or {})).save(out)
    return out


def product_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the page table from the stored feed, ratings and neighbour lists; returns it."""
    return spark.read.parquet(run_pages(
        read_feed(spark, table_path(tables_dir, "product_feed")),
        read_ratings(spark, table_path(tables_dir, "rating_history")),
        read_neighbor_lists(spark, table_path(tables_dir, "neighbor_lists")),
        table_path(scratch_path(spark, "pages"), PAGE_TABLE)))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    for name in ("--feed", "--ratings", "--neighbors", "--out"):
        parser.add_argument(name, required=True)
    parser.add_argument("--feed-format", choices=["text", "parquet"], default="text")
    parser.add_argument("--format", default="parquet", help="format of the page table")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="option of that format")
    args = parser.parse_args(argv)
    spark = build_session("pickwise-pages")
    run_pages(read_feed(spark, args.feed, args.feed_format), read_ratings(spark, args.ratings),
              read_neighbor_lists(spark, args.neighbors), args.out, args.format,
              dict(option.split("=", 1) for option in args.option))


if __name__ == "__main__":
    main()
