"""Catalog coverage of the recommendation lists, a diversity check per refresh.

Run on its own::

    python -m pickwise.plans.coverage --products PATH --user-lists PATH --neighbor-lists PATH

It prints one row per list family: catalog size, catalog products that
appear in at least one list, their share of the catalog, and listed products
the catalog lacks. A falling share means the lists concentrate on fewer
products.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from pickwise import schemas
from pickwise.operators.coverage import list_coverage
from pickwise.plans.catalog import LOAD_PRODUCTS_SQL, PRODUCT_TABLE, read_feed, run_load
from pickwise.session import build_session, scratch_path
from pickwise.sources.tables import read_neighbor_lists, read_table, table_path

USER_LISTS = "user_lists"
NEIGHBOR_LISTS = "neighbor_lists"


def _coverage_sql(name: str, table: str) -> str:
    return f"""
SELECT '{name}' AS lists,
       count(*) FILTER (WHERE c.productId IS NOT NULL) AS catalog_products,
       count(*) FILTER (WHERE c.productId IS NOT NULL AND l.productId IS NOT NULL) AS covered_products,
       CASE WHEN count(*) FILTER (WHERE c.productId IS NOT NULL) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE c.productId IS NOT NULL AND l.productId IS NOT NULL)
                 / count(*) FILTER (WHERE c.productId IS NOT NULL) END AS coverage,
       count(*) FILTER (WHERE c.productId IS NULL) AS unknown_products
FROM (SELECT DISTINCT productId FROM ({LOAD_PRODUCTS_SQL}) WHERE productId IS NOT NULL) c
FULL OUTER JOIN (SELECT DISTINCT e.productId FROM (SELECT unnest(recs) AS e FROM {table})
                 WHERE e.productId IS NOT NULL) l USING (productId)
"""


# Oracle SQL (DuckDB): coverage of the loaded catalog by the live lists and the neighbour lists.
RECS_COVERAGE_SQL = (_coverage_sql(USER_LISTS, "live_recs") + "UNION ALL"
                     + _coverage_sql(NEIGHBOR_LISTS, "neighbor_lists"))


def coverage_report(catalog_ids: DataFrame, user_lists: DataFrame, neighbor_lists: DataFrame) -> DataFrame:
    """Coverage rows for the user lists and the neighbour lists against ``catalog_ids``."""
    return (list_coverage(catalog_ids, user_lists, USER_LISTS)
            .unionByName(list_coverage(catalog_ids, neighbor_lists, NEIGHBOR_LISTS)))


def recommendation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the catalog feed, then report how much of it the live and neighbour lists reach."""
    feed = read_feed(spark, table_path(tables_dir, "product_feed"))
    products = spark.read.parquet(run_load(spark, feed, scratch_path(spark, "coverage"))[PRODUCT_TABLE])
    user_lists = read_table(spark, table_path(tables_dir, "live_recs"), schemas.USER_RECS)
    neighbor_lists = read_neighbor_lists(spark, table_path(tables_dir, "neighbor_lists"))
    return coverage_report(products, user_lists, neighbor_lists)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--products", required=True, help="product table (Parquet) with a productId column")
    parser.add_argument("--user-lists", required=True, help="per-user lists (Parquet): userId, recs")
    parser.add_argument("--neighbor-lists", required=True, help="per-product lists (Parquet): productId, recs")
    args = parser.parse_args(argv)
    spark = build_session("pickwise-coverage")
    report = coverage_report(spark.read.parquet(args.products),
                             read_table(spark, args.user_lists, schemas.USER_RECS),
                             read_neighbor_lists(spark, args.neighbor_lists))
    report.show(truncate=False)


if __name__ == "__main__":
    main()
