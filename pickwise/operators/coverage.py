"""How much of the catalog the recommendation lists reach.

A list family (the live user lists, the similar-product lists) covers a
catalog product when the product appears as an entry of at least one list.
Products that lists recommend but the catalog no longer holds are counted
too, since they point at stale lists or a stale catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listed_products(lists: DataFrame, recs: str = "recs") -> DataFrame:
    """Distinct non-null ``productId`` of the entries of every list in ``lists``.

    The distinct is partially aggregated per task, so a product that fills
    millions of lists costs one row per task before the shuffle.
    """
    entries = lists.select(F.explode(recs).alias("entry"))
    return (entries.select(F.col("entry.productId").alias("productId"))
            .where(F.col("productId").isNotNull()).distinct())


def list_coverage(catalog_ids: DataFrame, lists: DataFrame, name: str) -> DataFrame:
    """One row: ``lists, catalog_products, covered_products, coverage, unknown_products``.

    ``catalog_ids`` has a ``productId`` column (repeats allowed). ``coverage``
    is ``covered_products / catalog_products`` (null for an empty catalog) and
    ``unknown_products`` counts listed products missing from the catalog.
    """
    catalog = (catalog_ids.select("productId").where(F.col("productId").isNotNull()).distinct()
               .withColumn("in_catalog", F.lit(True)))
    listed = listed_products(lists).withColumn("listed", F.lit(True))
    both = catalog.join(listed, "productId", "full")
    counts = both.agg(
        F.count_if(F.col("in_catalog").isNotNull()).alias("catalog_products"),
        F.count_if(F.col("in_catalog").isNotNull() & F.col("listed").isNotNull()).alias("covered_products"),
        F.count_if(F.col("in_catalog").isNull()).alias("unknown_products"))
    return counts.select(F.lit(name).alias("lists"), "catalog_products", "covered_products",
                         F.try_divide(F.col("covered_products").cast("double"),
                                      F.col("catalog_products")).alias("coverage"),
                         "unknown_products")
