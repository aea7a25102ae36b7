"""Connected components of a large graph, without collecting it anywhere.

Alternating star steps: every node's neighbours are re-linked to the smallest node
around it, first the larger neighbours, then the smaller ones and the node itself.
After a few rounds each component is a star around its smallest node. A step is one
aggregate (a minimum per node, combined before the shuffle) and one join, so a node
with very many neighbours is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.llm.tables import stored


def _around(edges: DataFrame, ahead: bool) -> DataFrame:
    """Re-link each node's larger (``ahead``) or smaller neighbours to the smallest node around it."""
    both = edges.select(F.col("b").alias("a"), F.col("a").alias("b")) if not ahead else \
        edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("_m")).select(F.col("a").alias("_a"), F.least("_a", "_m").alias("_m"))
    joined = both.join(least, F.col("a") == F.col("_a"))
    if ahead:
        linked = joined.where("b > a").select(F.col("_m").alias("a"), "b")
    else:
        linked = joined.select(F.col("_m").alias("a"), "b").union(least.select(F.col("_m").alias("a"), F.col("_a").alias("b")))
    return linked.where("a < b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node in ``edges`` (two columns of numbers); ``root`` is its component's smallest node."""
    a, b = edges.columns
    links = stored(edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct(), "links")
    seen = None
    while True:
        # Equal sums and counts of all links mean that a round changed nothing.
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        links = stored(_around(_around(links, True), False), "links")
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
        links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
