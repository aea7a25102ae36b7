"""Stored similar-product lists as a lookup table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_list(recs) -> "F.Column":
    """Drop null entries and all but the last entry of a repeated neighbour.

    Works inside each row, so turning lists into edges needs no shuffle.
    """
    indexed = F.transform(recs, lambda e, i: F.struct(e.alias("rec"), i.alias("i")))
    return F.filter(indexed, lambda x: x["rec"].isNotNull() & x["rec"]["productId"].isNotNull() & ~F.exists(
        F.slice(recs, x["i"] + 2, F.greatest(F.size(recs), F.lit(1))),
        lambda later: F.coalesce(later["productId"] == x["rec"]["productId"], F.lit(False))))


def edges(neighbor_lists: DataFrame) -> DataFrame:
    """``productId, neighborId, sim``: one edge per distinct neighbour of each list.

    Scores are kept whatever their value and self-references stay; no symmetry
    is added.
    """
    return (neighbor_lists
            .select("productId", F.explode(dedupe_list(F.col("recs"))).alias("x"))
            .select("productId", F.col("x.rec.productId").alias("neighborId"), F.col("x.rec.score").alias("sim")))


def event_neighbors(events: DataFrame, edge_table: DataFrame) -> DataFrame:
    """Every edge of each event's product; events whose product has no list give no rows."""
    return (events.select("log_partition", "log_offset", "userId", "productId")
            .join(edge_table, "productId")
            .select("log_partition", "log_offset", "userId", "productId", "neighborId", "sim"))
