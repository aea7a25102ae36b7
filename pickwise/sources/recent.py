"""Importing cached per-user recent-rating lists.

A list is keyed ``userId:<id>`` and holds ``productId:score`` entries, newest
first. Entries that do not parse give no row but keep their position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.functions.text import field, split_fields, strict_decimal, strict_integer, trim_control

# Prefix of the cache key of a user's recent-rating list.
KEY_PREFIX = "userId:"


def parse_recent_lists(lists: DataFrame) -> DataFrame:
    """``userId, pos, productId, score`` for every valid entry; ``pos`` is 1-based."""
    user = strict_integer(F.substring(F.col("list_key"), len(KEY_PREFIX) + 1, 1 << 30))
    keyed = (lists.where(F.col("list_key").startswith(KEY_PREFIX))
             .select(user.alias("userId"), "items")
             .where(F.col("userId").isNotNull()))
    entries = keyed.select("userId", F.posexplode("items").alias("pos", "entry"))
    parts = split_fields(F.col("entry"), ":")
    product = strict_integer(trim_control(field(parts, 0)))
    score = strict_decimal(trim_control(field(parts, 1)))
    return (entries.select("userId", (F.col("pos") + 1).cast("int").alias("pos"),
                           product.alias("productId"), score.alias("score"))
            .where(F.col("productId").isNotNull() & F.col("score").isNotNull()))
