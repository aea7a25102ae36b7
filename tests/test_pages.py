"""Product pages against DuckDB and a hand-built case."""

from __future__ import annotations

from conftest import assert_same, duck, duck_rows, rows

from pickwise import schemas
from pickwise.plans import pages


def test_pages_match_sql(spark, sf001):
    assert_same(rows(pages.product_pages(spark, sf001)), duck_rows(duck(sf001), pages.PRODUCT_PAGES_SQL))


def test_pages_by_hand(spark):
    products = spark.createDataFrame([(i, f"n{i}", f"i{i}", "c", "t") for i in (1, 2, 3)], schemas.PRODUCT)
    ratings = spark.createDataFrame([(7, 1, 4.0, 0), (8, 1, None, 0), (7, 9, 5.0, 0)], schemas.RATING)
    # Itself, an unknown product, a repeated neighbour, a missing score and a missing id.
    recs = [(1, 0.9), (9, 0.8), (2, 0.4), (3, 0.7), (2, 0.7), (2, None), (None, 0.5)]
    lists = spark.createDataFrame([(1, recs), (2, []), (9, [(1, 0.9)])], schemas.NEIGHBOR_LIST)
    got = {r["productId"]: r for r in pages.pages(products, ratings, lists).collect()}
    assert [(r["count"], r["avg"]) for _, r in sorted(got.items())] == [(2, 4.0), (0, None), (0, None)]
    assert [tuple(s) for s in got[1]["similar"]] == [(2, "n2", "i2", 0.7), (3, "n3", "i3", 0.7)]
    assert got[2]["similar"] == [] and got[3]["similar"] == []
