"""Catalog coverage of the recommendation lists against DuckDB and a hand-built case."""

from __future__ import annotations

from conftest import assert_same, duck, duck_rows, rows

from pickwise.operators.coverage import list_coverage
from pickwise.plans import coverage

COLUMNS = ["lists", "catalog_products", "covered_products", "coverage", "unknown_products"]


def test_coverage_matches_sql(spark, sf001):
    got = rows(coverage.recommendation_coverage(spark, sf001), COLUMNS)
    assert_same(got, duck_rows(duck(sf001), coverage.RECS_COVERAGE_SQL))


def test_list_coverage_by_hand(spark):
    catalog = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,), (None,)], "productId bigint")
    lists = spark.createDataFrame(
        [(10, [(1, 0.9), (9, 0.8)]), (11, [(1, 0.5), (None, 0.1)]), (12, []), (13, [(3, 0.7)])],
        "userId bigint, recs array<struct<productId:bigint,score:double>>")
    (row,) = list_coverage(catalog, lists, "user_lists").collect()
    assert tuple(row) == ("user_lists", 4, 2, 0.5, 1)
    (empty,) = list_coverage(catalog.limit(0), lists, "user_lists").collect()
    assert tuple(empty) == ("user_lists", 0, 0, None, 3)
