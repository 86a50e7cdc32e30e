"""Physical plan checks: no Python in relational jobs, pruned and filtered scans, bounded broadcasts."""

from __future__ import annotations

import re

import pytest

from cartwise.operators import cleaning as C
from cartwise.plans import baskets, churn, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small_root):
    plan = _plan(reports.weekly_active_households(spark, small_root))
    schema = re.search(r"purchase_lines\.parquet.*?ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "purchase_raw" not in schema and "loaded_at" not in schema and "store_r" not in schema
    plan = _plan(reports.engagement_over_time(spark, small_root, export_path=None))
    schema = re.search(r"purchase_lines\.parquet.*?ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"product_num", "spend", "units", "week_num", "year"}


def test_filters_reach_the_scan(spark, small_root):
    plan = _plan(reports.weekly_active_households(spark, small_root))
    assert "PushedFilters: [IsNotNull(year), IsNotNull(week_num)]" in plan


def test_product_catalog_is_the_broadcast_side(spark, small_root):
    plan = _plan(reports.seasonal_trends(spark, small_root, export_path=None))
    assert "BroadcastExchange" in plan
    build = plan[plan.index("BroadcastExchange"):]
    assert "products.parquet" in build


@pytest.fixture()
def nothing_fits_but_a_few_rows(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "2000")
    yield
    spark.conf.set(key, before)


@pytest.fixture()
def tables(spark):
    """5,000 lines of 500 households, products, and the households but for every hundredth."""
    lines = spark.range(5000).selectExpr(
        "id div 4 AS basket_num", "id % 500 AS hshd_num", "'2020-01-05' AS purchase_raw", "id % 9 AS product_num",
        "CAST(1 AS DECIMAL(15,4)) AS spend", "1 AS units", "'EAST' AS store_r", "1 AS week_num", "2020 AS year",
        "TIMESTAMP '2021-01-01' AS loaded_at")
    texts = [f"'x' AS {c}" for c in C.HOUSEHOLD_TEXT]
    households = spark.range(500).where("id % 100 != 0").selectExpr(
        "id AS hshd_num", *texts, "1 AS children", "TIMESTAMP '2021-01-01' AS updated_at")
    return lines, households, spark.range(9).selectExpr("id AS product_num", "'x' AS department", "'y' AS commodity")


def test_lines_are_not_shuffled_to_find_unknown_households(tables, nothing_fits_but_a_few_rows):
    flagged = C.flag_line_problems(*tables)
    assert "Exchange hashpartitioning" not in _plan(flagged).split("InMemoryTableScan")[0]
    assert flagged.where("reasons = array('unknown_household')").count() == flagged.where("hshd_num % 100 = 0").count() == 50


def test_lines_are_shuffled_twice_for_the_purchase_history(tables, nothing_fits_but_a_few_rows):
    lines, households, products = tables
    plan = _plan(C.purchase_history(C.clean_purchase_lines(lines), households, products))
    # Once to count copies, once by household; the third one brings the households themselves.
    assert plan.count("Exchange hashpartitioning(basket_num") == 1
    assert plan.count("Exchange hashpartitioning(hshd_num") == 2
