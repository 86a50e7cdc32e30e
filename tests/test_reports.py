"""Reports and their summaries against reference SQL, plus plan checks."""

from __future__ import annotations

import pytest

from cartwise.plans import reports as P
from tests.oracle import assert_same_rows

CASES = [
    ("demographic_engagement", P.DEMOGRAPHIC_ENGAGEMENT_SQL),
    ("demographic_spend_means", P.DEMOGRAPHIC_SPEND_MEANS_SQL),
    ("engagement_over_time", P.ENGAGEMENT_OVER_TIME_SQL),
    ("weekly_spend", P.WEEKLY_SPEND_SQL),
    ("weekly_units", P.WEEKLY_UNITS_SQL),
    ("weekly_department_spend", P.WEEKLY_DEPARTMENT_SPEND_SQL),
    ("top_product_pairs", P.TOP_PRODUCT_PAIRS_SQL),
    ("seasonal_trends", P.SEASONAL_TRENDS_SQL),
    ("seasonal_profile", P.SEASONAL_PROFILE_SQL),
    ("category_preferences", P.CATEGORY_PREFERENCES_SQL),
    ("top_categories_by_spend", P.TOP_CATEGORIES_BY_SPEND_SQL),
    ("weekly_active_households", P.WEEKLY_ACTIVE_HOUSEHOLDS_SQL),
    ("store_region_spend", P.STORE_REGION_SPEND_SQL),
    ("basket_size_profile", P.BASKET_SIZE_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, small_root, name, sql):
    job = getattr(P, name)
    kwargs = {"export_path": None} if "export_path" in job.__code__.co_varnames else {}
    assert_same_rows(job(spark, small_root, **kwargs), sql, small_root)


def test_product_dimension_is_broadcast(spark, small_root):
    plan = P.engagement_over_time(spark, small_root, export_path=None)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_export_keeps_nulls(spark, small_root, scratch_dir):
    out = scratch_dir + "/de"
    df = P.demographic_engagement(spark, small_root, export_path=out)
    n = df.count()
    text = spark.read.text(out)
    assert text.count() == n
    nulls = df.where("income_range IS NULL").count()
    assert nulls and text.where("value LIKE '%\"income_range\":null%'").count() == nulls
    assert all('"loyalty"' in r.value for r in text.limit(5).collect())
