"""Report jobs: demographics, weekly engagement, product pairs, seasons, categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import reports as R
from cartwise.operators import summaries as S
from cartwise.plans.common import DEFAULT, tables, with_export
from cartwise.plans.sqltext import HOUSEHOLDS_CLEAN, PRODUCTS_CLEAN, clean
from cartwise.session import cut_lineage


def demographic_engagement(spark: SparkSession, root: str, export_path: str | None = DEFAULT) -> DataFrame:
    """Baskets and spend by income range, household size, child status and loyalty."""
    lines, hh = tables(spark, root, "purchase_lines", "households")
    return with_export(spark, root, R.demographic_engagement(lines, hh), "demographic_engagement", export_path)


DEMOGRAPHIC_REPORT_SQL = f"""
WITH hh AS ({HOUSEHOLDS_CLEAN}),
j AS (SELECT h.income_range, h.hh_size,
             CASE WHEN h.children > 0 THEN 'With Children' ELSE 'No Children' END AS child_status,
             h.loyalty, t.basket_num, t.spend
      FROM purchase_lines t JOIN hh h ON t.hshd_num = h.hshd_num),
g AS (SELECT income_range, hh_size, child_status, loyalty,
             COUNT(DISTINCT basket_num) AS basket_count,
             CAST(SUM(spend) AS DOUBLE) / NULLIF(COUNT(spend), 0) AS avg_spend,
             CAST(SUM(spend) AS DECIMAL(25,4)) AS total_spend
      FROM j GROUP BY income_range, hh_size, child_status, loyalty)
SELECT income_range, hh_size, child_status, loyalty, basket_count, avg_spend, total_spend,
       CAST(ROW_NUMBER() OVER (ORDER BY total_spend DESC NULLS LAST, income_range ASC NULLS FIRST,
            hh_size ASC NULLS FIRST, child_status ASC NULLS FIRST, loyalty ASC NULLS FIRST) AS INTEGER) AS rank
FROM g"""

DEMOGRAPHIC_ENGAGEMENT_SQL = DEMOGRAPHIC_REPORT_SQL


def demographic_spend_means(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean of the demographic report's per-line average spend by category."""
    report = demographic_engagement(spark, root, export_path=None)
    out = S.mean_by_category(report, ["income_range", "child_status", "loyalty"], "avg_spend")
    return out.select("dimension", "category", F.col("mean_value").alias("mean_avg_spend"), "report_rows")


DEMOGRAPHIC_SPEND_MEANS_SQL = f"""
WITH r AS ({DEMOGRAPHIC_REPORT_SQL}),
s AS (SELECT 'income_range' AS dimension, income_range AS category, avg_spend FROM r
      UNION ALL SELECT 'child_status', child_status, avg_spend FROM r
      UNION ALL SELECT 'loyalty', loyalty, avg_spend FROM r)
SELECT dimension, CASE WHEN category IS NULL OR category = '' THEN 'Unknown' ELSE category END AS category,
       AVG(COALESCE(avg_spend, 0)) AS mean_avg_spend, COUNT(*) AS report_rows
FROM s GROUP BY 1, 2"""


def engagement_over_time(spark: SparkSession, root: str, export_path: str | None = DEFAULT) -> DataFrame:
    """Spend and units per stored year and week, department and commodity."""
    lines, prod = tables(spark, root, "purchase_lines", "products")
    return with_export(spark, root, R.engagement_over_time(lines, prod), "engagement_over_time", export_path)


ENGAGEMENT_REPORT_SQL = f"""
WITH p AS ({PRODUCTS_CLEAN})
SELECT t.year, t.week_num, p.department, p.commodity,
       CAST(SUM(t.spend) AS DECIMAL(25,4)) AS total_spend, CAST(SUM(t.units) AS BIGINT) AS total_units
FROM purchase_lines t JOIN p ON t.product_num = p.product_num
GROUP BY t.year, t.week_num, p.department, p.commodity"""

ENGAGEMENT_OVER_TIME_SQL = ENGAGEMENT_REPORT_SQL


def weekly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Total spend per year-week key from the engagement report."""
    return S.weekly_total(engagement_over_time(spark, root, export_path=None), "total_spend", "total_spend") \
        .withColumn("total_spend", F.col("total_spend").cast("decimal(25,4)"))


WEEKLY_SPEND_SQL = f"""
WITH r AS ({ENGAGEMENT_REPORT_SQL})
SELECT printf('%d-W%02d', year, week_num) AS week_key, year, week_num,
       CAST(SUM(COALESCE(total_spend, 0)) AS DECIMAL(25,4)) AS total_spend
FROM r WHERE year IS NOT NULL AND week_num IS NOT NULL GROUP BY year, week_num"""


def weekly_units(spark: SparkSession, root: str) -> DataFrame:
    """Total units per year-week key from the engagement report."""
    return S.weekly_total(engagement_over_time(spark, root, export_path=None), "total_units", "total_units") \
        .withColumn("total_units", F.col("total_units").cast("bigint"))


WEEKLY_UNITS_SQL = f"""
WITH r AS ({ENGAGEMENT_REPORT_SQL})
SELECT printf('%d-W%02d', year, week_num) AS week_key, year, week_num,
       CAST(SUM(COALESCE(total_units, 0)) AS BIGINT) AS total_units
FROM r WHERE year IS NOT NULL AND week_num IS NOT NULL GROUP BY year, week_num"""


def weekly_department_spend(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Week x department spend grid for the first n departments seen, zero-filled."""
    return S.weekly_department_spend(cut_lineage(engagement_over_time(spark, root, export_path=None)), n)


WEEKLY_DEPARTMENT_SPEND_SQL = f"""
WITH r AS (SELECT * FROM ({ENGAGEMENT_REPORT_SQL}) x
           WHERE year IS NOT NULL AND week_num IS NOT NULL AND department IS NOT NULL),
firsts AS (SELECT department, MIN(year * 100 + week_num) AS first FROM r GROUP BY department),
chosen AS (SELECT department FROM firsts ORDER BY first, department LIMIT 5),
weeks AS (SELECT DISTINCT year, week_num FROM r WHERE department IN (SELECT department FROM chosen)),
spend AS (SELECT year, week_num, department, SUM(COALESCE(total_spend, 0)) AS s FROM r
          WHERE department IN (SELECT department FROM chosen) GROUP BY ALL)
SELECT printf('%d-W%02d', w.year, w.week_num) AS week_key, c.department,
       CAST(COALESCE(s.s, 0) AS DECIMAL(25,4)) AS total_spend
FROM weeks w CROSS JOIN chosen c
LEFT JOIN spend s ON s.year = w.year AND s.week_num = w.week_num AND s.department = c.department"""


def top_product_pairs(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k product pairs most often on lines of the same basket and household."""
    lines, prod = tables(spark, root, "purchase_lines", "products")
    return R.top_product_pairs(lines, prod, k)


TOP_PRODUCT_PAIRS_SQL = f"""
WITH p AS ({PRODUCTS_CLEAN}),
g AS (SELECT t1.product_num AS product1, t2.product_num AS product2, p1.commodity AS commodity1,
             p2.commodity AS commodity2, COUNT(*) AS frequency
      FROM purchase_lines t1
      JOIN purchase_lines t2 ON t1.basket_num = t2.basket_num AND t1.hshd_num = t2.hshd_num
                            AND t1.product_num < t2.product_num
      JOIN p p1 ON t1.product_num = p1.product_num
      JOIN p p2 ON t2.product_num = p2.product_num
      GROUP BY 1, 2, 3, 4),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY frequency DESC, product1 NULLS FIRST, product2 NULLS FIRST,
                     commodity1 NULLS FIRST, commodity2 NULLS FIRST) AS INTEGER) AS rank FROM g)
SELECT product1, product2, commodity1, commodity2, CAST(frequency AS BIGINT) AS frequency, rank
FROM r WHERE rank <= 100"""


def seasonal_trends(spark: SparkSession, root: str, export_path: str | None = DEFAULT) -> DataFrame:
    """Mean spend and units per line by week number, department and commodity."""
    lines, prod = tables(spark, root, "purchase_lines", "products")
    return with_export(spark, root, R.seasonal_trends(lines, prod), "seasonal_trends", export_path)


SEASONAL_REPORT_SQL = f"""
WITH p AS ({PRODUCTS_CLEAN})
SELECT t.week_num, p.department, p.commodity,
       CAST(SUM(t.spend) AS DOUBLE) / NULLIF(COUNT(t.spend), 0) AS avg_spend,
       CAST(SUM(t.units) AS DOUBLE) / NULLIF(COUNT(t.units), 0) AS avg_units
FROM purchase_lines t JOIN p ON t.product_num = p.product_num
GROUP BY t.week_num, p.department, p.commodity"""

SEASONAL_TRENDS_SQL = SEASONAL_REPORT_SQL


def seasonal_profile(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Weekly profile (weeks 1-52) of average spend for the first n commodities seen."""
    return S.seasonal_profile(cut_lineage(seasonal_trends(spark, root, export_path=None)), n)


SEASONAL_PROFILE_SQL = f"""
WITH r AS (SELECT * FROM ({SEASONAL_REPORT_SQL}) x WHERE week_num IS NOT NULL AND commodity IS NOT NULL),
chosen AS (SELECT commodity FROM r GROUP BY commodity ORDER BY MIN(week_num), commodity LIMIT 3),
axis AS (SELECT c.commodity, CAST(w.w AS INTEGER) AS week_num FROM chosen c CROSS JOIN range(1, 53) w(w)),
s AS (SELECT commodity, week_num, SUM(COALESCE(avg_spend, 0)) AS v FROM r GROUP BY ALL)
SELECT a.commodity, a.week_num, 'Week ' || a.week_num AS week_label, COALESCE(s.v, 0.0) AS avg_spend_sum
FROM axis a LEFT JOIN s ON s.commodity = a.commodity AND s.week_num = a.week_num"""


def category_preferences(spark: SparkSession, root: str, export_path: str | None = DEFAULT) -> DataFrame:
    """Spend and distinct buying households per department and commodity."""
    lines, hh, prod = tables(spark, root, "purchase_lines", "households", "products")
    return with_export(spark, root, R.category_preferences(lines, hh, prod), "category_preferences", export_path)


CATEGORY_REPORT_SQL = f"""
WITH p AS ({PRODUCTS_CLEAN}),
g AS (SELECT p.department, p.commodity, CAST(SUM(t.spend) AS DECIMAL(25,4)) AS total_spend,
             COUNT(DISTINCT t.hshd_num) AS unique_customers
      FROM purchase_lines t JOIN households h ON t.hshd_num = h.hshd_num
      JOIN p ON t.product_num = p.product_num
      GROUP BY p.department, p.commodity)
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY total_spend DESC NULLS LAST, department ASC NULLS FIRST,
                                  commodity ASC NULLS FIRST) AS INTEGER) AS rank FROM g"""

CATEGORY_PREFERENCES_SQL = CATEGORY_REPORT_SQL


def top_categories_by_spend(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top k departments and top k commodities by spend, from the category report."""
    report = category_preferences(spark, root, export_path=None)
    out = S.top_categories(report, ["department", "commodity"], "total_spend", k)
    return out.select("dimension", "category", "total_spend", "rank")


TOP_CATEGORIES_BY_SPEND_SQL = f"""
WITH r AS ({CATEGORY_REPORT_SQL}),
s AS (SELECT 'department' AS dimension, department AS category, total_spend FROM r
      UNION ALL SELECT 'commodity', commodity, total_spend FROM r),
g AS (SELECT dimension, CASE WHEN category IS NULL OR category = '' THEN 'Unknown' ELSE category END AS category,
             CAST(SUM(COALESCE(total_spend, 0)) AS DECIMAL(25,4)) AS total_spend FROM s GROUP BY 1, 2),
k AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY total_spend DESC, category) AS INTEGER)
          AS rank FROM g)
SELECT * FROM k WHERE rank <= 10"""


def weekly_active_households(spark: SparkSession, root: str) -> DataFrame:
    """Households, baskets, lines and spend per stored year and week."""
    (lines,) = tables(spark, root, "purchase_lines")
    return R.weekly_active_households(lines)


WEEKLY_ACTIVE_HOUSEHOLDS_SQL = """
SELECT year, week_num, COUNT(DISTINCT hshd_num) AS households, COUNT(DISTINCT basket_num) AS baskets,
       COUNT(*) AS lines, CAST(SUM(spend) AS DECIMAL(25,4)) AS total_spend
FROM purchase_lines WHERE year IS NOT NULL AND week_num IS NOT NULL GROUP BY year, week_num"""


def store_region_spend(spark: SparkSession, root: str) -> DataFrame:
    """Lines, baskets, households and spend per store region and stored week."""
    (lines,) = tables(spark, root, "purchase_lines")
    return R.store_region_spend(lines)


STORE_REGION_SPEND_SQL = f"""
SELECT upper({clean('store_r')}) AS store_region, year, week_num, COUNT(*) AS lines,
       COUNT(DISTINCT basket_num) AS baskets, COUNT(DISTINCT hshd_num) AS households,
       CAST(SUM(spend) AS DECIMAL(25,4)) AS total_spend
FROM purchase_lines WHERE year IS NOT NULL AND week_num IS NOT NULL GROUP BY 1, 2, 3"""


def basket_size_profile(spark: SparkSession, root: str) -> DataFrame:
    """Basket counts and sizes (lines, commodities, median and p90 lines) per stored week."""
    lines, prod = tables(spark, root, "purchase_lines", "products")
    return R.basket_size_profile(lines, prod)


BASKET_SIZE_PROFILE_SQL = f"""
WITH c AS (SELECT product_num, MAX(commodity) AS commodity FROM ({PRODUCTS_CLEAN}) p
           WHERE product_num IS NOT NULL GROUP BY product_num),
b AS (SELECT t.year, t.week_num, t.basket_num, COUNT(*) AS n_lines, COUNT(DISTINCT c.commodity) AS n_commodities
      FROM purchase_lines t LEFT JOIN c ON t.product_num = c.product_num
      WHERE t.year IS NOT NULL AND t.week_num IS NOT NULL GROUP BY 1, 2, 3)
SELECT year, week_num, COUNT(*) AS baskets, AVG(n_lines) AS avg_lines, AVG(n_commodities) AS avg_commodities,
       quantile_cont(n_lines, 0.5) AS median_lines, quantile_cont(n_lines, 0.9) AS p90_lines
FROM b GROUP BY year, week_num"""
