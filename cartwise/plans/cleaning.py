"""Cleaning, validation, dimension merging, profiling and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import approx as A
from cartwise.operators import cleaning as C
from cartwise.operators.arrival import late_arrival_profile as _late_arrival
from cartwise.operators.profile import profile_tables as _profile
from cartwise.plans.common import DEFAULT, tables
from cartwise.plans.sqltext import HOUSEHOLDS_CLEAN, LINES_CLEAN, PRODUCTS_CLEAN, clean, purchase_date
from cartwise.session import dataset_folder
from cartwise.sources import dataset_store as store
from cartwise.sources.tables import TABLE_NAMES


def _folder(spark, root, path, name):
    return dataset_folder(spark, root, name) if path == DEFAULT else path


def clean_purchase_lines(spark: SparkSession, root: str, output_path: str | None = DEFAULT) -> DataFrame:
    """Typed, trimmed purchase lines written as a table; every input row is kept."""
    (lines,) = tables(spark, root, "purchase_lines")
    cleaned = C.clean_purchase_lines(lines)
    if output_path is None:
        return cleaned
    path = _folder(spark, root, output_path, "tables/clean_purchase_lines")
    cleaned.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


CLEAN_PURCHASE_LINES_SQL = LINES_CLEAN


def quarantine_purchase_lines(spark: SparkSession, root: str, output_path: str | None = DEFAULT) -> DataFrame:
    """Lines failing validation with every reason.

    With an output folder, one pass writes both tables: ``quarantine`` (failing
    rows as delivered) and ``clean`` (passing rows, cleaned).
    """
    lines, hh, prod = tables(spark, root, "purchase_lines", "households", "products")
    if output_path is None:
        return C.quarantine_purchase_lines(lines, hh, prod)
    flagged = C.flag_line_problems(lines, hh, prod)
    path = _folder(spark, root, output_path, "tables/line_checks")
    (flagged.withColumn("outcome", F.when(F.size("reasons") == 0, "passed").otherwise("held"))
     .withColumn("store_r", C.clean_text("store_r"))
     .write.mode("overwrite").partitionBy("outcome").parquet(path))
    failing = spark.read.parquet(path).where(F.col("outcome") == "held")
    return failing.select("basket_num", "hshd_num", "product_num", "purchase_raw", "loaded_at", "reasons")


def passing_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """The clean table written by :func:`quarantine_purchase_lines`."""
    return spark.read.parquet(path).where(F.col("outcome") == "passed").select(*C.LINE_COLUMNS)


QUARANTINE_PURCHASE_LINES_SQL = f"""
WITH t AS (SELECT *, {purchase_date()} AS d FROM purchase_lines),
f AS (SELECT t.basket_num, t.hshd_num, t.product_num, t.purchase_raw, t.loaded_at,
             list_sort(list_filter([
               CASE WHEN d IS NULL THEN 'bad_date' END,
               CASE WHEN t.hshd_num IS NULL THEN 'no_household' END,
               CASE WHEN spend IS NULL THEN 'no_spend' END,
               CASE WHEN units IS NULL THEN 'no_units' END,
               CASE WHEN t.hshd_num IS NOT NULL AND t.hshd_num NOT IN (SELECT hshd_num FROM households
                    WHERE hshd_num IS NOT NULL) THEN 'unknown_household' END,
               CASE WHEN t.product_num IS NULL OR t.product_num NOT IN (SELECT product_num FROM products
                    WHERE product_num IS NOT NULL) THEN 'unknown_product' END], lambda x: x IS NOT NULL)) AS reasons
      FROM t)
SELECT * FROM f WHERE len(reasons) > 0"""


def current_households(spark: SparkSession, root: str, table_store: str | None = DEFAULT) -> DataFrame:
    """One current row per household out of its record versions.

    With a store, the result is also upserted into a versioned household table
    keyed by ``hshd_num``: a newer ``updated_at`` replaces an older row.
    """
    (hh,) = tables(spark, root, "households")
    current = C.current_households(hh)
    if table_store is None:
        return current
    path = _folder(spark, root, table_store, "tables/households_current")
    existing = store.read_current(spark, path, "households")
    merged = current if existing is None else C.merge_current_households(existing, current)
    store.write_version(spark, path, {"households": merged})
    return current


CURRENT_HOUSEHOLDS_SQL = f"""
WITH c AS ({HOUSEHOLDS_CLEAN}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY hshd_num ORDER BY updated_at DESC, loyalty NULLS LAST,
             age_range NULLS LAST, marital NULLS LAST, income_range NULLS LAST, homeowner NULLS LAST,
             hshd_composition NULLS LAST, hh_size NULLS LAST, children NULLS LAST) AS rn,
             COUNT(*) OVER (PARTITION BY hshd_num) AS versions
      FROM c WHERE hshd_num IS NOT NULL)
SELECT hshd_num, loyalty, age_range, marital, income_range, homeowner, hshd_composition, hh_size, children,
       updated_at, versions FROM r WHERE rn = 1"""


def current_products(spark: SparkSession, root: str) -> DataFrame:
    """One row per product with a single cleaned department and commodity."""
    (prod,) = tables(spark, root, "products")
    return C.current_products(prod)


CURRENT_PRODUCTS_SQL = f"""
WITH c AS ({PRODUCTS_CLEAN}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY product_num ORDER BY commodity DESC NULLS LAST,
             department DESC NULLS LAST) AS rn, COUNT(*) OVER (PARTITION BY product_num) AS rows
      FROM c WHERE product_num IS NOT NULL)
SELECT product_num, department, commodity, rows FROM r WHERE rn = 1"""


def build_purchase_history(spark: SparkSession, root: str, output_path: str | None = DEFAULT,
                           checks_path: str = DEFAULT) -> DataFrame:
    """The trusted purchase history that reports and models can start from, written as a table.

    Valid lines without re-sent copies, each with its household's and product's current
    attributes.  Rejected lines stay in the quarantine table with their reasons.
    """
    hh, prod = tables(spark, root, "households", "products")
    checks = _folder(spark, root, checks_path, "tables/line_checks")
    quarantine_purchase_lines(spark, root, checks)
    history = C.purchase_history(passing_lines_table(spark, checks), hh, prod)
    if output_path is None:
        return history
    path = _folder(spark, root, output_path, "tables/purchase_history")
    history.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


PURCHASE_HISTORY_SQL = f"""
WITH c AS ({LINES_CLEAN}),
v AS (SELECT * FROM c WHERE purchase_date IS NOT NULL AND spend IS NOT NULL AND units IS NOT NULL
        AND hshd_num IN (SELECT hshd_num FROM households) AND product_num IN (SELECT product_num FROM products)),
f AS (SELECT * FROM v QUALIFY RANK() OVER (PARTITION BY basket_num, hshd_num, purchase_date, product_num, spend,
             units, store_r, week_num, year ORDER BY loaded_at) = 1),
h AS ({CURRENT_HOUSEHOLDS_SQL}), p AS ({CURRENT_PRODUCTS_SQL})
SELECT f.*, h.loyalty, h.age_range, h.marital, h.income_range, h.homeowner, h.hshd_composition, h.hh_size,
       h.children, p.department, p.commodity
FROM f LEFT JOIN h USING (hshd_num) LEFT JOIN p USING (product_num)"""


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row count and per-column type and non-null count of each domain table."""
    return _profile({name: df for name, df in zip(TABLE_NAMES, tables(spark, root, *TABLE_NAMES))})


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """How late purchase lines arrive, per UTC load date."""
    (lines,) = tables(spark, root, "purchase_lines")
    return _late_arrival(lines)


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH t AS (SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, {purchase_date()} AS d
           FROM purchase_lines)
SELECT load_date, COUNT(*) AS lines, COUNT(d) AS dated_lines,
       CAST(MAX(date_diff('day', d, load_date)) AS INTEGER) AS max_lag_days,
       COUNT(*) FILTER (WHERE date_diff('day', d, load_date) > 7) AS late_lines
FROM t GROUP BY load_date"""


def approx_weekly_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct baskets and households per stored year and week."""
    (lines,) = tables(spark, root, "purchase_lines")
    return A.approx_weekly_baskets(lines)


def approx_spend_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line spend per commodity."""
    lines, prod = tables(spark, root, "purchase_lines", "products")
    return A.approx_spend_quantiles(lines, prod)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """The twenty products on the most lines, with line counts."""
    (lines,) = tables(spark, root, "purchase_lines")
    return A.approx_top_products(lines)
