"""Cleaning, quarantine, dimension merging, profiles and approximate summaries."""

from __future__ import annotations

import duckdb
import pytest

from cartwise.plans import cleaning as P
from cartwise.sources import dataset_store as store
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    ("clean_purchase_lines", P.CLEAN_PURCHASE_LINES_SQL),
    ("current_households", P.CURRENT_HOUSEHOLDS_SQL),
    ("current_products", P.CURRENT_PRODUCTS_SQL),
    ("late_arrival_profile", P.LATE_ARRIVAL_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_cleaning_matches_sql(spark, small_root, name, sql):
    assert_same_rows(getattr(P, name)(spark, small_root), sql, small_root)


def test_quarantine_writes_both_tables(spark, small_root, scratch_dir):
    out = scratch_dir + "/checks"
    failing = P.quarantine_purchase_lines(spark, small_root, output_path=out)
    assert_same_rows(failing, P.QUARANTINE_PURCHASE_LINES_SQL, small_root)
    passing = P.passing_lines_table(spark, out)
    total = spark.read.parquet(small_root + "/purchase_lines.parquet").count()
    assert passing.count() + failing.count() == total
    assert passing.where("purchase_date IS NULL OR spend IS NULL").count() == 0


def test_date_parsing_matches_duckdb(spark, small_root):
    from cartwise.functions.dates import parse_purchase_date
    from cartwise.plans.sqltext import purchase_date
    raw = spark.read.parquet(small_root + "/purchase_lines.parquet").select("purchase_raw").distinct()
    mine = {r[0]: r[1] for r in raw.select("purchase_raw", parse_purchase_date("purchase_raw")).collect()}
    _, theirs = duckdb_rows(f"SELECT DISTINCT purchase_raw, {purchase_date()} FROM purchase_lines", small_root)
    assert mine == {r[0]: r[1] for r in theirs}


def test_household_upsert_keeps_newest(spark, small_root, scratch_dir):
    path = scratch_dir + "/hh"
    P.current_households(spark, small_root, table_store=path)
    P.current_households(spark, small_root, table_store=path)
    assert len(store.completed_versions(spark, path)) == 2
    merged = store.read_current(spark, path, "households")
    single = P.current_households(spark, small_root, table_store=None)
    assert merged.count() == single.count()
    assert merged.agg({"versions": "sum"}).first()[0] == single.agg({"versions": "sum"}).first()[0]


def test_profile_counts(spark, small_root):
    prof = {(r.table_name, r.column_name): r for r in P.profile_tables(spark, small_root).collect()}
    con = duckdb.connect()
    n, nn = con.execute(f"SELECT COUNT(*), COUNT(spend) FROM '{small_root}/purchase_lines.parquet'").fetchone()
    r = prof[("purchase_lines", "spend")]
    assert (r.row_count, r.non_null_count, r.data_type, r.position) == (n, nn, "decimal(15,4)", 5)
    assert len({t for t, _ in prof}) == 7


def test_approx_weekly_baskets_within_bound(spark, small_root):
    est = {(r.year, r.week_num): r for r in P.approx_weekly_baskets(spark, small_root).collect()}
    _, exact = duckdb_rows("""SELECT year, week_num, COUNT(DISTINCT basket_num), COUNT(DISTINCT hshd_num)
        FROM purchase_lines WHERE year IS NOT NULL AND week_num IS NOT NULL GROUP BY 1, 2""", small_root)
    assert len(exact) == len(est)
    for y, w, b, h in exact:
        assert abs(est[(y, w)].baskets - b) <= 0.05 * b
        assert abs(est[(y, w)].households - h) <= 0.05 * max(h, 1)


def test_approx_top_products_bound(spark, small_root):
    got = P.approx_top_products(spark, small_root).orderBy("rank").collect()
    _, exact = duckdb_rows("SELECT product_num, COUNT(*) FROM purchase_lines GROUP BY 1 ORDER BY 2 DESC, 1",
                           small_root)
    assert [(r.product_num, int(r.lines)) for r in got] == [(p, c) for p, c in exact[:20]]


def test_shape_dispatch_equals_trying_every_layout(spark):
    import os
    from cartwise.functions.dates import parse_purchase_date, parse_purchase_date_any
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "purchase_lines.parquet")
    extra = spark.createDataFrame([(s,) for s in ["2019-02-30", "31-FEB-20", "5-AUG-20", "12/31/2019", "2020-8-5",
                                                  " 2020-01-01 ", "2020-08-05 00:00:00", "05-aug-20", "1/1/20",
                                                  "2020/01/01", "", None]], "purchase_raw string")
    raw = spark.read.parquet(odd).select("purchase_raw").unionByName(extra).distinct()
    diff = raw.where(~parse_purchase_date("purchase_raw").eqNullSafe(parse_purchase_date_any("purchase_raw")))
    assert diff.count() == 0
