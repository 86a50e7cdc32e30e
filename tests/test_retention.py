"""Purchase history, co-occurrence, churn trend and offers: worked cases and reference SQL."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwise.operators import associations as AS
from cartwise.operators import features as FE
from cartwise.operators import retention as RE
from cartwise.operators.positions import exact_percentiles, with_positions
from cartwise.plans import baskets, cleaning, retention
from tests.oracle import assert_same_rows

LINES = ("basket_num bigint, hshd_num bigint, purchase_raw string, product_num bigint, spend decimal(15,4), "
         "units int, store_r string, week_num int, year int, loaded_at timestamp")
PRODUCTS = "product_num bigint, department string, commodity string"


def _lines(spark, rows):
    """Made-up purchase lines from (basket, household, date, product, spend)."""
    full = [(b, h, d, p, Decimal(s), 1, "EAST", 1, 2020, dt.datetime(2021, 1, 1)) for b, h, d, p, s in rows]
    return spark.createDataFrame(full, LINES)


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (cleaning.build_purchase_history, cleaning.PURCHASE_HISTORY_SQL),
    (baskets.commodity_cooccurrence, baskets.COMMODITY_COOCCURRENCE_SQL),
    (retention.winback_offers, retention.WINBACK_OFFERS_SQL),
    (retention.monthly_churn_trend, retention.MONTHLY_CHURN_TREND_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_job_matches_sql(spark, job, sql, data):
    root = os.path.join(os.environ["TEST_DATA_DIR"], data)
    assert_same_rows(job(spark, root), sql, root)


def test_household_leaves_and_returns(spark):
    # Household 1 buys in January and June; household 2 buys every month.
    rows = [(1, 1, "2020-01-20", 1, "10"), (2, 1, "2020-06-05", 1, "10")]
    rows += [(10 + m, 2, f"2020-{m:02d}-15", 1, "10") for m in range(1, 7)]
    got = {r.as_of: tuple(r)[1:] for r in RE.monthly_churn_trend(_lines(spark, rows)).collect()}
    assert got[dt.date(2020, 1, 31)] == (2, 0, 0.0, 0, 0)
    assert got[dt.date(2020, 2, 29)] == (2, 1, 0.5, 1, 0)
    assert got[dt.date(2020, 5, 31)] == (2, 1, 0.5, 0, 0)
    assert got[dt.date(2020, 6, 15)] == (2, 0, 0.0, 0, 1)
    assert len(got) == 6


def test_trend_without_dated_lines_is_empty(spark):
    assert RE.monthly_churn_trend(_lines(spark, [(1, 1, "soon", 1, "1")])).count() == 0


def test_offers_name_what_is_no_longer_bought(spark):
    products = spark.createDataFrame([(1, "FOOD", "BREAD"), (2, "FOOD", "MILK"), (3, "FOOD", "TEA")], PRODUCTS)
    # Household 1 still buys bread; it returned all the tea it bought, so that has no spend.
    lines = _lines(spark, [(1, 1, "2020-03-20", 1, "90"), (1, 1, "2020-03-20", 2, "60"), (1, 1, "2020-03-20", 3, "0"),
                           (2, 1, "2020-05-20", 1, "1"), (3, 2, "2020-06-01", 2, "5")])
    offers = RE.winback_offers(lines, products, FE.activity_windows(lines)).collect()
    assert [tuple(r) for r in offers] == [(1, 1, "MILK", Decimal("60.0000"), dt.date(2020, 3, 20))]


def test_later_copy_of_a_line_changes_nothing(spark, tmp_path, tiny_root):
    for name in ("households", "products"):
        spark.read.parquet(f"{tiny_root}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    lines = spark.read.parquet(f"{tiny_root}/purchase_lines.parquet")
    again = lines.withColumn("loaded_at", F.lit(dt.datetime(2100, 1, 1)).cast(lines.schema["loaded_at"].dataType))
    lines.unionByName(again).write.parquet(f"{tmp_path}/purchase_lines.parquet")
    first = cleaning.build_purchase_history(spark, tiny_root)
    second = cleaning.build_purchase_history(spark, str(tmp_path))
    assert first.count() == second.count() and first.exceptAll(second).count() == 0


def test_positions_are_global_and_percentiles_exact(spark):
    # A third of the values are equal.
    df = spark.createDataFrame([(i, 0.0 if i % 3 == 0 else float(i * 7 % 101)) for i in range(500)], "id long, v double")
    placed = with_positions(df, "v", "id").orderBy("position").collect()
    assert [r.position for r in placed] == list(range(500))
    assert [(r.v, r.id) for r in placed] == sorted((r.v, r.id) for r in placed)
    shares = (0.0, 0.05, 0.5, 0.95, 1.0)
    expected = df.agg(F.percentile("v", F.array(*map(F.lit, shares)))).first()[0]
    assert exact_percentiles(df, "v", "id", shares) == pytest.approx(expected)


def test_recommending_per_set_equals_recommending_per_basket(spark):
    ranked = spark.createDataFrame([
        ("A", "B", 0.5, 1), ("A", "C", 0.4, 2), ("A", "D", 0.4, 3), ("A", "E", 0.1, 4),
        ("B", "A", 0.9, 1), ("B", "D", 0.4, 2), ("B", "F", 0.3, 3)], "target string, predictor string, importance double, rank int")
    sets = spark.createDataFrame([(1, ["A"]), (2, ["A", "B"]), (3, ["A", "B", "X"]), (4, ["X"]), (5, []), (6, ["B", "D"])],
                                 "basket_num long, items array<string>")
    each = AS.recommend(AS.array_items(sets, "basket_num", "items"), ranked, "basket_num")
    shared = AS.recommend_for_sets(sets, ranked, "basket_num")
    assert sorted(map(tuple, shared.collect())) == sorted(map(tuple, each.collect())) != []
