"""A small hand-built data set whose answers are worked out by hand.

Made-up rows for the test: repeated lines in one basket, a basket number shared
by two households, an unknown product, an unknown household with a bad date and
no spend, a household without purchases and one with an empty record.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from cartwise.operators import baskets as B
from cartwise.operators import joins as J
from cartwise.operators import reports as R
from cartwise.operators import summaries as S

LINES = [
    (101, 1, "2020-08-15", 10, "50.00", 1, 33), (101, 1, "2020-08-15", 10, "10.00", 2, 33),
    (101, 1, "2020-08-15", 20, "20.00", 1, 33), (102, 1, "2020-07-16", 30, "20.00", 1, 29),
    (103, 1, "2020-07-15", 10, "99.00", 1, 29), (201, 2, "2020-05-17", 20, "99.00", 1, 20),
    (202, 2, "2020-08-01", 20, "19.00", 1, 31), (301, 3, "2020-06-01", 30, "499.00", 5, 23),
    (101, 3, "2020-08-10", 30, "4.00", 1, 33), (401, 4, "2020-05-16", 10, "500.00", 1, 20),
    (501, 5, "2020-06-15", 20, "-1.00", -1, 25), (502, 5, "2020-08-05", 99, "100.00", 1, 32),
    (601, 6, "not-a-date", 10, None, 1, 53),
]
HOUSEHOLDS = [
    (1, "Y", "35-54", "Married", "HIGH", "Homeowner", "Family", "4", 2),
    (2, "N", "19-34", "Single", "HIGH", "Renter", "Single", "1", 0),
    (3, "Y", "55+", "Married", "LOW", "Homeowner", "Couple", "2", None),
    (4, None, None, None, None, None, None, None, None),
    (5, "N", "19-34", "Single", "LOW", "Renter", "Single", "1", 0),
    (7, "Y", "35-54", "Married", "MID", "Homeowner", "Family", "5+", 3),
]
PRODUCTS = [(10, "FOOD", "DAIRY"), (20, "FOOD", "BAKERY"), (30, "NON-FOOD", "PET")]


@pytest.fixture()
def data(spark):
    lines = spark.createDataFrame(
        [(b, h, d, p, decimal.Decimal(s) if s else None, u, "EAST", w, 2020, dt.datetime(2020, 9, 1))
         for b, h, d, p, s, u, w in LINES],
        "basket_num bigint, hshd_num bigint, purchase_raw string, product_num bigint, spend decimal(15,4), "
        "units int, store_r string, week_num int, year int, loaded_at timestamp")
    hh = spark.createDataFrame([(*r, dt.datetime(2020, 1, 1)) for r in HOUSEHOLDS],
                               "hshd_num bigint, loyalty string, age_range string, marital string, "
                               "income_range string, homeowner string, hshd_composition string, hh_size string, "
                               "children int, updated_at timestamp")
    prod = spark.createDataFrame(PRODUCTS, "product_num bigint, department string, commodity string")
    return lines, hh, prod


def test_lookup_and_left_joins(data):
    lines, hh, prod = data
    assert J.household_transactions(lines, hh, prod, 5).count() == 1
    assert J.household_transactions(lines, hh, prod, 6).count() == 0
    assert J.enrich_transactions(lines, hh, prod).count() == 13


def test_product_pairs_multiply_repeats_per_household(data):
    lines, _, prod = data
    rows = [(r.product1, r.product2, r.commodity1, r.commodity2, r.frequency)
            for r in R.top_product_pairs(lines, prod).collect()]
    assert rows == [(10, 20, "DAIRY", "BAKERY", 2)]


def test_seasonal_means_are_not_truncated(data):
    lines, _, prod = data
    row = R.seasonal_trends(lines, prod).where("week_num = 33 AND commodity = 'DAIRY'").first()
    assert (row.avg_spend, row.avg_units) == (30.0, 1.5)


def test_unweighted_mean_of_report_rows(data):
    lines, hh, _ = data
    report = R.demographic_engagement(lines, hh)
    means = {r.category: r.mean_value for r in
             S.mean_by_category(report, ["income_range"], "avg_spend").collect()}
    assert means["HIGH"] == pytest.approx(49.4) and means["LOW"] == pytest.approx(150.5)
    assert means["Unknown"] == pytest.approx(500.0)


def test_commodity_pairs_and_counts(data):
    lines, _, prod = data
    items = B.basket_items(lines, prod)
    pairs = {(r.commodity1, r.commodity2): r.baskets for r in B.top_commodity_pairs(items).collect()}
    assert pairs == {("BAKERY", "DAIRY"): 1, ("BAKERY", "PET"): 1, ("DAIRY", "PET"): 1}
    top = {r.commodity: r.lines for r in B.top_commodities(items).collect()}
    assert top == {"DAIRY": 5, "BAKERY": 4, "PET": 3}
    assert items.where(F.col("basket_num") == 502).first()["items"] == []


def test_line_pairs_multiply_repeated_lines(data):
    lines, _, _ = data
    pairs = [(r.basket_num, r.hshd_num, r.product1, r.product2) for r in J.basket_line_pairs(lines).collect()]
    # Household 1's basket 101 holds product 10 twice and product 20 once: two pairs.
    assert sorted(pairs) == [(101, 1, 10, 20), (101, 1, 10, 20)]
