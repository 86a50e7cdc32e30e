"""Joins of the line feed with its two dimensions.

The product catalog is a fixed, bounded table (tens of thousands of rows), so it
is always broadcast.  The household dimension grows with the data; it is joined
by key and adaptive execution decides, from measured sizes, whether to
broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.operators.cleaning import (
    HOUSEHOLD_ATTRS, clean_households, clean_products, clean_purchase_lines, product_commodity)

JOINED_COLUMNS = ["hshd_num", "basket_num", "purchase_date", "product_num", "spend", "units",
                  "store_r", "week_num", "year", *HOUSEHOLD_ATTRS, "department", "commodity"]


def enrich_transactions(lines: DataFrame, households: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join every line to all its household rows and product rows.

    A line with k household rows and m product rows yields k*m rows (one row of
    NULLs when nothing matches); NULL keys match nothing.
    """
    hh = clean_households(households)
    prod = clean_products(products)
    out = (clean_purchase_lines(lines)
           .join(hh, "hshd_num", "left")
           .join(F.broadcast(prod), "product_num", "left"))
    return out.select(*JOINED_COLUMNS, "loaded_at", "updated_at")


def joined_lines(lines: DataFrame, households: DataFrame, products: DataFrame) -> DataFrame:
    """Inner-join lines with every matching household and product row (19 columns)."""
    hh = clean_households(households).drop("updated_at")
    prod = clean_products(products)
    out = (clean_purchase_lines(lines).drop("loaded_at")
           .join(hh, "hshd_num", "inner")
           .join(F.broadcast(prod), "product_num", "inner"))
    return out.select(*JOINED_COLUMNS)


def household_transactions(lines: DataFrame, households: DataFrame, products: DataFrame,
                           hshd_num: int) -> DataFrame:
    """All joined lines of one household.  The key filter reaches both Parquet scans."""
    if hshd_num is None:
        raise ValueError("hshd_num is required")
    key = int(hshd_num)
    return joined_lines(lines.where(F.col("hshd_num") == key),
                        households.where(F.col("hshd_num") == key), products)


def attach_commodity(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Give each line its product's commodity without multiplying lines."""
    out = lines.join(F.broadcast(product_commodity(products)), "product_num", "left")
    return out.select("basket_num", "hshd_num", "product_num", "spend", "units", "commodity")


def keep_baskets(lines: DataFrame, baskets: DataFrame) -> DataFrame:
    """Every line of the chosen baskets (a semi-join on ``basket_num``)."""
    return lines.join(baskets.select("basket_num"), "basket_num", "left_semi")


def basket_line_pairs(lines: DataFrame) -> DataFrame:
    """Every pair of lines of the same basket and household with product1 < product2.

    A self-join with a residual inequality: m lines of one product and n of the
    other give m*n pairs.  Reports that only need pair counts should use
    :func:`cartwise.operators.reports.top_product_pairs`, which counts from
    (basket, product, lines) and never materialises repeated pairs.
    """
    keys = F.col("basket_num").isNotNull() & F.col("hshd_num").isNotNull() & F.col("product_num").isNotNull()
    a = lines.where(keys).select("basket_num", "hshd_num", F.col("product_num").alias("product1"))
    b = lines.where(keys).select("basket_num", "hshd_num", F.col("product_num").alias("product2"))
    return a.join(b, ["basket_num", "hshd_num"], "inner").where(F.col("product1") < F.col("product2"))
