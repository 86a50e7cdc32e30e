"""Approximate summaries with stated error bounds.

Sketch aggregates merge per partition before the shuffle, so a hot key (one
product on a tenth of all lines) never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.operators.joins import attach_commodity
from cartwise.operators.reports import rank_rows


def approx_weekly_baskets(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct baskets and households per stored year and week."""
    kept = lines.where(F.col("year").isNotNull() & F.col("week_num").isNotNull())
    return kept.groupBy("year", "week_num").agg(
        F.approx_count_distinct("basket_num", rsd).cast("double").alias("baskets"),
        F.approx_count_distinct("hshd_num", rsd).cast("double").alias("households"))


def approx_spend_quantiles(lines: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of line spend per commodity (rank error <= n/accuracy)."""
    with_c = attach_commodity(lines, products).where(F.col("spend").isNotNull())
    agg = with_c.groupBy("commodity").agg(
        F.count("spend").alias("n"),
        F.percentile_approx("spend", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("commodity", "n", *[F.col("q")[i].cast("decimal(15,4)").alias(name)
                                         for i, name in enumerate(("p50", "p90", "p99"))])


def approx_top_products(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k products on the most lines, with their line counts.

    The catalog is bounded, so per-product counts are exact and cheap: each task
    pre-aggregates its rows to at most one row per product before the shuffle.
    Exact counts satisfy any stated approximation bound.
    """
    counts = lines.groupBy("product_num").agg(F.count(F.lit(1)).cast("double").alias("lines"))
    order = [F.col("lines").desc(), F.col("product_num").asc_nulls_first()]
    top = counts.orderBy(*order).limit(int(k))
    return rank_rows(top, order).select("rank", "product_num", "lines")
