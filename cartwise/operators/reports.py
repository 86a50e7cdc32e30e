"""Spending reports over the line feed.

All joins are inner and every matching dimension row counts, so a repeated
dimension row repeats the line.  Money is summed exactly as decimal; means are
the decimal sum as double over the count of non-null values.  NULL group keys
form their own groups.

Scale notes: lines are first collapsed to the grain the report needs
(household x basket, household x product, ...) so the join with the household
dimension shuffles far fewer rows than the raw feed, and that dimension is
joined as per-key row counts rather than as whole rows where only its
multiplicity matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.text import clean_text
from cartwise.operators.cleaning import clean_households, clean_products, product_commodity


def exact_mean(total: Column, count: Column) -> Column:
    """Decimal sum as double over a count; NULL when the count is 0."""
    return F.when(count > 0, total.cast("double") / count.cast("double"))


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number the rows of a small, already-aggregated result in ``order``."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _household_multiplicity(households: DataFrame) -> DataFrame:
    return households.where(F.col("hshd_num").isNotNull()).groupBy("hshd_num").agg(
        F.count(F.lit(1)).alias("hh_rows"))


def demographic_engagement(lines: DataFrame, households: DataFrame) -> DataFrame:
    """Baskets and spend by income range, household size, child status and loyalty."""
    per_basket = (lines.where(F.col("hshd_num").isNotNull())
                  .groupBy("hshd_num", "basket_num")
                  .agg(F.sum("spend").alias("spend_sum"), F.count("spend").alias("spend_n")))
    hh = clean_households(households).select(
        "hshd_num", "income_range", "hh_size",
        F.when(F.col("children") > 0, "With Children").otherwise("No Children").alias("child_status"),
        "loyalty")
    joined = per_basket.join(hh, "hshd_num", "inner")
    agg = joined.groupBy("income_range", "hh_size", "child_status", "loyalty").agg(
        F.count_distinct("basket_num").alias("basket_count"),
        F.sum("spend_sum").cast("decimal(25,4)").alias("total_spend"),
        F.sum("spend_n").alias("spend_n"))
    agg = agg.withColumn("avg_spend", exact_mean(F.col("total_spend"), F.col("spend_n")))
    ranked = rank_rows(agg, [F.col("total_spend").desc_nulls_last(), *[
        F.col(c).asc_nulls_first() for c in ("income_range", "hh_size", "child_status", "loyalty")]])
    return ranked.select("income_range", "hh_size", "child_status", "loyalty", "basket_count",
                         "avg_spend", "total_spend", "rank")


def engagement_over_time(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Spend and units per stored year, week, department and commodity."""
    prod = clean_products(products)
    joined = lines.select("product_num", "year", "week_num", "spend", "units") \
        .join(F.broadcast(prod), "product_num", "inner")
    return joined.groupBy("year", "week_num", "department", "commodity").agg(
        F.sum("spend").cast("decimal(25,4)").alias("total_spend"),
        F.sum(F.col("units").cast("bigint")).alias("total_units"))


def seasonal_trends(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Mean spend and units per line by week number, department and commodity, years pooled."""
    prod = clean_products(products)
    joined = lines.select("product_num", "week_num", "spend", "units") \
        .join(F.broadcast(prod), "product_num", "inner")
    agg = joined.groupBy("week_num", "department", "commodity").agg(
        F.sum("spend").alias("s"), F.count("spend").alias("sn"),
        F.sum(F.col("units").cast("bigint")).alias("u"), F.count("units").alias("un"))
    return agg.select("week_num", "department", "commodity",
                      exact_mean(F.col("s"), F.col("sn")).alias("avg_spend"),
                      exact_mean(F.col("u"), F.col("un")).alias("avg_units"))


def category_preferences(lines: DataFrame, households: DataFrame, products: DataFrame) -> DataFrame:
    """Spend and distinct buying households per department and commodity, largest first."""
    prod = clean_products(products)
    per_product = (lines.where(F.col("hshd_num").isNotNull())
                   .groupBy("hshd_num", "product_num").agg(F.sum("spend").alias("s")))
    per_cat = (per_product.join(F.broadcast(prod), "product_num", "inner")
               .groupBy("hshd_num", "department", "commodity").agg(F.sum("s").alias("s")))
    weighted = per_cat.join(_household_multiplicity(households), "hshd_num", "inner") \
        .withColumn("s", F.col("s") * F.col("hh_rows"))
    agg = weighted.groupBy("department", "commodity").agg(
        F.sum("s").cast("decimal(25,4)").alias("total_spend"),
        F.count_distinct("hshd_num").alias("unique_customers"))
    ranked = rank_rows(agg, [F.col("total_spend").desc_nulls_last(),
                             F.col("department").asc_nulls_first(), F.col("commodity").asc_nulls_first()])
    return ranked.select("department", "commodity", "total_spend", "unique_customers", "rank")


def _visits(lines: DataFrame, *keys: str) -> DataFrame:
    """Lines and spend per basket and household within ``keys``.

    Counting two kinds of distinct values copies every input row, so it starts from these fewer rows.
    """
    return lines.groupBy(*keys, "basket_num", "hshd_num").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("spend").alias("spend"))


def weekly_active_households(lines: DataFrame) -> DataFrame:
    """Households, baskets, lines and spend per stored year and week."""
    kept = lines.where(F.col("year").isNotNull() & F.col("week_num").isNotNull())
    return _visits(kept, "year", "week_num").groupBy("year", "week_num").agg(
        F.count_distinct("hshd_num").alias("households"),
        F.count_distinct("basket_num").alias("baskets"),
        F.sum("lines").alias("lines"),
        F.sum("spend").cast("decimal(25,4)").alias("total_spend"))


def top_product_pairs(lines: DataFrame, products: DataFrame, k: int = 100) -> DataFrame:
    """The k product pairs most often on lines of the same basket and household.

    Pairs are counted as line pairs: m lines of one product and n of the other
    give m*n.  The lines are first collapsed to (basket, household, product,
    line count), so the self-join emits one row per distinct product pair of a
    basket and multiplies the counts; repeated scans never multiply rows.  The
    join key is the basket, whose size is bounded by the catalog, and adaptive
    skew handling splits an oversized basket across tasks.
    """
    prod = clean_products(products).where(F.col("product_num").isNotNull())
    per_product = (lines.where(F.col("basket_num").isNotNull() & F.col("hshd_num").isNotNull()
                               & F.col("product_num").isNotNull())
                   .groupBy("basket_num", "hshd_num", "product_num").agg(F.count(F.lit(1)).alias("n")))
    a = per_product.alias("a")
    b = per_product.alias("b")
    pairs = (a.join(b, (F.col("a.basket_num") == F.col("b.basket_num"))
                    & (F.col("a.hshd_num") == F.col("b.hshd_num"))
                    & (F.col("a.product_num") < F.col("b.product_num")))
             .select(F.col("a.product_num").alias("product1"), F.col("b.product_num").alias("product2"),
                     (F.col("a.n") * F.col("b.n")).alias("n")))
    pair_counts = pairs.groupBy("product1", "product2").agg(F.sum("n").alias("pair_lines"))
    # Each product row of a product multiplies its pairs; count rows per (product, commodity).
    prod_rows = prod.groupBy("product_num", "commodity").agg(F.count(F.lit(1)).alias("rows"))
    p1 = prod_rows.select(F.col("product_num").alias("product1"), F.col("commodity").alias("commodity1"),
                          F.col("rows").alias("rows1"))
    p2 = prod_rows.select(F.col("product_num").alias("product2"), F.col("commodity").alias("commodity2"),
                          F.col("rows").alias("rows2"))
    counted = (pair_counts.join(F.broadcast(p1), "product1", "inner")
               .join(F.broadcast(p2), "product2", "inner")
               .select("product1", "product2", "commodity1", "commodity2",
                       (F.col("pair_lines") * F.col("rows1") * F.col("rows2")).cast("bigint").alias("frequency")))
    order = [F.col("frequency").desc(), F.col("product1").asc_nulls_first(), F.col("product2").asc_nulls_first(),
             F.col("commodity1").asc_nulls_first(), F.col("commodity2").asc_nulls_first()]
    top = counted.orderBy(*order).limit(int(k))
    return rank_rows(top, order).select("product1", "product2", "commodity1", "commodity2", "frequency", "rank")


def store_region_spend(lines: DataFrame) -> DataFrame:
    """Lines, baskets, households and spend per store region and stored (year, week).

    Regions arrive padded and in mixed case, so they are trimmed, null tokens
    removed and upper-cased; a missing region forms its own group.
    """
    kept = lines.where(F.col("year").isNotNull() & F.col("week_num").isNotNull()) \
        .withColumn("store_region", F.upper(clean_text("store_r")))
    keys = ["store_region", "year", "week_num"]
    return _visits(kept, *keys).groupBy(*keys).agg(
        F.sum("lines").alias("lines"),
        F.count_distinct("basket_num").alias("baskets"),
        F.count_distinct("hshd_num").alias("households"),
        F.sum("spend").cast("decimal(25,4)").alias("total_spend"))


def basket_size_profile(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Basket sizes per stored (year, week): count, mean lines and commodities, median and p90 lines.

    Lines are first reduced to one row per (year, week, basket) with its line
    count and distinct commodities, so the percentiles run over baskets, not lines.
    """
    per_line = lines.where(F.col("year").isNotNull() & F.col("week_num").isNotNull()) \
        .select("year", "week_num", "basket_num", "product_num")
    prod = product_commodity(products)
    per_basket = per_line.join(F.broadcast(prod), "product_num", "left").groupBy("year", "week_num", "basket_num") \
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("commodity").alias("n_commodities"))
    return per_basket.groupBy("year", "week_num").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.avg("n_lines").alias("avg_lines"),
        F.avg("n_commodities").alias("avg_commodities"),
        F.percentile("n_lines", 0.5).alias("median_lines"),
        F.percentile("n_lines", 0.9).alias("p90_lines"))
