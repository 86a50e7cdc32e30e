"""Who was lost, when, and what might win them back."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.operators.features import (
    MONEY, ActivityWindows, churn_features, churn_labels, dated_lines, engagement_ratios)
from cartwise.operators.joins import product_commodity

RECENT_DAYS, MID_DAYS = 30, 90


def winback_offers(lines: DataFrame, products: DataFrame, windows: ActivityWindows, k: int = 5) -> DataFrame:
    """The ``k`` commodities each churned household spent most on and has not bought in the recent window."""
    churned = churn_features(lines, windows).where("churn = 1").select("hshd_num")
    bought = (dated_lines(lines).where(F.col("purchase_date").isNotNull())
              .join(F.broadcast(product_commodity(products).where(F.col("commodity").isNotNull())), "product_num")
              .groupBy("hshd_num", "commodity").agg(
                  F.sum(F.coalesce("spend", F.lit(0).cast("decimal(15,4)"))).cast(MONEY).alias("spend"),
                  F.max("purchase_date").alias("last_purchase")))
    gone = bought.where((F.col("last_purchase") < F.lit(windows.recent_start)) & (F.col("spend") > 0))
    rank = F.row_number().over(Window.partitionBy("hshd_num").orderBy(F.col("spend").desc(), "commodity"))
    return gone.join(churned, "hshd_num", "left_semi").withColumn("rank", rank).where(F.col("rank") <= k) \
        .select("hshd_num", "rank", "commodity", "spend", "last_purchase")


def _month_ends(first: datetime.date, last: datetime.date) -> list[datetime.date]:
    """The last day of every month from ``first`` on, and ``last`` itself for the final month."""
    ends, year, month = [], first.year, first.month
    while (year, month) < (last.year, last.month):
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
        ends.append(datetime.date(year, month, 1) - datetime.timedelta(days=1))
    return [*ends, last]


def monthly_churn_trend(lines: DataFrame) -> DataFrame:
    """Known, churned, newly lost and returned households at the end of every month.

    A purchase touches only the few month ends whose windows reach back to it, so the feed
    is read once.  Households without a row for a month end had no purchase in its windows
    and count as churned; they are found by subtraction, not listed.
    """
    spark = lines.sparkSession
    schema = "as_of date, households long, churned long, churn_rate double, lost long, returned long"
    days = (dated_lines(lines).where(F.col("hshd_num").isNotNull() & F.col("purchase_date").isNotNull())
            .groupBy("hshd_num", F.col("purchase_date").alias("day"))
            .agg(F.sum(F.coalesce("spend", F.lit(0).cast("decimal(15,4)"))).alias("spend")))
    span = dated_lines(lines).agg(F.min("purchase_date"), F.max("purchase_date")).first()
    if span[0] is None:
        return spark.createDataFrame([], schema)
    months = spark.createDataFrame(list(enumerate(_month_ends(*span))), "month int, as_of date")

    # A window of 90 days can reach five calendar months.
    first_month = F.lit(span[0].replace(day=1))
    month_of = F.months_between(F.trunc("day", "month"), first_month).cast("int")
    near = days.select("*", F.explode(F.sequence(month_of, month_of + 4)).alias("month")) \
        .join(F.broadcast(months), "month").withColumn("age", F.datediff("as_of", "day"))
    recent, mid = F.col("age").between(0, RECENT_DAYS), F.col("age").between(RECENT_DAYS + 1, MID_DAYS)
    activity = near.groupBy("hshd_num", "month").agg(
        *[F.coalesce(F.sum(F.when(window, F.col("spend"))), F.lit(0)).cast(MONEY).alias(f"spend_{name}")
          for name, window in (("recent_30", recent), ("mid_90", mid))],
        *[F.count_if(window).alias(f"transactions_{name}") for name, window in (("recent_30", recent), ("mid_90", mid))])
    active = churn_labels(engagement_ratios(activity)).where("churn = 0").select("hshd_num", "month")

    started = days.groupBy("hshd_num").agg(F.min("day").alias("day")).select("hshd_num", month_of.alias("started"))
    by_month = Window.partitionBy("hshd_num").orderBy("month")
    runs = active.join(started, "hshd_num").select(
        "month", (F.lead("month").over(by_month).isNull() | (F.lead("month").over(by_month) > F.col("month") + 1)).alias("leaves"),
        ((F.col("started") < F.col("month"))
         & F.coalesce(F.lag("month").over(by_month) < F.col("month") - 1, F.lag("month").over(by_month).isNull())).alias("returns"))
    per_month = runs.groupBy("month").agg(F.count(F.lit(1)).alias("active"), F.count_if("leaves").alias("leaving"),
                                          F.count_if("returns").alias("returned"))
    new = started.groupBy(F.col("started").alias("month")).agg(F.count(F.lit(1)).alias("new"))
    # From here on there is one row per calendar month.
    calendar = Window.orderBy("month")
    rows = months.join(per_month, "month", "left").join(new, "month", "left").na.fill(0).select(
        "as_of", F.sum("new").over(calendar).alias("households"), "active", "returned",
        F.lag("leaving", 1, 0).over(calendar).alias("lost"))
    churned = F.col("households") - F.col("active")
    return rows.select("as_of", "households", churned.alias("churned"),
                       F.try_divide(churned, F.col("households")).alias("churn_rate"), "lost", "returned")
