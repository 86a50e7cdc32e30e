"""Second-level summaries computed from a report, not from the line feed.

These mirror the charts of the analysis page: unweighted means of report rows,
weekly totals, a week-by-department grid and a weekly seasonal profile.  Their
inputs are already aggregated and bounded by the calendar and the category
vocabularies, so the few category names they pick are bounded metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.display import week_key


def _category_label(col: str) -> F.Column:
    value = F.col(col).cast("string")
    return F.when(value.isNull() | (value == ""), F.lit("Unknown")).otherwise(value)


def mean_by_category(report: DataFrame, dimensions: list[str], value: str) -> DataFrame:
    """Plain mean of ``value`` over report rows per category value of each dimension.

    A NULL or empty category becomes ``Unknown`` (merging with a real
    ``Unknown``); a NULL value counts as 0.
    """
    stacked = report.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), _category_label(d).alias("category"),
                 F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias("v"))
        for d in dimensions])).alias("s")).select("s.*")
    return stacked.groupBy("dimension", "category").agg(
        F.avg("v").alias("mean_value"), F.count(F.lit(1)).alias("report_rows"))


def weekly_total(report: DataFrame, value: str, out: str) -> DataFrame:
    """Sum ``value`` (NULL as 0) per stored (year, week); weeks without rows are not filled."""
    kept = report.where(F.col("year").isNotNull() & F.col("week_num").isNotNull())
    zero = F.lit(0).cast(report.schema[value].dataType)
    agg = kept.groupBy("year", "week_num").agg(F.sum(F.coalesce(F.col(value), zero)).alias(out))
    return agg.select(week_key("year", "week_num").alias("week_key"), "year", "week_num", out)


def first_seen(report: DataFrame, name: str, period: list[str], n: int) -> list[str]:
    """The n names whose earliest period is earliest, ties by name (bounded by n)."""
    firsts = report.groupBy(name).agg(F.min(F.struct(*period)).alias("first"))
    rows = firsts.orderBy(F.col("first").asc(), F.col(name).asc()).limit(int(n)).collect()
    return [r[name] for r in rows]


def weekly_department_spend(report: DataFrame, n: int = 5) -> DataFrame:
    """Week x department spend for the first n departments seen, zero-filled."""
    kept = report.where(F.col("year").isNotNull() & F.col("week_num").isNotNull()
                        & F.col("department").isNotNull())
    chosen = first_seen(kept, "department", ["year", "week_num"], n)
    in_chosen = kept.where(F.col("department").isin(chosen)) if chosen else kept.limit(0)
    spend = in_chosen.groupBy("year", "week_num", "department").agg(
        F.sum(F.coalesce(F.col("total_spend"), F.lit(0).cast("decimal(25,4)"))).alias("total_spend"))
    weeks = in_chosen.select("year", "week_num").distinct()
    grid = weeks.select("year", "week_num", F.explode(F.array(*[F.lit(d) for d in chosen] or [F.lit(None)]))
                        .alias("department"))
    filled = grid.join(spend, ["year", "week_num", "department"], "left")
    return filled.select(week_key("year", "week_num").alias("week_key"), "department",
                         F.coalesce(F.col("total_spend"), F.lit(0)).cast("decimal(25,4)").alias("total_spend"))


def seasonal_profile(report: DataFrame, n: int = 3, weeks: int = 52) -> DataFrame:
    """Average-spend profile over weeks 1..52 for the first n commodities seen."""
    kept = report.where(F.col("week_num").isNotNull() & F.col("commodity").isNotNull())
    chosen = first_seen(kept, "commodity", ["week_num"], n)
    sums = (kept.where(F.col("commodity").isin(chosen) & F.col("week_num").between(1, weeks))
            .groupBy("commodity", "week_num")
            .agg(F.sum(F.coalesce(F.col("avg_spend"), F.lit(0.0))).alias("avg_spend_sum")))
    spark = report.sparkSession
    axis = spark.range(1, weeks + 1).select(F.col("id").cast("int").alias("week_num")) \
        .withColumn("commodity", F.explode(F.array(*[F.lit(c) for c in chosen] or [F.lit(None)])))
    if not chosen:
        axis = axis.limit(0)
    filled = axis.join(sums, ["commodity", "week_num"], "left")
    return filled.select("commodity", "week_num",
                         F.concat(F.lit("Week "), F.col("week_num").cast("string")).alias("week_label"),
                         F.coalesce(F.col("avg_spend_sum"), F.lit(0.0)).alias("avg_spend_sum"))


def top_categories(report: DataFrame, dimensions: list[str], value: str, k: int = 10) -> DataFrame:
    """Top k categories by summed ``value`` (NULL as 0) per dimension, ties by category."""
    stacked = report.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), _category_label(d).alias("category"),
                 F.coalesce(F.col(value), F.lit(0).cast(report.schema[value].dataType)).alias("v"))
        for d in dimensions])).alias("s")).select("s.*")
    sums = stacked.groupBy("dimension", "category").agg(F.sum("v").cast("decimal(25,4)").alias(value))
    w = Window.partitionBy("dimension").orderBy(F.col(value).desc(), F.col("category").asc())
    return sums.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= int(k))
