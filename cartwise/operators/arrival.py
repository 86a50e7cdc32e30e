"""Arrival lateness of the line feed, to size streaming windows and watermarks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.functions.dates import parse_purchase_date

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def late_arrival_profile(lines: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per load date: lines, dated lines, the greatest lag in days and lines later than the limit."""
    staged = lines.select(utc_date("loaded_at").alias("load_date"),
                          parse_purchase_date("purchase_raw").alias("purchase_date"))
    lag = F.datediff("load_date", "purchase_date")
    return staged.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("purchase_date").alias("dated_lines"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.count(F.when(lag > late_after_days, 1)).alias("late_lines"))
