"""Forecasting which households stop shopping: what they did before a date, and whether they came back after it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.operators.features import FEATURES, activity_windows, churn_features

ACTIVE_DAYS = 90
HORIZON_DAYS = 30


def active_households(visits: DataFrame, date: dt.date) -> DataFrame:
    """The churn features, as of ``date``, of every household with a visit in the 90 days up to it.

    Nothing after ``date`` is read.
    """
    known = visits.where(F.col("hshd_num").isNotNull() & F.col("purchase_date").between(
        date - dt.timedelta(days=ACTIVE_DAYS), date))
    return churn_features(known, activity_windows(known, date)).select("hshd_num", *FEATURES)


def with_outcome(households: DataFrame, visits: DataFrame, date: dt.date) -> DataFrame:
    """Add ``stopped``: 1 for households without a visit in the 30 days after ``date``."""
    came = visits.where(F.col("purchase_date").between(
        date + dt.timedelta(days=1), date + dt.timedelta(days=HORIZON_DAYS))).select("hshd_num").distinct()
    return households.join(came.withColumn("came", F.lit(True)), "hshd_num", "left") \
        .withColumn("stopped", F.when(F.col("came"), 0).otherwise(1)).drop("came")
