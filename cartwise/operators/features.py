"""Churn features at household grain.

The feed is reduced once to (household, basket) with window flags and partial
sums, then to household.  Every measure of the three activity windows and the
lifetime comes out of that single two-level aggregation (no self-joins, no
per-window passes), and both levels combine map-side, so a very active
household never concentrates raw lines in one task.

"Transactions" means distinct baskets.  Windows, with ``end`` the anchor:
recent ``[end - recent_days, end]`` (31 dates by default) and mid
``[end - mid_days, end - recent_days)`` (60 dates).
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.dates import parse_purchase_date

# The nine model features, in the fixed order of the feature vector.
FEATURES = (
    "spend_recent_30", "spend_mid_90", "spend_recent_ratio", "spend_drop_pct",
    "transactions_recent_30", "transactions_mid_90", "transactions_recent_ratio",
    "transactions_drop_pct", "avg_spend_per_transaction_recent",
)
MONEY = "decimal(25,4)"


@dataclass(frozen=True)
class ActivityWindows:
    end_date: _dt.date | None
    recent_start: _dt.date | None
    mid_start: _dt.date | None

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(self.end_date, self.recent_start, self.mid_start)],
                                     "end_date date, recent_start date, mid_start date")


def dated_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with a parsed ``purchase_date``; rows that have one already, like visits, stay as they are."""
    if "purchase_date" in lines.columns:
        return lines
    return lines.withColumn("purchase_date", parse_purchase_date("purchase_raw"))


def visits(lines: DataFrame) -> DataFrame:
    """Spend per household, basket and purchase date.

    That is all the activity measures read of the feed, so a job that needs several of them, or
    the measures of several dates, stores this table and reads the feed once.
    """
    return dated_lines(lines).groupBy("hshd_num", "basket_num", "purchase_date").agg(F.sum("spend").alias("spend"))


def activity_windows(lines: DataFrame, as_of=None, recent_days: int = 30, mid_days: int = 90) -> ActivityWindows:
    """The anchor (``as_of`` or the latest purchase date) and the window starts.

    The anchor is one scalar, so it is computed by a narrow aggregate and then
    used as a literal: later window filters constant-fold and push down.
    """
    if as_of is None:
        end = dated_lines(lines).agg(F.max("purchase_date")).first()[0]
    else:
        end = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of)[:10])
    if end is None:
        return ActivityWindows(None, None, None)
    return ActivityWindows(end, end - _dt.timedelta(days=recent_days), end - _dt.timedelta(days=mid_days))


def _in(d: Column, lo, hi, hi_inclusive: bool) -> Column:
    if lo is None:
        return F.lit(False)
    upper = d <= F.lit(hi) if hi_inclusive else d < F.lit(hi)
    return (d >= F.lit(lo)) & upper


def _window_activity(lines: DataFrame, in_window: Column, spend_name: str, count_name: str) -> DataFrame:
    spend = F.coalesce(F.col("spend"), F.lit(0).cast("decimal(15,4)"))
    kept = dated_lines(lines).where(F.col("hshd_num").isNotNull() & in_window)
    return kept.groupBy("hshd_num").agg(F.sum(spend).cast(MONEY).alias(spend_name),
                                        F.count_distinct("basket_num").alias(count_name))


def recent_activity(lines: DataFrame, windows: ActivityWindows) -> DataFrame:
    """Spend and distinct baskets per household over the recent window (households with activity only)."""
    d = F.col("purchase_date")
    return _window_activity(lines, _in(d, windows.recent_start, windows.end_date, True),
                            "spend_recent_30", "transactions_recent_30")


def mid_activity(lines: DataFrame, windows: ActivityWindows) -> DataFrame:
    """Spend and distinct baskets per household over the mid window (households with activity only)."""
    d = F.col("purchase_date")
    return _window_activity(lines, _in(d, windows.mid_start, windows.recent_start, False),
                            "spend_mid_90", "transactions_mid_90")


def household_behavior(lines: DataFrame, windows: ActivityWindows) -> DataFrame:
    """Recent, mid and lifetime spend and baskets per household, with active days."""
    d = F.col("purchase_date")
    recent = _in(d, windows.recent_start, windows.end_date, True)
    mid = _in(d, windows.mid_start, windows.recent_start, False)
    spend = F.coalesce(F.col("spend"), F.lit(0).cast("decimal(15,4)"))
    zero = F.lit(0).cast("decimal(15,4)")
    per_basket = (dated_lines(lines).where(F.col("hshd_num").isNotNull())
                  .groupBy("hshd_num", "basket_num").agg(
                      F.sum(F.when(recent, spend).otherwise(zero)).alias("sr"),
                      F.max(recent).alias("in_recent"),
                      F.sum(F.when(mid, spend).otherwise(zero)).alias("sm"),
                      F.max(mid).alias("in_mid"),
                      F.sum(spend).alias("sl"),
                      F.min(d).alias("first"), F.max(d).alias("last")))
    per_hh = per_basket.groupBy("hshd_num").agg(
        F.sum("sr").cast(MONEY).alias("spend_recent_30"),
        F.count(F.when(F.col("in_recent"), 1)).alias("transactions_recent_30"),
        F.sum("sm").cast(MONEY).alias("spend_mid_90"),
        F.count(F.when(F.col("in_mid"), 1)).alias("transactions_mid_90"),
        F.sum("sl").cast(MONEY).alias("spend_lifetime"),
        F.count("basket_num").alias("transactions_lifetime"),
        F.min("first").alias("first_purchase"), F.max("last").alias("last_purchase"))
    return per_hh.withColumn("days_active", F.datediff("last_purchase", "first_purchase").cast("int"))


def lifetime_activity(lines: DataFrame) -> DataFrame:
    """Lifetime spend, baskets, lines and first and last purchase date per household."""
    spend = F.coalesce(F.col("spend"), F.lit(0).cast("decimal(15,4)"))
    per_basket = (dated_lines(lines).where(F.col("hshd_num").isNotNull())
                  .groupBy("hshd_num", "basket_num").agg(
                      F.sum(spend).alias("s"), F.count(F.lit(1)).alias("n"),
                      F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last")))
    return per_basket.groupBy("hshd_num").agg(
        F.sum("s").cast(MONEY).alias("spend_lifetime"),
        F.count("basket_num").alias("transactions_lifetime"),
        F.sum("n").alias("lines"),
        F.min("first").alias("first_purchase"), F.max("last").alias("last_purchase"))


def engagement_ratios(df: DataFrame) -> DataFrame:
    """Add the five ratio features from the four window measures (as doubles).

    A zero denominator (a net refund of exactly 1 in the mid window) gives NULL.
    """
    sr, sm = F.col("spend_recent_30").cast("double"), F.col("spend_mid_90").cast("double")
    tr, tm = F.col("transactions_recent_30").cast("double"), F.col("transactions_mid_90").cast("double")
    return df.withColumns({
        "spend_recent_30": sr, "spend_mid_90": sm,
        "transactions_recent_30": tr, "transactions_mid_90": tm,
    }).withColumns({
        "spend_recent_ratio": F.try_divide(F.col("spend_recent_30"), F.col("spend_mid_90") + 1),
        "spend_drop_pct": F.try_divide(F.col("spend_mid_90") - F.col("spend_recent_30"), F.col("spend_mid_90") + 1),
        "transactions_recent_ratio": F.try_divide(F.col("transactions_recent_30"), F.col("transactions_mid_90") + 1),
        "transactions_drop_pct": F.try_divide(F.col("transactions_mid_90") - F.col("transactions_recent_30"),
                                              F.col("transactions_mid_90") + 1),
        "avg_spend_per_transaction_recent": F.try_divide(F.col("spend_recent_30"),
                                                         F.col("transactions_recent_30") + 1),
    })


def churn_labels(df: DataFrame, drop_threshold: float = 0.8) -> DataFrame:
    """churn = 1 when the spend drop exceeds the threshold or no recent basket exists.

    With a mid spend of exactly -1 the drop is unbounded: it counts only when the
    recent spend is below -1 (a positive numerator over a zero denominator).
    """
    sm, sr = F.col("spend_mid_90"), F.col("spend_recent_30")
    drop = F.when(sm + 1 == 0, sr < -1).otherwise(F.col("spend_drop_pct") > drop_threshold)
    churned = F.coalesce(drop, F.lit(False)) | (F.col("transactions_recent_30") == 0)
    return df.withColumn("churn", F.when(churned, 1).otherwise(0).cast("int"))


def churn_features(lines: DataFrame, windows: ActivityWindows, drop_threshold: float = 0.8) -> DataFrame:
    """Labelled feature table: household, the nine features in order, and churn."""
    return labelled_features(household_behavior(lines, windows), drop_threshold)


def labelled_features(behavior: DataFrame, drop_threshold: float = 0.8) -> DataFrame:
    """The feature table of households whose behavior is known already."""
    labelled = churn_labels(engagement_ratios(behavior), drop_threshold)
    return labelled.select("hshd_num", *FEATURES, "churn")


# What-if requests ------------------------------------------------------------

_PAYLOAD_SCHEMA = "struct<" + ",".join(f"{f}:string" for f in FEATURES) + ",_corrupt:string>"


def whatif_features(requests: DataFrame) -> DataFrame:
    """Turn JSON scoring requests into the nine-feature input.

    A payload must be a JSON object; otherwise ``valid`` is false and the
    features are NULL.  For a valid payload each feature is read as a number (a
    numeric string counts); absent, NULL or non-numeric fields are 0.  Unknown
    fields are ignored and nothing is recomputed.
    """
    parsed = requests.withColumn(
        "_j", F.from_json("payload", _PAYLOAD_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false",
                                                "allowNonNumericNumbers": "false"}))
    # The parser stops at the end of the object.  As the first of two array elements, the payload is read whole.
    elements = F.from_json(F.concat(F.lit("["), "payload", F.lit(",0]")), "array<string>",
                           {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = F.coalesce(F.size(elements) == 2, F.lit(False)) & F.col("payload").rlike(r"^\s*\{")
    valid = F.coalesce(whole & F.col("_j").isNotNull() & F.col("_j._corrupt").isNull(), F.lit(False))
    number = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
    feats = {f: F.when(valid, F.coalesce(F.when(F.col(f"_j.{f}").rlike(number), F.col(f"_j.{f}").try_cast("double")), F.lit(0.0)))
             for f in FEATURES}
    return parsed.select("request_id", valid.alias("valid"), *[c.alias(f) for f, c in feats.items()])


def churn_rate_by_demographic(features: DataFrame, current_households: DataFrame) -> DataFrame:
    """Share of churned households by income range and loyalty (NULLs form groups)."""
    joined = features.select("hshd_num", "churn").join(
        current_households.select("hshd_num", "income_range", "loyalty"), "hshd_num", "left")
    agg = joined.groupBy("income_range", "loyalty").agg(
        F.count(F.lit(1)).alias("households"), F.sum("churn").cast("bigint").alias("churned"))
    return agg.withColumn("churn_rate", F.col("churned") / F.col("households"))


# RFM segmentation ---------------------------------------------------------------

RFM_SEGMENTS = (
    ("champions", "r_score >= 3 AND f_score >= 3"),
    ("at_risk", "r_score <= 2 AND f_score >= 3"),
    ("promising", "r_score >= 3 AND f_score <= 2"),
    ("lapsed", "r_score <= 2 AND f_score <= 2"),
)


def _quartile_score(value: Column, cuts: list[float], higher_is_better: bool) -> Column:
    """1-4 by the three quartile cut points; 4 is the best quarter.  NULL scores 1."""
    q1, q2, q3 = cuts
    if higher_is_better:
        score = F.when(value > q3, 4).when(value > q2, 3).when(value > q1, 2).otherwise(1)
    else:
        score = F.when(value <= q1, 4).when(value <= q2, 3).when(value <= q3, 2).otherwise(1)
    return F.when(value.isNull(), 1).otherwise(score).cast("int")


def rfm_segments(behavior: DataFrame, windows: ActivityWindows, accuracy: int = 10000) -> DataFrame:
    """Recency, frequency and monetary quartile scores and a segment per household.

    Recency is days from the anchor to the household's last dated purchase,
    frequency its distinct baskets and monetary its lifetime spend.  Quartile
    cut points come from mergeable quantile sketches over the household table
    (three numbers per measure), so scoring is a plain projection with no
    global sort or window.
    """
    end = F.lit(windows.end_date) if windows.end_date is not None else F.lit(None).cast("date")
    base = behavior.select("hshd_num", F.datediff(end, "last_purchase").alias("recency_days"),
                       F.col("transactions_lifetime").alias("frequency"),
                       F.col("spend_lifetime").alias("monetary"))
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    row = base.agg(F.percentile_approx("recency_days", probs, accuracy).alias("r"),
                   F.percentile_approx("frequency", probs, accuracy).alias("f"),
                   F.percentile_approx(F.col("monetary").cast("double"), probs, accuracy).alias("m")).first()

    def cuts(values):
        return [float(v) for v in values] if values and None not in values else [0.0, 0.0, 0.0]

    scored = base.select(
        "*", _quartile_score(F.col("recency_days"), cuts(row["r"]), False).alias("r_score"),
        _quartile_score(F.col("frequency"), cuts(row["f"]), True).alias("f_score"),
        _quartile_score(F.col("monetary").cast("double"), cuts(row["m"]), True).alias("m_score"))
    segment = F.lit(None).cast("string")
    for name, rule in reversed(RFM_SEGMENTS):
        segment = F.when(F.expr(rule), name).otherwise(segment)
    return scored.withColumn("rfm_code", F.concat_ws("", "r_score", "f_score", "m_score")) \
        .withColumn("segment", segment)
