"""Churn features, labels, splits and scaling jobs (household grain)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import cleaning as C
from cartwise.operators.explain import pick_instance
from cartwise.operators import features as FE
from cartwise.operators import sampling as SA
from cartwise.operators import scaling as SC
from cartwise.plans.common import DEFAULT, tables
from cartwise.plans.sqltext import purchase_date
from cartwise.plans.cleaning import CURRENT_HOUSEHOLDS_SQL
from cartwise.session import cut_lineage, dataset_folder

FEATURES = list(FE.FEATURES)


def activity_windows(spark: SparkSession, root: str, as_of=None, recent_days: int = 30,
                     mid_days: int = 90) -> DataFrame:
    """The churn anchor date and the starts of the recent and mid windows (one row)."""
    (lines,) = tables(spark, root, "purchase_lines")
    return FE.activity_windows(lines, as_of, recent_days, mid_days).as_frame(spark)


ACTIVITY_WINDOWS_SQL = f"""
SELECT MAX(d) AS end_date, CAST(MAX(d) - 30 AS DATE) AS recent_start, CAST(MAX(d) - 90 AS DATE) AS mid_start
FROM (SELECT {purchase_date()} AS d FROM purchase_lines) x"""


def lifetime_activity(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime spend, baskets, lines and first and last purchase per household."""
    (lines,) = tables(spark, root, "purchase_lines")
    return FE.lifetime_activity(lines)


LIFETIME_ACTIVITY_SQL = f"""
SELECT hshd_num, CAST(SUM(COALESCE(spend, 0)) AS DECIMAL(25,4)) AS spend_lifetime,
       COUNT(DISTINCT basket_num) AS transactions_lifetime, COUNT(*) AS lines,
       MIN(d) AS first_purchase, MAX(d) AS last_purchase
FROM (SELECT *, {purchase_date()} AS d FROM purchase_lines) t WHERE hshd_num IS NOT NULL GROUP BY hshd_num"""


def household_behavior(spark: SparkSession, root: str, as_of=None, recent_days: int = 30,
                       mid_days: int = 90) -> DataFrame:
    """Recent, mid and lifetime activity per household."""
    (lines,) = tables(spark, root, "purchase_lines")
    windows = FE.activity_windows(lines, as_of, recent_days, mid_days)
    return FE.household_behavior(lines, windows)


HOUSEHOLD_BEHAVIOR_SQL = f"""
WITH t AS (SELECT hshd_num, basket_num, spend, {purchase_date()} AS d FROM purchase_lines),
w AS (SELECT MAX(d) AS e FROM t),
a AS (SELECT t.*, COALESCE(d BETWEEN e - 30 AND e, FALSE) AS rec,
             COALESCE(d >= e - 90 AND d < e - 30, FALSE) AS mid
      FROM t, w WHERE hshd_num IS NOT NULL)
SELECT hshd_num,
       CAST(SUM(CASE WHEN rec THEN COALESCE(spend, 0) ELSE 0 END) AS DECIMAL(25,4)) AS spend_recent_30,
       COUNT(DISTINCT CASE WHEN rec THEN basket_num END) AS transactions_recent_30,
       CAST(SUM(CASE WHEN mid THEN COALESCE(spend, 0) ELSE 0 END) AS DECIMAL(25,4)) AS spend_mid_90,
       COUNT(DISTINCT CASE WHEN mid THEN basket_num END) AS transactions_mid_90,
       CAST(SUM(COALESCE(spend, 0)) AS DECIMAL(25,4)) AS spend_lifetime,
       COUNT(DISTINCT basket_num) AS transactions_lifetime,
       MIN(d) AS first_purchase, MAX(d) AS last_purchase,
       CAST(date_diff('day', MIN(d), MAX(d)) AS INTEGER) AS days_active
FROM a GROUP BY hshd_num"""


def churn_features(spark: SparkSession, root: str, as_of=None, recent_days: int = 30, mid_days: int = 90,
                   drop_threshold: float = 0.8) -> DataFrame:
    """Labelled churn feature table: nine features and the label per household."""
    (lines,) = tables(spark, root, "purchase_lines")
    windows = FE.activity_windows(lines, as_of, recent_days, mid_days)
    return FE.churn_features(lines, windows, drop_threshold)


CHURN_FEATURES_SQL = f"""
WITH b AS ({HOUSEHOLD_BEHAVIOR_SQL}),
d AS (SELECT hshd_num, CAST(spend_recent_30 AS DOUBLE) AS sr, CAST(spend_mid_90 AS DOUBLE) AS sm,
             CAST(transactions_recent_30 AS DOUBLE) AS tr, CAST(transactions_mid_90 AS DOUBLE) AS tm FROM b),
f AS (SELECT hshd_num, sr AS spend_recent_30, sm AS spend_mid_90,
             CASE WHEN sm + 1 = 0 THEN NULL ELSE sr / (sm + 1) END AS spend_recent_ratio,
             CASE WHEN sm + 1 = 0 THEN NULL ELSE (sm - sr) / (sm + 1) END AS spend_drop_pct,
             tr AS transactions_recent_30, tm AS transactions_mid_90,
             tr / (tm + 1) AS transactions_recent_ratio, (tm - tr) / (tm + 1) AS transactions_drop_pct,
             sr / (tr + 1) AS avg_spend_per_transaction_recent
      FROM d)
SELECT *, CAST(CASE WHEN (CASE WHEN spend_mid_90 + 1 = 0 THEN spend_recent_30 < -1 ELSE spend_drop_pct > 0.8 END)
                    OR transactions_recent_30 = 0 THEN 1 ELSE 0 END AS INTEGER) AS churn
FROM f"""


def whatif_features(spark: SparkSession, root: str) -> DataFrame:
    """What-if scoring requests turned into the nine-feature input."""
    (requests,) = tables(spark, root, "churn_requests")
    return FE.whatif_features(requests)


WHATIF_FEATURES_SQL = "SELECT request_id, valid, " + ", ".join(
    f"CASE WHEN valid THEN COALESCE(TRY_CAST(json_extract_string(payload, '$.{f}') AS DOUBLE), 0) END AS {f}"
    for f in FE.FEATURES) + """
FROM (SELECT request_id, CASE WHEN COALESCE(json_valid(payload), FALSE) THEN payload END AS payload,
             CASE WHEN COALESCE(json_valid(payload), FALSE)
                  THEN json_type(CASE WHEN json_valid(payload) THEN payload ELSE '{}' END) = 'OBJECT'
                  ELSE FALSE END AS valid
      FROM churn_requests) r"""


def churn_rate_by_demographic(spark: SparkSession, root: str) -> DataFrame:
    """Share of churned households by income range and loyalty flag."""
    lines, hh = tables(spark, root, "purchase_lines", "households")
    feats = FE.churn_features(lines, FE.activity_windows(lines))
    return FE.churn_rate_by_demographic(feats, C.current_households(hh))


CHURN_RATE_BY_DEMOGRAPHIC_SQL = f"""
WITH f AS ({CHURN_FEATURES_SQL}), h AS ({CURRENT_HOUSEHOLDS_SQL})
SELECT h.income_range, h.loyalty, COUNT(*) AS households, CAST(SUM(f.churn) AS BIGINT) AS churned,
       CAST(SUM(f.churn) AS DOUBLE) / COUNT(*) AS churn_rate
FROM f LEFT JOIN h ON f.hshd_num = h.hshd_num GROUP BY h.income_range, h.loyalty"""


def labelled_split(spark: SparkSession, root: str, test_fraction: float = 0.4, seed: int = 42) -> DataFrame:
    """Churn features with the stratified ``split`` column (default parameters)."""
    feats = churn_features(spark, root)
    return SA.stratified_split(feats, "hshd_num", "churn", test_fraction, seed)


def stratified_split(spark: SparkSession, root: str, test_fraction: float = 0.4, seed: int = 42) -> DataFrame:
    """Seeded, exactly sized train/test split of labelled households keeping class shares."""
    return labelled_split(spark, root, test_fraction, seed).select("hshd_num", "churn", "split")


STRATIFIED_SPLIT_SQL = f"""
WITH f AS ({CHURN_FEATURES_SQL}),
c AS (SELECT churn, COUNT(*) AS n FROM f GROUP BY churn),
q0 AS (SELECT churn, n, FLOOR(n * 0.4) AS fl, n * 0.4 - FLOOR(n * 0.4) AS rem FROM c),
tot AS (SELECT CEIL(SUM(n) * 0.4) - SUM(fl) AS extra FROM q0),
q AS (SELECT churn, fl + CASE WHEN ROW_NUMBER() OVER (ORDER BY rem DESC, churn) <= (SELECT extra FROM tot)
                              THEN 1 ELSE 0 END AS quota FROM q0),
r AS (SELECT hshd_num, churn, ROW_NUMBER() OVER (PARTITION BY churn ORDER BY md5('42:' || hshd_num), hshd_num)
             AS rk FROM f)
SELECT r.hshd_num, r.churn, CASE WHEN r.rk <= q.quota THEN 'test' ELSE 'train' END AS split
FROM r JOIN q ON r.churn = q.churn"""


def scaled_split(spark: SparkSession, root: str):
    """(labelled rows with z features and split, fitted statistics)."""
    rows = labelled_split(spark, root)
    stats = SC.fit_scaler(rows.where(F.col("split") == "train"), FEATURES)
    return SC.apply_scaler(rows, stats), stats


def standardize_features(spark: SparkSession, root: str, scaler_path: str = DEFAULT) -> DataFrame:
    """Nine churn features scaled with training-only mean and population deviation.

    The mean and scale of each feature are stored in ``scaler_path``, beside the churn models by default.
    """
    scaled, stats = scaled_split(spark, root)
    path = dataset_folder(spark, root, "models/churn_scaler") if scaler_path == DEFAULT else scaler_path
    SC.stats_frame(spark, stats).coalesce(1).write.mode("overwrite").parquet(path)
    return scaled.select("hshd_num", "split", *[f"z_{f}" for f in FEATURES])


_STATS = ", ".join(f"AVG(COALESCE({f}, 0)) AS m_{f}, "
                   f"CASE WHEN STDDEV_POP(COALESCE({f}, 0)) = 0 THEN 1 ELSE STDDEV_POP(COALESCE({f}, 0)) END AS s_{f}"
                   for f in FE.FEATURES)

STANDARDIZE_FEATURES_SQL = f"""
WITH f AS ({CHURN_FEATURES_SQL}), s AS ({STRATIFIED_SPLIT_SQL}),
j AS (SELECT f.*, s.split FROM f JOIN s ON f.hshd_num = s.hshd_num),
st AS (SELECT {_STATS} FROM j WHERE split = 'train')
SELECT hshd_num, split, """ + ", ".join(f"(COALESCE({f}, 0) - m_{f}) / s_{f} AS z_{f}" for f in FE.FEATURES) + """
FROM j, st"""


def unstandardize(spark: SparkSession, root: str) -> DataFrame:
    """Standardized features mapped back to raw units with the fitted statistics."""
    scaled, stats = scaled_split(spark, root)
    return SC.unstandardize(scaled, stats, keep=["hshd_num"])


UNSTANDARDIZE_SQL = f"SELECT hshd_num, " + ", ".join(f"COALESCE({f}, 0) AS {f}" for f in FE.FEATURES) + \
    f" FROM ({CHURN_FEATURES_SQL}) f"


def pick_explained_instance(spark: SparkSession, root: str, index: int = 0) -> DataFrame:
    """The test household at a position (ordered by hshd_num; clamped to the last)."""
    rows = labelled_split(spark, root).where(F.col("split") == "test")
    return pick_instance(rows, "hshd_num", FEATURES, index)


PICK_EXPLAINED_INSTANCE_SQL = f"""
WITH f AS ({CHURN_FEATURES_SQL}), s AS ({STRATIFIED_SPLIT_SQL})
SELECT 0 AS position, f.hshd_num, f.churn, """ + ", ".join(f"COALESCE(f.{x}, 0) AS {x}" for x in FE.FEATURES) + """
FROM f JOIN s ON f.hshd_num = s.hshd_num WHERE s.split = 'test' ORDER BY f.hshd_num LIMIT 1"""


def stored_behavior(spark: SparkSession, root: str, as_of=None):
    """(every household's behavior, activity windows) from one pass over the feed, for jobs that read it repeatedly."""
    (lines,) = tables(spark, root, "purchase_lines")
    visits = cut_lineage(FE.visits(lines))
    windows = FE.activity_windows(visits, as_of)
    return cut_lineage(FE.household_behavior(visits, windows)), windows


def household_rfm_segments(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Recency, frequency and spend quartile scores and a retention segment per household."""
    return FE.rfm_segments(*stored_behavior(spark, root, as_of))


def segment_churn_rates(spark: SparkSession, root: str) -> DataFrame:
    """Households, churned households and churn rate per RFM segment (default windows)."""
    behavior, windows = stored_behavior(spark, root)
    segments = FE.rfm_segments(behavior, windows).select("hshd_num", "segment")
    labels = FE.labelled_features(behavior).select("hshd_num", "churn")
    joined = segments.join(labels, "hshd_num", "inner")
    agg = joined.groupBy("segment").agg(F.count(F.lit(1)).alias("households"),
                                        F.sum("churn").cast("bigint").alias("churned"))
    return agg.withColumn("churn_rate", F.col("churned") / F.col("households"))
