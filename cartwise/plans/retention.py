"""Retention jobs: the churn trend by month, offers to lost households and risk by segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import features as FE
from cartwise.operators import models as MO
from cartwise.operators import retention as RE
from cartwise.plans.churn import CHURN_FEATURES_SQL, stored_behavior
from cartwise.plans.common import DEFAULT, tables
from cartwise.plans.explore import ATTACH_COMMODITY_SQL
from cartwise.plans.models import load_or_train
from cartwise.plans.sqltext import purchase_date
from cartwise.session import dataset_folder


def winback_offers(spark: SparkSession, root: str, output_path: str | None = DEFAULT) -> DataFrame:
    """Up to five commodities that each churned household used to spend most on, written as a table."""
    lines, prod = tables(spark, root, "purchase_lines", "products")
    offers = RE.winback_offers(lines, prod, FE.activity_windows(lines))
    if output_path is None:
        return offers
    path = dataset_folder(spark, root, "tables/winback_offers") if output_path == DEFAULT else output_path
    offers.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


WINBACK_OFFERS_SQL = f"""
WITH f AS ({CHURN_FEATURES_SQL}),
t AS (SELECT *, {purchase_date()} AS d FROM purchase_lines),
p AS (SELECT DISTINCT product_num, commodity FROM ({ATTACH_COMMODITY_SQL}) x WHERE commodity IS NOT NULL),
g AS (SELECT hshd_num, commodity, CAST(SUM(COALESCE(spend, 0)) AS DECIMAL(25,4)) AS spend, MAX(d) AS last_purchase
      FROM t JOIN p USING (product_num) WHERE d IS NOT NULL AND hshd_num IN (SELECT hshd_num FROM f WHERE churn = 1)
      GROUP BY 1, 2)
SELECT hshd_num, CAST(ROW_NUMBER() OVER (PARTITION BY hshd_num ORDER BY spend DESC, commodity) AS INTEGER) AS rank,
       commodity, spend, last_purchase
FROM g WHERE spend > 0 AND last_purchase < (SELECT MAX(d) FROM t) - 30 QUALIFY rank <= 5"""


def monthly_churn_trend(spark: SparkSession, root: str) -> DataFrame:
    """Churned, newly lost and returned households per month, by the churn rule as it stood then."""
    (lines,) = tables(spark, root, "purchase_lines")
    return RE.monthly_churn_trend(lines)


MONTHLY_CHURN_TREND_SQL = f"""
WITH t AS (SELECT hshd_num, COALESCE(spend, 0) AS spend, {purchase_date()} AS d FROM purchase_lines),
e AS (SELECT date_trunc('month', MIN(d)) AS low, MAX(d) AS top FROM t),
m AS (SELECT LEAST(last_day(CAST(x AS DATE)), top) AS as_of FROM e, generate_series(low, top, INTERVAL 1 MONTH) g(x)),
s AS (SELECT as_of, hshd_num, CAST(SUM(CASE WHEN d >= as_of - 30 THEN spend ELSE 0 END) AS DOUBLE) AS sr,
             CAST(SUM(CASE WHEN d >= as_of - 90 AND d < as_of - 30 THEN spend ELSE 0 END) AS DOUBLE) AS sm,
             MAX(d) >= as_of - 30 AS recent
      FROM m JOIN t ON d <= as_of WHERE hshd_num IS NOT NULL GROUP BY as_of, hshd_num),
c AS (SELECT as_of, hshd_num, NOT recent OR CASE WHEN sm + 1 = 0 THEN sr < -1 ELSE (sm - sr) / (sm + 1) > 0.8 END AS gone
      FROM s),
b AS (SELECT *, LAG(gone) OVER (PARTITION BY hshd_num ORDER BY as_of) AS was FROM c)
SELECT as_of, COUNT(hshd_num) AS households, COUNT(*) FILTER (WHERE gone) AS churned,
       COUNT(*) FILTER (WHERE gone) / COUNT(hshd_num) AS churn_rate,
       COUNT(*) FILTER (WHERE gone AND NOT was) AS lost, COUNT(*) FILTER (WHERE NOT gone AND was) AS returned
FROM b GROUP BY as_of"""


def segment_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Households and their mean churn probability under the stored model, per retention segment."""
    model, _ = load_or_train(spark, root)
    behavior, windows = stored_behavior(spark, root)
    scores = MO.churn_scores(model, FE.labelled_features(behavior), ["hshd_num"])
    return FE.rfm_segments(behavior, windows).select("hshd_num", "segment").join(scores, "hshd_num") \
        .groupBy("segment").agg(F.count(F.lit(1)).alias("households"),
                                F.avg("churn_probability").alias("mean_probability"))
