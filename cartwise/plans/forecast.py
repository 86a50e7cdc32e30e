"""Forecast jobs: learning from one date what happens after a later one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import features as FE
from cartwise.operators import forecast as FO
from cartwise.operators import models as MO
from cartwise.operators import scaling as SC
from cartwise.plans.common import DEFAULT, tables
from cartwise.plans.models import ROWS_PER_PARTITION, model_folder, save_model
from cartwise.session import cut_lineage, dataset_folder

# The forecast model is stored apart from the churn model.
STOP_FORECAST = "stop_forecast"


def _in_fixed_order(rows: DataFrame) -> DataFrame:
    """Stored so that equal rows always train the same forest: its samples depend on their order."""
    rows = cut_lineage(rows)
    parts = max(1, -(-rows.count() // ROWS_PER_PARTITION))
    return cut_lineage(rows.repartition(parts, "hshd_num").sortWithinPartitions("hshd_num"))


def forecast_churn(spark: SparkSession, root: str, trees: int = 100, seed: int = 42, output_path: str = DEFAULT) -> DataFrame:
    """Which active households stop shopping within 30 days, with the outcome of the latest 30.

    A forest learns from the households active 60 days before the latest purchase and what they
    did in the next 30 days.  It then forecasts for those active 30 days before the latest purchase,
    whose outcome it has not seen: one row each with ``stopped`` and ``stop_probability``.  The
    forecast for the 30 days to come is written to ``output_path``.
    """
    (lines,) = tables(spark, root, "purchase_lines")
    visits = cut_lineage(FE.visits(lines))
    end = FE.activity_windows(visits).end_date
    if end is None:
        raise ValueError("no purchase line has a date")
    past, test = (end - dt.timedelta(days=k * FO.HORIZON_DAYS) for k in (2, 1))
    train = _in_fixed_order(FO.with_outcome(FO.active_households(visits, past), visits, past)
                            .withColumnRenamed("stopped", "churn"))
    stats = SC.fit_scaler(train, list(FE.FEATURES))
    model = MO.train_random_forest(train, stats, trees, seed)
    save_model(spark, model, model_folder(spark, root, STOP_FORECAST), stats)

    def forecast(households: DataFrame, *keep: str) -> DataFrame:
        return MO.churn_scores(model, households, ["hshd_num", *keep]) \
            .select("hshd_num", *keep, F.col("churn_probability").alias("stop_probability"))

    path = dataset_folder(spark, root, "tables/stop_forecast") if output_path == DEFAULT else output_path
    forecast(FO.active_households(visits, end)).write.mode("overwrite").parquet(path)
    return forecast(FO.with_outcome(FO.active_households(visits, test), visits, test), "stopped")
