"""The forecast of households that stop shopping."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartwise.operators import features as FE
from cartwise.operators import forecast as FO
from cartwise.plans import forecast as P
from cartwise.plans.models import model_folder, stored_model


def test_activity_and_outcome_of_a_date(spark):
    date = dt.date(2020, 6, 1)
    # Household, basket, days from the date, spend.
    rows = [(1, 10, -90, 5), (1, 11, -31, 7), (1, 12, 0, 2), (1, 13, 1, 50), (2, 20, -91, 9), (2, 21, 5, 9),
            (3, 30, -30, 4), (3, 31, 31, 4), (None, 40, 0, 1), (4, 41, -3, None), (4, 42, 30, 1)]
    visits = spark.createDataFrame([(h, b, date + dt.timedelta(days=d), s) for h, b, d, s in rows],
                                   "hshd_num long, basket_num long, purchase_date date, spend int") \
        .withColumn("spend", F.col("spend").cast("decimal(25,4)"))
    found = {r.hshd_num: r for r in FO.with_outcome(FO.active_households(visits, date), visits, date).collect()}
    assert {h: r.stopped for h, r in found.items()} == {1: 0, 3: 1, 4: 0}
    assert (found[1].spend_recent_30, found[1].spend_mid_90, found[1].transactions_mid_90) == (2.0, 12.0, 2.0)
    assert (found[3].spend_recent_30, found[3].transactions_recent_30) == (4.0, 1.0)


def test_later_lines_do_not_change_the_forecast(spark, small_root, scratch_dir):
    lines = spark.read.parquet(f"{small_root}/purchase_lines.parquet")
    dated = FE.dated_lines(lines)
    end = dated.agg(F.max("purchase_date")).first()[0]
    known = F.col("purchase_date").isNull() | (F.col("purchase_date") <= end - dt.timedelta(days=30)) | (F.col("purchase_date") == end)
    dated.where(known | (F.col("hshd_num") % 2 == 0)).drop("purchase_date").write.parquet(f"{scratch_dir}/purchase_lines.parquet")
    first, second = ({r.hshd_num: r for r in P.forecast_churn(spark, root, trees=10).collect()} for root in (small_root, scratch_dir))
    assert {h: r.stop_probability for h, r in first.items()} == {h: r.stop_probability for h, r in second.items()}
    assert any(first[h].stopped != second[h].stopped for h in first)
    means = [sum(r.stop_probability for r in own) / len(own) for stopped in (0, 1)
             for own in [[r for r in first.values() if r.stopped == stopped]]]
    assert means[0] < means[1]


def test_forecast_model_and_coming_days_are_stored(spark, small_root, scratch_dir):
    P.forecast_churn(spark, small_root, trees=5, output_path=f"{scratch_dir}/coming")
    assert stored_model(spark, model_folder(spark, small_root, P.STOP_FORECAST))
    visits = FE.visits(spark.read.parquet(f"{small_root}/purchase_lines.parquet"))
    active = FO.active_households(visits, FE.activity_windows(visits).end_date)
    coming = spark.read.parquet(f"{scratch_dir}/coming")
    assert coming.columns == ["hshd_num", "stop_probability"] and coming.count() == active.count()


def test_training_rows_are_shared_out_and_keep_their_order(spark):
    from cartwise.plans.forecast import _in_fixed_order

    rows = spark.range(50_000).withColumnRenamed("id", "hshd_num")
    once, again = (_in_fixed_order(rows.repartition(n)).rdd.glom().collect() for n in (3, 5))
    assert len(once) >= 3 and max(map(len, once)) < 25_000 and once == again
