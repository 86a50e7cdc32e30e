"""Streams stopped and resumed between files: totals stay exact and no basket counts twice."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from cartwise.session import RECOMMENDED_CONF
from cartwise.streaming import lines as L
from cartwise.streaming import sinks
from cartwise.streaming.sinks import read_newest

SCHEMA = ("basket_num bigint, hshd_num bigint, purchase_raw string, product_num bigint, spend decimal(15,4), "
          "units int, store_r string, week_num int, year int, loaded_at timestamp")
STORE = "spark.sql.streaming.stateStore.providerClass"


@pytest.fixture()
def disk_state(spark):
    before = spark.conf.get(STORE)
    spark.conf.set(STORE, RECOMMENDED_CONF[STORE])
    yield
    spark.conf.set(STORE, before)


def _land(spark, folder, name, rows):
    """Made-up lines from (basket, household, date, spend, week)."""
    full = [(b, h, d, 1, None if s is None else Decimal(s), 2, "EAST", w, 2020, dt.datetime(2021, 1, 1))
            for b, h, d, s, w in rows]
    spark.createDataFrame(full, SCHEMA).coalesce(1).write.parquet(f"{folder}/landing/{name}")


def test_totals_survive_a_restart(spark, scratch_dir, disk_state):
    schema = spark.createDataFrame([], SCHEMA).schema

    def run():
        L.weekly_spend_stream(spark, f"{scratch_dir}/landing/*", schema, f"{scratch_dir}/a", f"{scratch_dir}/ca", 1)
        L.household_activity_stream(spark, f"{scratch_dir}/landing/*", schema, f"{scratch_dir}/b", f"{scratch_dir}/cb", 1)

    _land(spark, scratch_dir, "1", [(1, 7, "2020-01-05", "1.5", 1), (1, 7, "2020-01-05", None, 1), (2, 8, "soon", "2", 2)])
    run()
    # Basket 1 goes on in a later file; week 2 gets a second basket; one line has no week, one no household.
    _land(spark, scratch_dir, "2", [(1, 7, "2020-01-05", "1", 1), (3, 7, "2020-02-01", "4", 2), (4, None, "2020-02-01", "9", None)])
    run()
    run()
    weeks = read_newest(spark, f"{scratch_dir}/a/totals", "year", "week_num").orderBy("week_num").collect()
    assert [tuple(r) for r in weeks] == [(2020, 1, Decimal("2.5"), 6, 3, 1), (2020, 2, Decimal("6"), 4, 2, 2)]
    homes = read_newest(spark, f"{scratch_dir}/b/households", "hshd_num").orderBy("hshd_num").collect()
    assert [tuple(r) for r in homes] == [
        (7, Decimal("6.5"), 2, 4, dt.date(2020, 1, 5), dt.date(2020, 2, 1)), (8, Decimal("2"), 1, 1, None, None)]


def test_result_table_is_read_from_its_last_whole_version(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_EVERY", 3)
    table, expected = f"{scratch_dir}/totals", {}

    def write(batch_id):
        changed = {batch_id % 4: batch_id, 100 + batch_id: -batch_id}
        expected.update(changed)
        sinks.write_changes(spark.createDataFrame(list(changed.items()), "k int, total int"), table, batch_id, "k")

    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 6, 7):  # two batches are repeated, as after a failure
        write(batch_id)
        assert {r.k: r.total for r in read_newest(spark, table, "k").collect()} == expected
    read = read_newest(spark, table, "k").inputFiles()
    assert read and all("since=6" in name for name in read)
    # A whole version that is still being written does not count.
    os.makedirs(f"{table}/since=9/micro_batch=9")
    assert {r.k: r.total for r in read_newest(spark, table, "k").collect()} == expected


def test_state_has_as_many_partitions_as_asked_for(spark, scratch_dir):
    schema, before = spark.createDataFrame([], SCHEMA).schema, spark.conf.get("spark.sql.shuffle.partitions")
    _land(spark, scratch_dir, "1", [(1, 7, "2020-01-05", "1.5", 1), (2, 7, "2020-01-05", "1", 1)])
    L.weekly_spend_stream(spark, f"{scratch_dir}/landing/*", schema, f"{scratch_dir}/a", f"{scratch_dir}/ca", state_partitions=3)
    assert len([name for name in os.listdir(f"{scratch_dir}/ca/state/0") if name.isdigit()]) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert [(r.lines, r.baskets) for r in read_newest(spark, f"{scratch_dir}/a/totals", "year", "week_num").collect()] == [(2, 2)]


def test_lines_are_cleaned_and_held_without_keeping_the_batch(spark, scratch_dir, monkeypatch):
    schema, plans, write = spark.createDataFrame([], SCHEMA).schema, [], sinks.write_batch

    def noted(df, table, batch_id):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(df, table, batch_id)

    monkeypatch.setattr(sinks, "write_batch", noted)
    _land(spark, scratch_dir, "1", [(1, 7, "2020-01-05", "1.5", 1), (2, 9, "soon", "1", 1), (3, None, "2020-01-05", "1", 1)])
    L.clean_lines_stream(spark, f"{scratch_dir}/landing/*", schema, spark.createDataFrame([(7,), (7,)], "hshd_num bigint"),
                         spark.createDataFrame([(1,)], "product_num bigint"), f"{scratch_dir}/out", f"{scratch_dir}/c")
    clean = sinks.read_batches(spark, f"{scratch_dir}/out/clean")
    assert {(r.basket_num, r.purchase_date) for r in clean.collect()} == {(1, dt.date(2020, 1, 5)), (2, None), (3, dt.date(2020, 1, 5))}
    held = sinks.read_batches(spark, f"{scratch_dir}/out/quarantine")
    assert {r.basket_num: r.reasons for r in held.collect()} == {2: ["bad_date", "unknown_household"], 3: ["no_household"]}
    # Of what is kept in memory, only the unknown households are read.
    assert len(plans) == 2 and "InMemoryRelation" not in plans[0]
    assert all("purchase_raw" not in line for line in plans[1].splitlines() if "InMemoryRelation" in line)
