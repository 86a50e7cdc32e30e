"""Churn features, splits and scaling against reference SQL and a hand-built fixture."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from cartwise.operators import features as FE
from cartwise.operators import sampling as SA
from cartwise.plans import churn as P
from tests.oracle import assert_same_rows

CASES = [
    ("activity_windows", P.ACTIVITY_WINDOWS_SQL),
    ("lifetime_activity", P.LIFETIME_ACTIVITY_SQL),
    ("household_behavior", P.HOUSEHOLD_BEHAVIOR_SQL),
    ("churn_features", P.CHURN_FEATURES_SQL),
    ("whatif_features", P.WHATIF_FEATURES_SQL),
    ("churn_rate_by_demographic", P.CHURN_RATE_BY_DEMOGRAPHIC_SQL),
    ("stratified_split", P.STRATIFIED_SPLIT_SQL),
    ("standardize_features", P.STANDARDIZE_FEATURES_SQL),
    ("unstandardize", P.UNSTANDARDIZE_SQL),
    ("pick_explained_instance", P.PICK_EXPLAINED_INSTANCE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_churn_job_matches_sql(spark, small_root, name, sql):
    assert_same_rows(getattr(P, name)(spark, small_root), sql, small_root)


# Edge fixture: day 30 is recent and day 31 mid; day 90 is mid, day 91 neither; the
# drop threshold is strict; a mid spend of -1 makes the denominator zero; an
# unknown household with a bad date and NULL spend still gets a row.
LINES = [
    (101, 1, "2020-08-15", 10, "50.00", 1), (101, 1, "2020-08-15", 10, "10.00", 2),
    (101, 1, "2020-08-15", 20, "20.00", 1), (102, 1, "2020-07-16", 30, "20.00", 1),
    (103, 1, "2020-07-15", 10, "99.00", 1), (201, 2, "2020-05-17", 20, "99.00", 1),
    (202, 2, "2020-08-01", 20, "19.00", 1), (301, 3, "2020-06-01", 30, "499.00", 5),
    (101, 3, "2020-08-10", 30, "4.00", 1), (401, 4, "2020-05-16", 10, "500.00", 1),
    (501, 5, "2020-06-15", 20, "-1.00", -1), (502, 5, "2020-08-05", 99, "100.00", 1),
    (601, 6, "not-a-date", 10, None, 1),
]


@pytest.fixture()
def edge_lines(spark):
    rows = [(b, h, d, p, decimal.Decimal(s) if s else None, u) for b, h, d, p, s, u in LINES]
    return spark.createDataFrame(rows, "basket_num bigint, hshd_num bigint, purchase_raw string, "
                                       "product_num bigint, spend decimal(15,4), units int")


def test_edge_fixture_features(edge_lines):
    w = FE.activity_windows(edge_lines, as_of="2020-08-15")
    assert (w.recent_start, w.mid_start) == (dt.date(2020, 7, 16), dt.date(2020, 5, 17))
    beh = {r.hshd_num: r for r in FE.household_behavior(edge_lines, w).collect()}
    feats = {r.hshd_num: r for r in FE.churn_features(edge_lines, w).collect()}
    expect = {  # recent spend, recent baskets, mid spend, mid baskets, days active, churn
        1: (100, 2, 99, 1, 31, 0), 2: (19, 1, 99, 1, 76, 0), 3: (4, 1, 499, 1, 70, 1),
        4: (0, 0, 0, 0, 0, 1), 5: (100, 1, -1, 1, 51, 0), 6: (0, 0, 0, 0, None, 1)}
    assert set(beh) == set(expect)
    for h, (sr, tr, sm, tm, days, churn) in expect.items():
        b = beh[h]
        assert (float(b.spend_recent_30), b.transactions_recent_30, float(b.spend_mid_90),
                b.transactions_mid_90, b.days_active) == (sr, tr, sm, tm, days)
        assert feats[h].churn == churn
    assert feats[5].spend_drop_pct is None and feats[5].spend_recent_ratio is None
    assert feats[2].spend_drop_pct == pytest.approx(0.8)


def test_whatif_defaults(spark):
    # Made-up request payloads for the test.
    reqs = spark.createDataFrame([
        (1, '{"spend_recent_30": 250, "spend_mid_90": "800", "transactions_recent_30": 4, "extra": 1}'),
        (2, "{}"), (3, '{"spend_recent_30": 1'), (4, None), (5, "[1, 2]"), (6, '{"spend_mid_90": "abc"}'),
    ], "request_id bigint, payload string")
    out = {r.request_id: r for r in FE.whatif_features(reqs).collect()}
    assert out[1].valid and out[1].spend_recent_30 == 250 and out[1].spend_mid_90 == 800
    assert out[1].transactions_mid_90 == 0 and out[1].spend_drop_pct == 0
    assert out[2].valid and out[2].avg_spend_per_transaction_recent == 0
    for bad in (3, 4, 5):
        assert not out[bad].valid and out[bad].spend_recent_30 is None
    assert out[6].valid and out[6].spend_mid_90 == 0


def test_engagement_ratios_form_defaults(spark):
    df = spark.createDataFrame([(250.0, 800.0, 4, 12)], "spend_recent_30 double, spend_mid_90 double, "
                               "transactions_recent_30 bigint, transactions_mid_90 bigint")
    r = FE.engagement_ratios(df).first()
    got = [r[f] for f in FE.FEATURES]
    assert got == pytest.approx([250, 800, 0.312110, 0.686642, 4, 12, 0.307692, 0.615385, 50], abs=1e-6)


def test_quotas_largest_remainder():
    assert SA.largest_remainder_quotas({0: 5, 1: 5}, 0.4) == {0: 2, 1: 2}
    assert SA.largest_remainder_quotas({0: 3, 1: 4}, 0.4) == {0: 1, 1: 2}
    assert sum(SA.largest_remainder_quotas({0: 7, 1: 6}, 0.4).values()) == 6


def test_split_is_exact_and_partition_independent(spark):
    df = spark.range(0, 1003).select(F.col("id").alias("k"), (F.col("id") % 3 == 0).cast("int").alias("y"))
    a = SA.stratified_split(df, "k", "y", 0.4, 42)
    b = SA.stratified_split(df.repartition(7), "k", "y", 0.4, 42)
    assert a.where("split = 'test'").count() == 402
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    per = {(r.y, r.split): r["count"] for r in a.groupBy("y", "split").count().collect()}
    assert per[(1, "test")] == 134 and per[(0, "test")] == 268


def test_sample_cutoff_path_is_exact(spark):
    df = spark.range(0, 300000).select((F.col("id") % 150000).alias("k"))
    got = [r.k for r in SA.sample_keys(df, "k", 500, 42).orderBy("sample_rank").collect()]
    full = SA.hash_rank(df.select("k").distinct(), "k", 42).where("_rank <= 500").orderBy("_rank")
    assert got == [r.k for r in full.collect()]


def test_rfm_scores_are_monotone_and_balanced(spark, small_root):
    rows = P.household_rfm_segments(spark, small_root).collect()
    assert rows and all(r.segment in {"champions", "at_risk", "promising", "lapsed"} for r in rows)
    by_m = sorted(rows, key=lambda r: float(r.monetary))
    assert all(a.m_score <= b.m_score for a, b in zip(by_m, by_m[1:]))
    dated = sorted((r for r in rows if r.recency_days is not None), key=lambda r: r.recency_days)
    assert all(a.r_score >= b.r_score for a, b in zip(dated, dated[1:]))
    for score in ("f_score", "m_score"):
        top = sum(1 for r in rows if r[score] == 4) / len(rows)
        assert 0.1 <= top <= 0.4
    assert all(r.rfm_code == f"{r.r_score}{r.f_score}{r.m_score}" for r in rows)


def test_segment_churn_rates_add_up(spark, small_root):
    seg = {r.segment: r for r in P.segment_churn_rates(spark, small_root).collect()}
    feats = P.churn_features(spark, small_root).collect()
    assert sum(r.households for r in seg.values()) == len(feats)
    assert sum(r.churned for r in seg.values()) == sum(r.churn for r in feats)
    assert all(0.0 <= r.churn_rate <= 1.0 for r in seg.values())


def test_window_activity_agrees_with_behavior(edge_lines):
    w = FE.activity_windows(edge_lines, as_of="2020-08-15")
    beh = {r.hshd_num: r for r in FE.household_behavior(edge_lines, w).collect()}
    recent = {r.hshd_num: (float(r.spend_recent_30), r.transactions_recent_30)
              for r in FE.recent_activity(edge_lines, w).collect()}
    mid = {r.hshd_num: (float(r.spend_mid_90), r.transactions_mid_90) for r in FE.mid_activity(edge_lines, w).collect()}
    assert recent == {h: (float(b.spend_recent_30), b.transactions_recent_30) for h, b in beh.items()
                      if b.transactions_recent_30 > 0}
    assert mid == {h: (float(b.spend_mid_90), b.transactions_mid_90) for h, b in beh.items()
                   if b.transactions_mid_90 > 0}


def test_payloads_are_one_whole_json_object(spark):
    # Made-up payloads: the first three are sound.
    payloads = ['{"spend_recent_30": 1}', ' {"spend_recent_30": "1", "x": {"y": [1]}}\n', '{"spend_recent_30": 1, "note": "}"}',
                '{"spend_recent_30": 1} {"x": 2}', '{"spend_recent_30": 1}}', '{"spend_recent_30": 1},{"x": 2}', '[{"spend_recent_30": 1}]',
                '{"spend_recent_30": 1', '{"spend_recent_30": 1} x', '1', '', None, '{"spend_recent_30": 1},', '{"a": 1}]{']
    requests = spark.createDataFrame(list(enumerate(payloads)), "request_id long, payload string")
    rows = {r.request_id: r for r in FE.whatif_features(requests).collect()}
    assert [rows[k].valid for k in range(len(payloads))] == [True] * 3 + [False] * (len(payloads) - 3)
    assert [rows[k].spend_recent_30 for k in range(4)] == [1.0, 1.0, 1.0, None]


def test_scaler_is_stored(spark, small_root, scratch_dir):
    from cartwise.operators.scaling import stats_from_frame
    _, stats = P.scaled_split(spark, small_root)
    P.standardize_features(spark, small_root, f"{scratch_dir}/scaler")
    assert stats_from_frame(spark.read.parquet(f"{scratch_dir}/scaler")) == stats


def test_segment_jobs_read_the_feed_once(spark, small_root, monkeypatch):
    reads = []
    monkeypatch.setattr(FE, "parse_purchase_date", lambda *a, whole=FE.parse_purchase_date: reads.append(a) or whole(*a))
    for job in (P.household_rfm_segments, P.segment_churn_rates):
        reads.clear()
        plan = job(spark, small_root)._jdf.queryExecution().executedPlan().toString()
        assert len(reads) == 1 and "purchase_lines" not in plan
