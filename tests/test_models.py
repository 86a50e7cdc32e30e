"""Churn models, metrics, storage and explanations (properties; learned values are not fixed)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwise.operators import metrics as ME
from cartwise.operators import models as MO
from cartwise.operators import scaling as SC
from cartwise.operators.explain import local_explanations, partial_dependence, pdp_grid
from cartwise.plans import models as P


def _accuracy_and_majority(rows):
    n = len(rows)
    acc = sum(r.churn == r.churn_prediction for r in rows) / n
    pos = sum(r.churn for r in rows)
    return acc, max(pos, n - pos) / n


@pytest.mark.parametrize("job", ["train_churn_model", "train_churn_logistic", "train_churn_boosting"])
def test_models_beat_majority(spark, small_root, job):
    rows = getattr(P, job)(spark, small_root).collect()
    acc, majority = _accuracy_and_majority(rows)
    assert acc >= majority
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    assert all(r.churn_prediction == int(r.churn_probability > 0.5) for r in rows)


@pytest.mark.parametrize("job,options", [("train_churn_svm", {}), ("train_churn_balanced_boosting", {"rounds": 10})])
def test_slower_models_beat_majority(spark, small_root, job, options):
    rows = getattr(P, job)(spark, small_root, **options).collect()
    acc, majority = _accuracy_and_majority(rows)
    assert acc >= majority and all(0.0 <= r.churn_probability <= 1.0 for r in rows)


def test_compared_models_are_ranked_and_the_winner_is_used(spark, small_root):
    from cartwise.plans.explain import explain_best_model
    rows = sorted(P.compare_churn_models(spark, small_root, rounds=10).collect(), key=lambda r: r.position)
    assert [r.model for r in rows] == [name for name, _ in P.CANDIDATES]
    first = max(rows, key=lambda r: (r.accuracy, -r.position))
    assert [r.model for r in rows if r.best] == [first.model]
    curves = explain_best_model(spark, small_root).collect()
    assert {r.model for r in curves} == {first.model}
    assert {r.feature for r in curves} == {"spend_recent_30", "spend_drop_pct"}


def test_boosting_uses_one_task_per_core_unless_tasks_grow_too_large(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 1000, 1, 10 * cores)
    assert MO.one_task_per_core(rows, 1000).rdd.getNumPartitions() == cores
    monkeypatch.setattr(MO, "MOST_ROWS_PER_TASK", -(-1000 // (2 * cores)))
    assert MO.one_task_per_core(rows, 1000).rdd.getNumPartitions() > cores
    assert not MO.gradient_boosting().getCacheNodeIds()


def test_explaining_the_best_model_derives_the_households_once(spark, small_root, monkeypatch):
    from cartwise.plans import explain

    rows, stats = P.training_frame(spark, small_root)
    model = MO.train_logistic(rows.where("split = 'train'"), stats)
    monkeypatch.setattr(explain, "best_model", lambda *_: ("logistic_regression", model, stats))
    derived, features = [], P.FE.churn_features
    monkeypatch.setattr(P.FE, "churn_features", lambda *a, **k: derived.append(1) or features(*a, **k))
    assert explain.explain_best_model(spark, small_root).count() > 0
    assert len(derived) == 1


def test_forest_learns_from_a_bounded_share_of_every_class(spark):
    rows = spark.range(20_000).select(F.col("id").alias("hshd_num"), (F.col("id") % 4 == 0).cast("int").alias("churn"))
    counts = MO.class_counts(rows)
    assert MO.training_sample(rows, counts, 20_000).count() == 20_000
    kept = MO.class_counts(MO.training_sample(rows, counts, 4_000))
    assert kept[0] == pytest.approx(3_000, rel=0.1) and kept[1] == pytest.approx(1_000, rel=0.1)


def test_truncated_draws_do_not_pile_up_at_the_edges():
    import numpy as np

    from cartwise.operators.explain import truncated_normal
    draws = truncated_normal(np.random.default_rng(1), 0.2, 1.0, 0.0, 1.0, 20_000)
    assert draws.min() >= 0 and draws.max() <= 1 and len(np.unique(draws)) == 20_000
    assert np.histogram(draws, 10, (0, 1))[0].min() > 1_000
    assert truncated_normal(np.random.default_rng(1), 3.0, 0.0, 3.0, 3.0, 2).tolist() == [3.0, 3.0]


def test_percentiles_of_many_columns_equal_numpy(spark):
    import numpy as np

    from cartwise.operators.positions import exact_percentiles_of
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=301), rng.integers(0, 3, 301).astype(float)
    rows = [(i, float(x), None if i < 100 else float(y)) for i, (x, y) in enumerate(zip(a, b))]
    found = exact_percentiles_of(spark.createDataFrame(rows, "id long, a double, b double"), ["a", "b"], "id", (0.25, 0.5, 0.75))
    assert found["a"] == pytest.approx(np.percentile(a, [25, 50, 75])) and found["b"] == pytest.approx(np.percentile(b[100:], [25, 50, 75]))


def test_stored_model_reloads_identically(spark, small_root):
    first = {r.hshd_num: r.churn_probability for r in P.train_churn_model(spark, small_root).collect()}
    again = {r.hshd_num: r.churn_probability for r in P.forest_test_predictions(spark, small_root).collect()}
    assert first == again


def test_single_class_is_rejected(spark):
    df = spark.createDataFrame([(i, float(i), 0) for i in range(10)], "hshd_num bigint, spend_recent_30 double, churn int")
    for f in MO.FEATURES[1:]:
        df = df.withColumn(f, F.lit(0.0))
    stats = SC.fit_scaler(df, list(MO.FEATURES))
    with pytest.raises(ValueError):
        MO.train_random_forest(df, stats, trees=3)


def test_metrics_on_fixed_predictions(spark):
    preds = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (0, 1), (1, 1)],
                                  "churn int, churn_prediction int")
    cm = {(r.actual, r.predicted): r.rows for r in ME.confusion_matrix(preds).collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    rep = {r.label: r for r in ME.classification_report(preds).collect()}
    assert rep["1"].precision == pytest.approx(2 / 3) and rep["1"].recall == pytest.approx(2 / 3)
    assert rep["accuracy"].f1 == pytest.approx(4 / 6) and rep["accuracy"].support == 6
    assert rep["macro avg"].precision == pytest.approx(2 / 3) and rep["weighted avg"].support == 6
    none = spark.createDataFrame([(1, 0), (1, 0)], "churn int, churn_prediction int")
    r0 = {r.label: r for r in ME.classification_report(none).collect()}
    assert r0["0"].precision == 0.0 and r0["1"].recall == 0.0


def test_planted_feature_is_explained(spark):
    # Made-up rows: the label depends only on z_a; z_b is noise.
    import random
    rnd = random.Random(3)
    rows = [(i, rnd.uniform(-2, 2), rnd.uniform(-2, 2)) for i in range(300)]
    df = spark.createDataFrame(rows, "hshd_num bigint, z_a double, z_b double") \
        .withColumn("churn", (F.col("z_a") > 0).cast("int"))
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler
    clf = Pipeline(stages=[VectorAssembler(inputCols=["z_a", "z_b"], outputCol="features"),
                           RandomForestClassifier(labelCol="churn", numTrees=20, seed=1)]).fit(df)
    grids = {c: pdp_grid(df, c, "hshd_num", 10) for c in ("z_a", "z_b")}
    curves = {(r.feature, r.grid_index): r.mean_probability
              for r in partial_dependence(clf, df, ["z_a", "z_b"], grids).collect()}
    a = [curves[("z_a", i)] for i in range(10)]
    b = [curves[("z_b", i)] for i in range(10)]
    assert max(a) - min(a) > 0.5 and max(b) - min(b) < 0.2
    expl = local_explanations(clf, df, df.limit(2), "hshd_num", ["z_a", "z_b"], 2, 500).collect()
    firsts = [r.feature for r in expl if r.rank == 1]
    assert firsts and all(f == "z_a" for f in firsts)


def test_explain_request_parsing(spark):
    from cartwise.plans.explain import parse_explain_requests
    # Made-up request log rows for the test.
    reqs = spark.createDataFrame([
        (1, "lime", "2", "5"), (2, " PDP ", "12", None), (3, "shap", "1", "1"), (4, None, "1", "1"),
        (5, "lime", "x", "1"), (6, "pdp", "-1", "0"), (7, "lime", "0", "-3"), (8, "pdp", "", "")],
        "request_id bigint, explanation_type string, feature_idx string, instance_idx string")
    out = {r.request_id: r for r in parse_explain_requests(reqs).collect()}
    assert out[1].reason is None and (out[1].feature_idx, out[1].instance_idx) == (2, 5)
    assert out[2].reason is None and out[2].explanation_type == "pdp" and out[2].feature_idx == 8
    assert out[3].reason and out[4].reason and out[5].reason and out[6].reason and out[7].reason
    assert out[8].reason is None and (out[8].feature_idx, out[8].instance_idx) == (0, 0)


def test_pick_instance_clamps_and_rejects(spark):
    from cartwise.operators.explain import pick_instance
    rows = spark.createDataFrame([(i, i % 2, float(i)) for i in (5, 3, 9)], "hshd_num bigint, churn int, f double")
    assert pick_instance(rows, "hshd_num", ["f"], 1).first().hshd_num == 5
    last = pick_instance(rows, "hshd_num", ["f"], 99).first()
    assert (last.position, last.hshd_num) == (2, 9)
    with pytest.raises(ValueError):
        pick_instance(rows, "hshd_num", ["f"], -1)


def test_partial_dependence_job(spark, small_root):
    from cartwise.plans.explain import churn_partial_dependence
    rows = churn_partial_dependence(spark, small_root, features=(0, 3, 42)).collect()
    feats = {r.feature for r in rows}
    assert feats == {"spend_recent_30", "spend_drop_pct", "avg_spend_per_transaction_recent"}
    for f in feats:
        grid = sorted((r.grid_index, r.z_value) for r in rows if r.feature == f)
        assert len(grid) <= 100 and [g for g, _ in grid] == list(range(len(grid)))
        assert all(a[1] <= b[1] for a, b in zip(grid, grid[1:]))
    assert all(0.0 <= r.mean_probability <= 1.0 for r in rows)
    with pytest.raises(ValueError):
        churn_partial_dependence(spark, small_root, features=(-1,))


def test_answer_explain_requests_job(spark, small_root):
    from cartwise.plans.explain import answer_explain_requests
    rows = answer_explain_requests(spark, small_root, num_samples=500).collect()
    requests = spark.read.parquet(small_root + "/explain_requests.parquet").count()
    assert len({r.request_id for r in rows}) == requests
    for r in rows:
        if r.status == "rejected":
            assert r.reason
        elif r.explanation_type == "lime":
            assert 1 <= r.item <= 5 and r.condition and r.hshd_num is not None
        else:
            assert 0.0 <= r.value <= 1.0 and r.z_value is not None


def test_assemble_features_fills_absent_with_zero(spark):
    df = spark.createDataFrame([(1, 250.0, None)], "request_id bigint, spend_recent_30 double, spend_mid_90 double")
    vec = MO.assemble_features(df).first()["features"].toArray().tolist()
    assert vec == [250.0] + [0.0] * 8
