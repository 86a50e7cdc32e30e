"""Explanation jobs for the stored churn forest: partial dependence and local surrogates."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import explain as EX
from cartwise.operators import scaling as SC
from cartwise.plans.churn import FEATURES, labelled_split
from cartwise.plans.common import DEFAULT, tables
from cartwise.plans.models import best_model, household_risks, load_or_train
from cartwise.session import cut_lineage, dataset_folder

Z = [f"z_{f}" for f in FEATURES]


def _clamp_feature(index: int) -> int:
    if index is None or int(index) < 0:
        raise ValueError("feature index must be a non-negative integer")
    return min(int(index), len(FEATURES) - 1)


def _explainer_inputs(spark: SparkSession, root: str):
    """(classifier stages after scaling, scaled rows with split, statistics)."""
    model, stats = load_or_train(spark, root)
    rows = SC.apply_scaler(labelled_split(spark, root), stats)
    return PipelineModel(stages=model.stages[1:]), rows, stats


def _dependence(classifier, rows: DataFrame, stats, features, grid_size: int) -> DataFrame:
    """Partial dependence on the features at the given positions, with values in raw units too."""
    train = rows.where(F.col("split") == "train").select("hshd_num", *Z).cache()
    chosen = list(dict.fromkeys(Z[_clamp_feature(i)] for i in features))
    grids = {c: EX.pdp_grid(train, c, "hshd_num", grid_size) for c in chosen}
    curves = EX.partial_dependence(classifier, train, chosen, grids)
    mean = F.create_map(*[x for f, (m, _) in stats.items() for x in (F.lit(f"z_{f}"), F.lit(m))])
    scale = F.create_map(*[x for f, (_, s) in stats.items() for x in (F.lit(f"z_{f}"), F.lit(s))])
    return curves.select(F.expr("substring(feature, 3)").alias("feature"), F.col("grid_index").cast("int"),
                         "z_value", (F.col("z_value") * scale[F.col("feature")] + mean[F.col("feature")])
                         .alias("raw_value"), "mean_probability")


def churn_partial_dependence(spark: SparkSession, root: str, features=(0, 3), grid_size: int = 100) -> DataFrame:
    """Partial dependence of the forest's churn probability on chosen features."""
    return _dependence(*_explainer_inputs(spark, root), features, grid_size)


def _local(classifier, rows: DataFrame, positions, num_features: int, num_samples: int) -> DataFrame:
    """Local explanations of the test households at the given positions."""
    train = rows.where(F.col("split") == "train").select("hshd_num", *Z).cache()
    asked = rows.sparkSession.createDataFrame([(int(p),) for p in positions], "index long")
    instances = EX.rows_at(rows.where(F.col("split") == "test"), "hshd_num", asked)
    out = EX.local_explanations(classifier, train, instances, "hshd_num", Z, num_features, num_samples)
    return out.select("hshd_num", F.expr("substring(feature, 3)").alias("feature"),
                      F.regexp_replace("condition", "z_", "").alias("condition"), "weight", "rank")


def explain_churn_local(spark: SparkSession, root: str, positions=(0, 1, 2, 3, 4), num_features: int = 5,
                        num_samples: int = 5000) -> DataFrame:
    """Top feature conditions with signed weights for test households at given positions."""
    if any(int(p) < 0 for p in positions):
        raise ValueError("positions must be non-negative")
    classifier, rows, _ = _explainer_inputs(spark, root)
    return _local(classifier, rows, positions, num_features, num_samples)


def explain_best_model(spark: SparkSession, root: str, folder: str = DEFAULT) -> DataFrame:
    """How the churn probability of the best compared model depends on recent spend and spend drop.

    Two tables are left in ``folder``: ``scores``, the risk of every household under that
    model, and ``example``, the local explanation of the second test household.
    """
    name, model, stats = best_model(spark, root)
    path = dataset_folder(spark, root, "tables/best_model") if folder == DEFAULT else folder
    # All three results come from one table of households, so the feed is read once for them.
    households = cut_lineage(labelled_split(spark, root))
    household_risks(households, model).write.mode("overwrite").parquet(f"{path}/scores")
    classifier = PipelineModel(stages=model.stages[1:])
    rows = SC.apply_scaler(households, stats)
    _local(classifier, rows, [1], 5, 5000).write.mode("overwrite").parquet(f"{path}/example")
    curves = _dependence(classifier, rows, stats, (0, 3), 100)
    return curves.select(F.lit(name).alias("model"), "feature", "grid_index", "z_value", "raw_value", "mean_probability")


EXPLAIN_KINDS = ("lime", "pdp")


def parse_explain_requests(requests: DataFrame) -> DataFrame:
    """Typed requests with a rejection reason (NULL when the request can be answered)."""
    kind = F.lower(F.trim("explanation_type"))
    feature = F.trim("feature_idx").try_cast("int")
    instance = F.trim("instance_idx").try_cast("int")
    reason = (F.when(kind.isNull() | ~kind.isin(*EXPLAIN_KINDS), "unknown explanation type")
              .when(F.col("feature_idx").isNotNull() & (F.trim("feature_idx") != "") & feature.isNull(),
                    "feature index is not a number")
              .when(F.col("instance_idx").isNotNull() & (F.trim("instance_idx") != "") & instance.isNull(),
                    "instance index is not a number")
              .when(F.coalesce(feature, F.lit(0)) < 0, "negative feature index")
              .when(F.coalesce(instance, F.lit(0)) < 0, "negative instance index"))
    return requests.select("request_id", kind.alias("explanation_type"),
                           F.least(F.coalesce(feature, F.lit(0)), F.lit(len(FEATURES) - 1)).alias("feature_idx"),
                           F.coalesce(instance, F.lit(0)).alias("instance_idx"), reason.alias("reason"))


ANSWER_COLUMNS = ["request_id", "explanation_type", "status", "reason", "hshd_num", "feature", "item",
                  "condition", "z_value", "raw_value", "value"]


def answer_explain_requests(spark: SparkSession, root: str, num_samples: int = 5000) -> DataFrame:
    """Answer logged explanation requests.

    ``lime`` requests get the local explanation of the test household at
    ``instance_idx`` (clamped to the last); ``pdp`` requests get the partial
    dependence curve of ``feature_idx`` (clamped to 8).  Each distinct instance
    and feature is computed once and joined back to its requests; malformed
    requests get one ``rejected`` row with the reason.
    """
    (requests,) = tables(spark, root, "explain_requests")
    parsed = parse_explain_requests(requests).cache()
    ok = parsed.where(F.col("reason").isNull())
    classifier, rows, stats = _explainer_inputs(spark, root)
    train = rows.where(F.col("split") == "train").select("hshd_num", *Z).cache()
    frames = [parsed.where(F.col("reason").isNotNull()).select(
        "request_id", "explanation_type", F.lit("rejected").alias("status"), "reason",
        F.lit(None).cast("bigint").alias("hshd_num"), F.lit(None).cast("string").alias("feature"),
        F.lit(None).cast("int").alias("item"), F.lit(None).cast("string").alias("condition"),
        F.lit(None).cast("double").alias("z_value"), F.lit(None).cast("double").alias("raw_value"),
        F.lit(None).cast("double").alias("value"))]

    lime = ok.where(F.col("explanation_type") == "lime")
    if not lime.isEmpty():
        asked = lime.select(F.col("instance_idx").alias("index")).distinct()
        instances = EX.rows_at(rows.where(F.col("split") == "test"), "hshd_num", asked)
        expl = EX.local_explanations(classifier, train, instances, "hshd_num", Z, 5, num_samples)
        by_index = expl.join(instances.select("hshd_num", F.col("index").alias("instance_idx")), "hshd_num")
        frames.append(lime.join(by_index, "instance_idx").select(
            "request_id", "explanation_type", F.lit("ok").alias("status"), F.lit(None).cast("string").alias("reason"),
            "hshd_num", F.expr("substring(feature, 3)").alias("feature"), F.col("rank").alias("item"),
            F.regexp_replace("condition", "z_", "").alias("condition"), F.lit(None).cast("double").alias("z_value"),
            F.lit(None).cast("double").alias("raw_value"), F.col("weight").alias("value")))

    pdp = ok.where(F.col("explanation_type") == "pdp")
    feats = sorted({r.feature_idx for r in pdp.select("feature_idx").distinct().collect()})
    if feats:
        cols = [Z[i] for i in feats]
        grids = {c: EX.pdp_grid(train, c, "hshd_num") for c in cols}
        curves = EX.partial_dependence(classifier, train, cols, grids)
        mean = F.create_map(*[x for f, (m, _) in stats.items() for x in (F.lit(f"z_{f}"), F.lit(m))])
        scale = F.create_map(*[x for f, (_, s) in stats.items() for x in (F.lit(f"z_{f}"), F.lit(s))])
        idx = F.create_map(*[x for i, c in enumerate(Z) for x in (F.lit(c), F.lit(i))])
        curves = curves.withColumn("feature_idx", idx[F.col("feature")])
        frames.append(pdp.join(curves, "feature_idx").select(
            "request_id", "explanation_type", F.lit("ok").alias("status"), F.lit(None).cast("string").alias("reason"),
            F.lit(None).cast("bigint").alias("hshd_num"), F.expr("substring(feature, 3)").alias("feature"),
            F.col("grid_index").cast("int").alias("item"), F.lit(None).cast("string").alias("condition"),
            "z_value", (F.col("z_value") * scale[F.col("feature")] + mean[F.col("feature")]).alias("raw_value"),
            F.col("mean_probability").alias("value")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(*ANSWER_COLUMNS)
