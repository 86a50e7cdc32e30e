"""Churn classifiers as Spark ML pipelines.

Every model is a ``PipelineModel`` whose first stage scales the raw features
with the training mean and scale (stored inside the pipeline), so scoring,
explanation and reloading always use the statistics the model was fitted
with.  Stages:

1. ``SQLTransformer`` - NULL features to 0, then ``(x - mean) / scale`` into ``z_*``;
2. ``VectorAssembler`` - the nine ``z_*`` columns, in the fixed order, into ``features``;
3. the classifier (plus calibration stages for the support-vector model).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LinearSVC, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import SQLTransformer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.keys import seeded_hash
from cartwise.operators.features import FEATURES

Z = [f"z_{f}" for f in FEATURES]
# A hundred trees on so many households take a few gigabytes.
MOST_TRAINING_ROWS = 200_000
# Each partition sums up every open node of a forest, so beyond this more of them cost more than they save.
FOREST_PARTITIONS = 16
# Boosting holds well under a kilobyte a row, so a task can take many.
MOST_ROWS_PER_TASK = 500_000


def scaling_stage(stats: dict[str, tuple[float, float]], keep: str = "*") -> SQLTransformer:
    """A stored transformer applying ``(coalesce(x, 0) - mean) / scale`` per feature."""
    terms = ", ".join(f"(COALESCE(CAST(`{f}` AS DOUBLE), 0D) - ({m!r}D)) / ({s!r}D) AS `z_{f}`"
                      for f, (m, s) in stats.items())
    return SQLTransformer(statement=f"SELECT {keep}, {terms} FROM __THIS__")


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=Z, outputCol="features")


def class_counts(train: DataFrame, label: str = "churn") -> dict[int, int]:
    return {int(r[label]): r["count"] for r in train.groupBy(label).count().collect()}


def require_two_classes(counts: dict[int, int]) -> None:
    if len([c for c, n in counts.items() if n > 0]) < 2:
        raise ValueError(f"training data has a single class {sorted(counts)}; a classifier needs both")


def random_forest(trees: int = 100, seed: int = 42, max_depth: int = 30, max_bins: int = 64):
    """Gini forest, bootstrap samples, sqrt(features) per split, grown as deep as Spark allows."""
    return RandomForestClassifier(labelCol="churn", featuresCol="features", numTrees=trees, seed=seed,
                                  impurity="gini", bootstrap=True, featureSubsetStrategy="sqrt",
                                  maxDepth=max_depth, maxBins=max_bins, minInstancesPerNode=1,
                                  cacheNodeIds=True, checkpointInterval=10)


def logistic(n_train: int, c: float = 1.0, max_iter: int = 1000):
    """L2 logistic regression with cost ||w||^2/2 + C * sum(log loss): regParam = 1 / (C n)."""
    return LogisticRegression(labelCol="churn", featuresCol="features", maxIter=max_iter,
                              regParam=1.0 / (c * max(n_train, 1)), elasticNetParam=0.0,
                              standardization=False, fitIntercept=True, tol=1e-8)


def gradient_boosting(rounds: int = 100, depth: int = 3, rate: float = 0.1, seed: int = 42,
                      weight_col: str | None = None):
    """Boosted regression trees on log loss.

    Trees this small are sent to the rows at each level, which takes less time than storing every row's node.
    """
    gbt = GBTClassifier(labelCol="churn", featuresCol="features", maxIter=rounds, maxDepth=depth,
                        stepSize=rate, seed=seed, lossType="logistic", cacheNodeIds=False,
                        checkpointInterval=10)
    if weight_col:
        gbt.setWeightCol(weight_col)
    return gbt


def fit_pipeline(train: DataFrame, stats, estimator_stages: list) -> PipelineModel:
    """Fit scaling + assembly + the given stages on raw training rows."""
    return Pipeline(stages=[scaling_stage(stats), assembler(), *estimator_stages]).fit(train)


def training_sample(train: DataFrame, counts: dict[int, int], most_rows: int, key: str = "hshd_num", seed: int = 42) -> DataFrame:
    """About ``most_rows`` rows at most, the same share of every class; all rows when there are no more."""
    share = min(1.0, most_rows / max(1, sum(counts.values())))
    place = F.conv(F.substring(seeded_hash(key, seed), -8, 8), 16, 10).cast("long")
    return train.where(place < int(share * 2 ** 32))


def train_random_forest(train: DataFrame, stats, trees: int = 100, seed: int = 42,
                        most_rows: int = MOST_TRAINING_ROWS) -> PipelineModel:
    """Fit the forest on ``most_rows`` households at most, since its fully grown trees are held on Spark's driver."""
    counts = class_counts(train)
    require_two_classes(counts)
    rows = training_sample(train, counts, most_rows).coalesce(FOREST_PARTITIONS)
    return fit_pipeline(rows, stats, [random_forest(trees, seed)])


def train_logistic(train: DataFrame, stats, max_iter: int = 1000) -> PipelineModel:
    counts = class_counts(train)
    require_two_classes(counts)
    return fit_pipeline(train, stats, [logistic(sum(counts.values()), 1.0, max_iter)])


def one_task_per_core(train: DataFrame, rows: int) -> DataFrame:
    """``train``, of ``rows`` rows, in no more partitions than there are cores, unless they would become too large.

    Boosting runs several short jobs for each tree, which take longer to start for every further task.
    """
    cores = train.sparkSession.sparkContext.defaultParallelism
    return train.coalesce(max(cores, -(-rows // MOST_ROWS_PER_TASK)))


def train_gradient_boosting(train: DataFrame, stats, rounds: int = 100, seed: int = 42) -> PipelineModel:
    counts = class_counts(train)
    require_two_classes(counts)
    rows = one_task_per_core(train, sum(counts.values()))
    return fit_pipeline(rows, stats, [gradient_boosting(rounds, 3, 0.1, seed)])


def balanced_weights(counts: dict[int, int]) -> dict[int, float]:
    """Class weights n / (2 * n_class)."""
    n = sum(counts.values())
    return {c: n / (len(counts) * k) for c, k in counts.items()}


def train_balanced_boosting(train: DataFrame, stats, rounds: int = 500, rate: float = 0.05,
                            seed: int = 42) -> PipelineModel:
    """Boosted trees with balanced class weights; depth 6 bounds each tree to 64 leaves."""
    counts = class_counts(train)
    require_two_classes(counts)
    weights = balanced_weights(counts)
    weight = F.create_map(*[x for c, w in weights.items() for x in (F.lit(c), F.lit(w))])[F.col("churn")]
    weighted = one_task_per_core(train, sum(counts.values())).withColumn("class_weight", weight)
    return fit_pipeline(weighted, stats, [gradient_boosting(rounds, 6, rate, seed, "class_weight")])


def rbf_gamma(train: DataFrame, stats) -> float:
    """gamma = 1 / (features x variance of all training z values)."""
    z = [(F.coalesce(F.col(f).cast("double"), F.lit(0.0)) - F.lit(m)) / F.lit(s) for f, (m, s) in stats.items()]
    row = train.agg(F.sum(sum(z)).alias("s1"), F.sum(sum(x * x for x in z)).alias("s2"),
                    F.count(F.lit(1)).alias("n")).first()
    cells = row["n"] * len(z)
    var = row["s2"] / cells - (row["s1"] / cells) ** 2 if cells else 0.0
    return 1.0 / (len(z) * var) if var > 0 else 1.0


def random_fourier_stage(gamma: float, dims: int = 200, seed: int = 42) -> tuple[SQLTransformer, list[str]]:
    """Random Fourier features approximating the RBF kernel exp(-gamma ||x - y||^2).

    z_k(x) = sqrt(2 / D) cos(w_k . x + b_k), w ~ N(0, 2 gamma I), b ~ U(0, 2 pi)
    (Rahimi and Recht, 2007).  The draws are fixed by the seed and stored in the
    stage as literals.  The projection is one array expression evaluated once per
    row, which keeps generated code small however many features are drawn.
    """
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(dims, len(Z)))
    b = rng.uniform(0.0, 2.0 * math.pi, size=dims)
    amp = math.sqrt(2.0 / dims)
    weights = "array(" + ", ".join(
        "array(" + ", ".join(f"{float(x)!r}D" for x in row) + ")" for row in w) + ")"
    offsets = "array(" + ", ".join(f"{float(x)!r}D" for x in b) + ")"
    z = "array(" + ", ".join(f"`{c}`" for c in Z) + ")"
    projection = (f"transform({weights}, (wk, k) -> ({amp!r}D) * cos(aggregate(zip_with(wk, {z}, "
                  f"(a, x) -> a * x), 0D, (acc, v) -> acc + v) + element_at({offsets}, k + 1)))")
    names = [f"rff_{k}" for k in range(dims)]
    picks = ", ".join(f"element_at(_rff, {k + 1}) AS `{n}`" for k, n in enumerate(names))
    stage = SQLTransformer(statement=f"SELECT *, {picks} FROM (SELECT *, {projection} AS _rff FROM __THIS__)")
    return stage, names


def train_svm(train: DataFrame, stats, c: float = 1.0, dims: int = 100, seed: int = 42) -> PipelineModel:
    """RBF support-vector classifier (kernel approximated) with Platt-calibrated probabilities.

    The hinge cost ||w||^2/2 + C * sum(hinge) maps to regParam = 1 / (C n).  The
    margin is calibrated by a logistic regression fitted on the training rows.
    """
    counts = class_counts(train)
    require_two_classes(counts)
    n = sum(counts.values())
    rff, rff_cols = random_fourier_stage(rbf_gamma(train, stats), dims, seed)
    stages = [
        rff,
        VectorAssembler(inputCols=rff_cols, outputCol="rff"),
        LinearSVC(labelCol="churn", featuresCol="rff", regParam=1.0 / (c * n), maxIter=100, tol=1e-4,
                  standardization=False, fitIntercept=True, rawPredictionCol="svm_raw",
                  predictionCol="svm_prediction"),
        VectorSlicer(inputCol="svm_raw", outputCol="margin", indices=[1]),
        LogisticRegression(labelCol="churn", featuresCol="margin", regParam=0.0, maxIter=50, tol=1e-6),
    ]
    return fit_pipeline(train, stats, stages)


def churn_scores(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Class-1 probability and the > 0.5 prediction for each row."""
    scored = model.transform(rows)
    p = vector_to_array("probability")[1]
    return scored.select(*keep, p.alias("churn_probability")).withColumn(
        "churn_prediction", (F.col("churn_probability") > 0.5).cast("int"))


def score_whatif(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """Scores and messages for the valid rows of a what-if feature table."""
    scored = churn_scores(model, inputs.where(F.col("valid")), ["request_id"])
    return scored.select("request_id", "churn_prediction", "churn_probability",
                         F.when(F.col("churn_prediction") == 1, "Churn predicted")
                         .otherwise("No churn predicted").alias("message"))


def assemble_features(df: DataFrame, features: tuple[str, ...] = FEATURES, output: str = "features") -> DataFrame:
    """Pack the features, in order, into one vector column; absent or NULL features are 0."""
    filled = df.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) if f in df.columns
                             else F.lit(0.0) for f in features})
    return VectorAssembler(inputCols=list(features), outputCol=output).transform(filled)
