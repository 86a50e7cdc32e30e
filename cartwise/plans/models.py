"""Churn model jobs: training, comparison, evaluation, storage and scoring.

The labelled, split household table is built once per job and checkpointed in
the shared folder before fitting, so iterative training reads a short lineage
and survives lost executors.  The forest is stored as one ``PipelineModel``
(scaling + assembly + forest) under the data set's work folder; scoring jobs
load it, or train and store it first when none is stored.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import features as FE
from cartwise.operators import metrics as ME
from cartwise.operators import models as MO
from cartwise.operators import scaling as SC
from cartwise.plans.churn import FEATURES, labelled_split
from cartwise.plans.common import tables
from cartwise.session import cut_lineage, dataset_folder
from cartwise.sources import dataset_store as store

PREDICTION_COLUMNS = ["hshd_num", "churn", "churn_prediction", "churn_probability"]


# So few that all cores share the work once there are tens of thousands of households.
ROWS_PER_PARTITION = 20_000


def training_frame(spark: SparkSession, root: str):
    """(checkpointed labelled split, training statistics).

    Iterative fitting runs one job per iteration, so the household table is
    sized to ``ROWS_PER_PARTITION``: a single partition for small data sets, and
    proportionally more as data grows.
    """
    rows = labelled_split(spark, root)
    n = rows.count()
    parts = max(1, -(-n // ROWS_PER_PARTITION))
    rows = cut_lineage(rows.repartition(parts))
    stats = SC.fit_scaler(rows.where(F.col("split") == "train"), FEATURES)
    return rows, stats


def _test_predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return MO.churn_scores(model, rows.where(F.col("split") == "test"), ["hshd_num", "churn"]) \
        .select(*PREDICTION_COLUMNS)


def model_folder(spark: SparkSession, root: str, name: str = "churn_forest") -> str:
    return dataset_folder(spark, root, f"models/{name}")


def save_model(spark: SparkSession, model: PipelineModel, path: str, stats) -> None:
    """Store the pipeline and its statistics, then mark the folder complete."""
    model.write().overwrite().save(f"{path}/pipeline")
    SC.stats_frame(spark, stats).coalesce(1).write.mode("overwrite").parquet(f"{path}/scaler")
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_COMPLETE")
    fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.create(fs_path, True).close()


def stored_model(spark: SparkSession, path: str):
    """(pipeline, statistics) when a complete stored model exists, else None."""
    if not store.path_exists(spark, f"{path}/_COMPLETE"):
        return None
    return PipelineModel.load(f"{path}/pipeline"), SC.stats_from_frame(spark.read.parquet(f"{path}/scaler"))


def train_churn_model(spark: SparkSession, root: str, trees: int = 100, seed: int = 42) -> DataFrame:
    """Fit the 100-tree forest on the training households, store it, report test predictions."""
    rows, stats = training_frame(spark, root)
    model = MO.train_random_forest(rows.where(F.col("split") == "train"), stats, trees, seed)
    save_model(spark, model, model_folder(spark, root), stats)
    return _test_predictions(model, rows)


def load_or_train(spark: SparkSession, root: str):
    """The stored forest for this data set; trained and stored first when absent."""
    path = model_folder(spark, root)
    found = stored_model(spark, path)
    if found is None:
        train_churn_model(spark, root)
        found = stored_model(spark, path)
    return found


def forest_test_predictions(spark: SparkSession, root: str) -> DataFrame:
    model, _ = load_or_train(spark, root)
    return _test_predictions(model, labelled_split(spark, root))


def train_churn_logistic(spark: SparkSession, root: str) -> DataFrame:
    """L2 logistic regression (C = 1) on the standardized training households."""
    rows, stats = training_frame(spark, root)
    return _test_predictions(MO.train_logistic(rows.where(F.col("split") == "train"), stats), rows)


def train_churn_boosting(spark: SparkSession, root: str) -> DataFrame:
    """100 rounds of depth-3 boosted trees, learning rate 0.1."""
    rows, stats = training_frame(spark, root)
    return _test_predictions(MO.train_gradient_boosting(rows.where(F.col("split") == "train"), stats), rows)


def train_churn_svm(spark: SparkSession, root: str) -> DataFrame:
    """RBF support-vector classifier with probabilities calibrated on training rows."""
    rows, stats = training_frame(spark, root)
    return _test_predictions(MO.train_svm(rows.where(F.col("split") == "train"), stats), rows)


def train_churn_balanced_boosting(spark: SparkSession, root: str, rounds: int = 500,
                                  rate: float = 0.05) -> DataFrame:
    """Boosted trees with balanced class weights (500 rounds, rate 0.05, at most 64 leaves)."""
    rows, stats = training_frame(spark, root)
    model = MO.train_balanced_boosting(rows.where(F.col("split") == "train"), stats, rounds, rate)
    return _test_predictions(model, rows)


# Folder of the comparison's winner.
BEST = "churn_best"
CANDIDATES = (
    ("logistic_regression", lambda train, stats, rounds: MO.train_logistic(train, stats)),
    ("random_forest", lambda train, stats, rounds: MO.train_random_forest(train, stats)),
    ("gradient_boosting", lambda train, stats, rounds: MO.train_gradient_boosting(train, stats)),
    ("svm", lambda train, stats, rounds: MO.train_svm(train, stats)),
    ("balanced_boosting", lambda train, stats, rounds: MO.train_balanced_boosting(train, stats, rounds)),
)


def compare_churn_models(spark: SparkSession, root: str, rounds: int = 500) -> DataFrame:
    """Fit five classifiers on one split and rank them by test accuracy (earliest wins ties).

    ``rounds`` are those of the balanced boosting.  The best model is stored for later scoring.  Each fit is itself a
    distributed job; the accuracies are a handful of numbers.
    """
    rows, stats = training_frame(spark, root)
    train = rows.where(F.col("split") == "train").cache()

    def evaluate(item):
        position, (name, fit) = item
        model = fit(train, stats, rounds)
        acc = ME.accuracy(_test_predictions(model, rows)).first()["accuracy"]
        return (name, position, float(acc) if acc is not None else 0.0), model

    # The five fits are independent Spark jobs; they are submitted concurrently.
    with ThreadPoolExecutor(max_workers=len(CANDIDATES)) as pool:
        fitted = list(pool.map(evaluate, enumerate(CANDIDATES, start=1)))
    results = [r for r, _ in fitted]
    models = {r[0]: m for r, m in fitted}
    best = max(results, key=lambda r: (r[2], -r[1]))
    path = model_folder(spark, root, BEST)
    spark.createDataFrame([(best[0],)], "model string").coalesce(1).write.mode("overwrite").parquet(f"{path}/name")
    save_model(spark, models[best[0]], path, stats)
    out = [(n, p, a, n == best[0]) for n, p, a in results]
    return spark.createDataFrame(out, "model string, position int, accuracy double, best boolean")


def best_model(spark: SparkSession, root: str):
    """(name, pipeline, statistics) of the comparison's winner; compared first when none is stored."""
    path = model_folder(spark, root, BEST)
    found = stored_model(spark, path)
    if found is None:
        compare_churn_models(spark, root)
        found = stored_model(spark, path)
    return spark.read.parquet(f"{path}/name").first()["model"], *found


def churn_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of the stored forest on the test households."""
    return ME.confusion_matrix(forest_test_predictions(spark, root))


def churn_classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the forest, with accuracy and averages."""
    return ME.classification_report(forest_test_predictions(spark, root))


def score_churn_requests(spark: SparkSession, root: str, quarantine_path: str | None = "default") -> DataFrame:
    """Score what-if requests with the stored forest (trained first when none is stored).

    Requests whose payload is not a JSON object are written to a quarantine table.
    """
    (requests,) = tables(spark, root, "churn_requests")
    inputs = FE.whatif_features(requests)
    if quarantine_path is not None:
        path = dataset_folder(spark, root, "tables/churn_request_quarantine") \
            if quarantine_path == "default" else quarantine_path
        requests.join(inputs.where(~F.col("valid")).select("request_id"), "request_id", "left_semi") \
            .write.mode("overwrite").parquet(path)
    model, _ = load_or_train(spark, root)
    return MO.score_whatif(model, inputs)


def household_risks(feats: DataFrame, model: PipelineModel) -> DataFrame:
    """Churn risk under ``model`` of every household in the feature table ``feats``."""
    return MO.churn_scores(model, feats, ["hshd_num"]).select(
        "hshd_num", "churn_prediction", "churn_probability",
        F.round(F.col("churn_probability") * 100, 1).alias("risk_pct"),
        (F.col("churn_probability") > 0.5).alias("high_risk"))


def score_all_households(spark: SparkSession, root: str, output_path: str | None = "default") -> DataFrame:
    """Current churn risk of every household with the stored forest, written as a table."""
    model, _ = load_or_train(spark, root)
    (lines,) = tables(spark, root, "purchase_lines")
    scored = household_risks(FE.churn_features(lines, FE.activity_windows(lines)), model)
    if output_path is None:
        return scored
    path = dataset_folder(spark, root, "tables/household_scores") if output_path == "default" else output_path
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
