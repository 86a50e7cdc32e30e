"""Basket association models and commodity recommendation jobs.

``train_basket_model`` samples baskets, encodes them over the commodity
vocabulary, fits one forest per target commodity on the training part and
stores the vocabulary and the score table.  Recommendation jobs read the
stored scores (training first when none are stored).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import associations as AS
from cartwise.operators import baskets as B
from cartwise.operators.mining import basket_sets
from cartwise.plans.common import tables
from cartwise.plans.models import model_folder, train_churn_model
from cartwise.session import dataset_folder
from cartwise.sources import dataset_store as store


def basket_model_store(spark: SparkSession, root: str) -> str:
    return dataset_folder(spark, root, "models/basket_associations")


def fit_basket_model(spark: SparkSession, root: str, n: int | None = 2000, max_targets: int | None = 10,
                     trees: int = 50, seed: int = 42):
    """(vocabulary table, score table) learned from the training part of the sampled baskets."""
    lines, prod = tables(spark, root, "purchase_lines", "products")
    sampled = B.sample_baskets(lines, n, seed)
    items = B.basket_items(lines, prod, sampled).cache()
    vocabulary = B.commodity_vocabulary(items).cache()
    vocab = B.vocabulary_list(vocabulary)
    encoded = B.encode_baskets(items, vocab)
    split = B.split_baskets(sampled, 0.2, seed)
    train = encoded.join(split.where(F.col("split") == "train").select("basket_num"), "basket_num", "left_semi")
    scores = AS.train_associations(train, vocab, max_targets, trees, seed)
    return vocabulary, scores


def train_basket_model(spark: SparkSession, root: str, n: int | None = 2000, max_targets: int | None = 10,
                       trees: int = 50) -> DataFrame:
    """Learn per-target commodity importances and store them with the vocabulary."""
    vocabulary, scores = fit_basket_model(spark, root, n, max_targets, trees)
    path = basket_model_store(spark, root)
    version = store.write_version(spark, path, {"vocabulary": vocabulary.coalesce(1),
                                               "scores": scores.coalesce(1)})
    return spark.read.parquet(f"{path}/{version}/scores")


def stored_scores(spark: SparkSession, root: str):
    """(vocabulary, scores) from the store; trained and stored first when absent."""
    path = basket_model_store(spark, root)
    if store.latest_version(spark, path) is None:
        train_basket_model(spark, root)
    return store.read_current(spark, path, "vocabulary"), store.read_current(spark, path, "scores")


def rank_predictors(spark: SparkSession, root: str, target: str | None = None, k: int | None = None) -> DataFrame:
    """Each target's predictors ranked by learned importance."""
    vocabulary, scores = stored_scores(spark, root)
    return AS.rank_predictors(scores, vocabulary, target, k)


def recommend_for_requests(spark: SparkSession, root: str) -> DataFrame:
    """Up to five commodities for each logged recommendation request."""
    (requests,) = tables(spark, root, "recommend_requests")
    vocabulary, scores = stored_scores(spark, root)
    ranked = AS.rank_predictors(scores, vocabulary)
    return AS.recommend(AS.request_items(requests, "request_id", "items"), ranked, "request_id")


def recommend_for_baskets(spark: SparkSession, root: str, output_path: str | None = "default") -> DataFrame:
    """Up to five further commodities for every basket of the purchase history, written as a table."""
    lines, prod = tables(spark, root, "purchase_lines", "products")
    vocabulary, scores = stored_scores(spark, root)
    ranked = AS.rank_predictors(scores, vocabulary)
    sets = basket_sets(lines, prod)
    recs = AS.recommend_for_sets(sets, ranked, "basket_num")
    if output_path is None:
        return recs
    path = dataset_folder(spark, root, "tables/basket_recommendations") if output_path == "default" else output_path
    recs.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def recommendation_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per commodity, how often it is recommended for the rest of a basket that it was hidden from.

    All baskets with two commodities or more take part, but for those the scores were learned from.
    """
    lines, prod = tables(spark, root, "purchase_lines", "products")
    vocabulary, scores = stored_scores(spark, root)
    learned = B.split_baskets(B.sample_baskets(lines)).where(F.col("split") == "train").select("basket_num")
    unseen = basket_sets(lines, prod).join(learned, "basket_num", "left_anti")
    return AS.hidden_item_hits(unseen, AS.rank_predictors(scores, vocabulary), "basket_num")


def train_all_models(spark: SparkSession, root: str) -> DataFrame:
    """Retrain and store the churn forest, then the basket association models.

    Returns one row per stored artifact with its location and size.
    """
    churn_rows = train_churn_model(spark, root).count()
    scores = train_basket_model(spark, root)
    path = basket_model_store(spark, root)
    version = store.latest_version(spark, path)
    vocab_rows = spark.read.parquet(f"{path}/{version}/vocabulary").count()
    rows = [("churn_model", model_folder(spark, root), churn_rows),
            ("basket_vocabulary", f"{path}/{version}/vocabulary", vocab_rows),
            ("basket_scores", f"{path}/{version}/scores", scores.count())]
    return spark.createDataFrame(rows, "artifact string, location string, rows bigint")
