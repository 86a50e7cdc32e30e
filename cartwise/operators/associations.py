"""Commodity associations: one forest per target commodity, and recommendations.

For each target commodity a random forest predicts its presence in a basket
from all other commodities; the forest's normalised impurity-decrease
importances say how strongly each other commodity predicts the target.  The
learned score table is small (targets x vocabulary), so recommendation joins
it as a broadcast side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.keys import seeded_hash

SCORE_SCHEMA = "target string, predictor string, importance double"
# Forest fitting runs one job per tree level; small inputs are kept in few partitions.
ROWS_PER_PARTITION = 200_000


def _target_frame(encoded: DataFrame, position: int) -> DataFrame:
    m = F.col("membership")
    others = F.concat(F.slice(m, 1, position), F.slice(m, position + 2, F.size(m)))
    return encoded.select(m[position].cast("double").alias("label"),
                          array_to_vector(F.transform(others, lambda x: x.cast("double"))).alias("features"))


def train_associations(encoded_train: DataFrame, vocabulary: list[str], max_targets: int | None = 10,
                       trees: int = 50, seed: int = 42, max_depth: int = 30, parallelism: int | None = None) -> DataFrame:
    """Importance of every other commodity for each of the first ``max_targets`` targets.

    A target that is constant in the training baskets gets all-zero importances.
    The per-target fits are independent Spark jobs and are submitted concurrently
    (one thread per target, at most 16, unless ``parallelism`` says otherwise).
    """
    spark = encoded_train.sparkSession
    targets = vocabulary if max_targets is None else vocabulary[:max_targets]
    v = len(vocabulary)
    if not targets:
        return spark.createDataFrame([], SCORE_SCHEMA)
    rows = encoded_train.select("membership")
    n_rows = rows.count()
    parts = max(1, -(-n_rows // ROWS_PER_PARTITION))
    data = rows.repartition(parts).cache()
    sums = data.agg(F.count(F.lit(1)).alias("n"),
                    *[F.sum(F.col("membership")[i]).alias(f"s{i}") for i in range(len(targets))]).first()
    n = sums["n"]

    def fit(i: int):
        target = targets[i]
        predictors = vocabulary[:i] + vocabulary[i + 1:]
        positives = sums[f"s{i}"] or 0
        if positives == 0 or positives == n or v < 2:
            return [(target, p, 0.0) for p in predictors]
        forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees, seed=seed,
                                        impurity="gini", bootstrap=True, featureSubsetStrategy="sqrt",
                                        maxDepth=max_depth, maxBins=2, cacheNodeIds=True,
                                        checkpointInterval=10)
        model = forest.fit(_target_frame(data, i))
        imp = model.featureImportances.toArray()
        return [(target, p, float(imp[j])) for j, p in enumerate(predictors)]

    workers = parallelism or min(len(targets), 16)
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        rows = [r for part in pool.map(fit, range(len(targets))) for r in part]
    data.unpersist()
    return spark.createDataFrame(rows, SCORE_SCHEMA)


def rank_predictors(scores: DataFrame, vocabulary: DataFrame, target: str | None = None,
                    k: int | None = None) -> DataFrame:
    """Rank each target's predictors by importance, ties by vocabulary position."""
    pos = vocabulary.select(F.col("commodity").alias("predictor"), F.col("position").alias("_pos"))
    s = scores if target is None else scores.where(F.col("target") == target)
    ranked = s.join(F.broadcast(pos), "predictor", "left").withColumn(
        "rank", F.row_number().over(Window.partitionBy("target").orderBy(F.col("importance").desc(), "_pos"))
        .cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= int(k))
    return ranked.select("target", "predictor", "importance", "rank")


def request_items(requests: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Split request text on commas (not trimmed) into (id, pos, item); unusable requests vanish.

    A request with NULL text or an empty first item gives no rows.
    """
    parts = F.split(F.col(text_col), ",", -1)
    usable = requests.where(F.col(text_col).isNotNull() & (parts[0] != ""))
    return usable.select(id_col, F.posexplode(parts).alias("pos", "item"))


def array_items(df: DataFrame, id_col: str, array_col: str) -> DataFrame:
    """(id, pos, item) from an array column; an empty array gives no rows."""
    usable = df.where(F.size(array_col) > 0)
    return usable.select(id_col, F.posexplode(array_col).alias("pos", "item"))


def recommend(items: DataFrame, ranked: DataFrame, id_col: str, per_item: int = 3, k: int = 5) -> DataFrame:
    """Up to k recommendations per request from ranked association scores.

    Walk the request's matched items (trained targets, in request order, repeats
    kept) and each one's top ``per_item`` predictors by rank, taken before any
    exclusion.  Skip candidates that are matched items; the first occurrence of a
    candidate wins.  Keep the k highest scores, ties in walk order.
    """
    top = ranked.where(F.col("rank") <= per_item).select(
        F.col("target").alias("item"), F.col("predictor").alias("candidate"),
        F.col("importance").alias("score"), F.col("rank").alias("prank"))
    targets = ranked.select(F.col("target").alias("item")).distinct()
    matched = items.join(F.broadcast(targets), "item", "left_semi")
    cands = matched.join(F.broadcast(top), "item", "inner").withColumnRenamed("item", "based_on")
    matched_names = matched.select(id_col, F.col("item").alias("candidate")).distinct()
    kept = cands.join(matched_names, [id_col, "candidate"], "left_anti")
    walk = [F.col("pos"), F.col("prank")]
    first = kept.withColumn("_first", F.row_number().over(Window.partitionBy(id_col, "candidate").orderBy(*walk))) \
        .where(F.col("_first") == 1)
    ranked_out = first.withColumn("rank", F.row_number().over(
        Window.partitionBy(id_col).orderBy(F.col("score").desc(), *walk)).cast("int")).where(F.col("rank") <= k)
    return ranked_out.select(id_col, "rank", F.col("candidate").alias("item"), "score", "based_on")


def _matched(array_col: str | F.Column, ranked: DataFrame) -> F.Column:
    """The trained targets among the items of an array; only they matter for recommendations."""
    targets = [r["target"] for r in ranked.select("target").distinct().collect()]
    return F.array_intersect(array_col, F.array(*[F.lit(t) for t in targets]).cast("array<string>"))


def recommend_for_sets(baskets: DataFrame, ranked: DataFrame, id_col: str, array_col: str = "items",
                       per_item: int = 3, k: int = 5) -> DataFrame:
    """:func:`recommend` for every row of ``baskets``, whose ``array_col`` holds each item once.

    Only trained targets matter for the outcome, and many baskets hold the same ones, so
    recommendations are worked out once per set of targets and then joined to the baskets.
    """
    matched = baskets.select(id_col, _matched(array_col, ranked).alias("matched"))
    sets = matched.select("matched").distinct()
    found = recommend(array_items(sets, "matched", "matched"), ranked, "matched", per_item, k)
    return matched.join(found, "matched").select(id_col, "rank", "item", "score", "based_on")


def hidden_item_hits(baskets: DataFrame, ranked: DataFrame, id_col: str, array_col: str = "items", seed: int = 42,
                     per_item: int = 3, k: int = 5) -> DataFrame:
    """How often an item hidden from a basket is recommended for the basket's other items.

    Of every basket with two items or more, one is hidden: that with the smallest seeded hash of
    basket and item.  Baskets that hide the same item and hold the same trained targets have the
    same outcome, so they are counted first and each such case is worked out once.
    """
    hashed = F.transform(array_col, lambda item: F.struct(
        seeded_hash(F.concat_ws(":", F.col(id_col).cast("string"), item), seed).alias("hash"), item.alias("item")))
    # Within the one-element array the hidden item is worked out once per basket, not anew for each of its items.
    case = F.transform(F.array(F.array_min(hashed)["item"]), lambda hidden: F.struct(hidden.alias("hidden"), _matched(
        F.filter(array_col, lambda item: item != hidden), ranked).alias("matched")))
    cases = baskets.where(F.size(array_col) >= 2).select(F.inline(case)) \
        .groupBy("hidden", "matched").agg(F.count("*").alias("baskets")).cache()
    sets = cases.select("matched").distinct()
    found = recommend(array_items(sets, "matched", "matched"), ranked, "matched", per_item, k) \
        .select("matched", F.col("item").alias("hidden"), F.lit(True).alias("hit"))
    counted = cases.join(found, ["matched", "hidden"], "left").groupBy("hidden").agg(
        F.sum("baskets").alias("baskets"), F.sum(F.when(F.col("hit"), F.col("baskets")).otherwise(0)).alias("hits"))
    return counted.select(F.col("hidden").alias("commodity"), "baskets", "hits", (F.col("hits") / F.col("baskets")).alias("hit_rate"))
