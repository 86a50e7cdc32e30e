"""Basket mining inputs: sampled baskets, their commodity lists, counts and encodings.

A basket is identified by ``basket_num`` alone, whatever its household.  Basket
lists and pair counts work on commodities, whose vocabulary is small and
bounded (a few dozen names), so pairs per basket are bounded by the vocabulary,
not by basket size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.operators.joins import attach_commodity, keep_baskets
from cartwise.operators.reports import rank_rows
from cartwise.operators.sampling import random_split, sample_keys


def sample_baskets(lines: DataFrame, n: int | None = 2000, seed: int = 42) -> DataFrame:
    """Seeded sample of distinct basket numbers (all when fewer than n, or n is None)."""
    return sample_keys(lines, "basket_num", n, seed)


def basket_items(lines: DataFrame, products: DataFrame, baskets: DataFrame | None = None) -> DataFrame:
    """Each basket's commodities sorted by code point, repeats kept, NULLs dropped; and its line count."""
    with_c = attach_commodity(lines, products).where(F.col("basket_num").isNotNull())
    if baskets is not None:
        with_c = keep_baskets(with_c, baskets)
    return with_c.groupBy("basket_num").agg(
        F.array_sort(F.collect_list("commodity")).alias("items"), F.count(F.lit(1)).alias("lines"))


def _pairs(items: str) -> F.Column:
    """Unordered pairs (c1 < c2) of the distinct values of an array, as an array of structs."""
    distinct = F.array_sort(F.array_distinct(F.col(items)))
    return F.flatten(F.transform(distinct, lambda a, i: F.transform(
        F.slice(distinct, i + 2, F.greatest(F.size(distinct) - i - 1, F.lit(0))),
        lambda b: F.struct(a.alias("commodity1"), b.alias("commodity2")))))


def top_commodity_pairs(items: DataFrame, k: int = 10) -> DataFrame:
    """The k commodity pairs found together in the most baskets (each basket once per pair)."""
    pairs = items.select(F.explode(_pairs("items")).alias("p")).select("p.*")
    counts = pairs.groupBy("commodity1", "commodity2").agg(F.count(F.lit(1)).alias("baskets"))
    order = [F.col("baskets").desc(), F.col("commodity1").asc(), F.col("commodity2").asc()]
    return rank_rows(counts.orderBy(*order).limit(int(k)), order) \
        .select("rank", "commodity1", "commodity2", "baskets")


def top_commodities(items: DataFrame, k: int = 10) -> DataFrame:
    """The k commodities on the most lines of the baskets (repeats counted)."""
    counts = items.select(F.explode("items").alias("commodity")).groupBy("commodity") \
        .agg(F.count(F.lit(1)).alias("lines"))
    order = [F.col("lines").desc(), F.col("commodity").asc()]
    return rank_rows(counts.orderBy(*order).limit(int(k)), order).select("rank", "commodity", "lines")


def basket_commodities(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every basket's commodities with their number of lines; NULL for lines without a commodity."""
    return attach_commodity(lines, products).where(F.col("basket_num").isNotNull()) \
        .groupBy("basket_num", "commodity").agg(F.count(F.lit(1)).alias("lines"))


def basket_contents(commodities: DataFrame) -> DataFrame:
    """Each basket's distinct commodities as a sorted list, which the vocabulary bounds."""
    return commodities.groupBy("basket_num").agg(F.array_sort(F.collect_list("commodity")).alias("items"))


def commodity_cooccurrence(commodities: DataFrame, contents: DataFrame) -> DataFrame:
    """Baskets holding each commodity (paired with itself) and each pair of commodities."""
    single = commodities.where(F.col("commodity").isNotNull()).groupBy("commodity").agg(
        F.count(F.lit(1)).alias("baskets"), F.sum("lines").alias("lines"))
    pairs = contents.select(F.explode(_pairs("items")).alias("p")).groupBy("p.commodity1", "p.commodity2").agg(
        F.count(F.lit(1)).alias("baskets"), F.lit(None).cast("long").alias("lines"))
    return single.select(F.col("commodity").alias("commodity1"), F.col("commodity").alias("commodity2"),
                         "baskets", "lines").unionByName(pairs)


def commodity_vocabulary(items: DataFrame) -> DataFrame:
    """Distinct commodities of the baskets with 0-based positions in code-point order."""
    distinct = items.select(F.explode("items").alias("commodity")).distinct()
    return distinct.withColumn("position", (F.row_number().over(Window.orderBy("commodity")) - 1).cast("int")) \
        .select("position", "commodity")


def vocabulary_list(vocabulary: DataFrame) -> list[str]:
    """The vocabulary as a Python list in position order (bounded by the catalog's commodities)."""
    return [r.commodity for r in vocabulary.orderBy("position").collect()]


def encode_baskets(items: DataFrame, vocabulary: list[str]) -> DataFrame:
    """0/1 membership per vocabulary position for each basket."""
    membership = F.array(*[F.array_contains("items", c).cast("int") for c in vocabulary]) \
        if vocabulary else F.array().cast("array<int>")
    return items.select("basket_num", membership.alias("membership"))


def split_baskets(baskets: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Exact seeded train/test split of basket numbers."""
    return random_split(baskets.select("basket_num"), "basket_num", test_fraction, seed)
