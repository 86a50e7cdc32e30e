"""Basket sampling, listing, counting, encoding and mining jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.operators import baskets as B
from cartwise.operators import mining as M
from cartwise.plans.common import DEFAULT, tables
from cartwise.plans.explore import ATTACH_COMMODITY_SQL
from cartwise.session import dataset_folder


def sampled_items(spark: SparkSession, root: str, n: int | None = 2000, seed: int = 42) -> DataFrame:
    lines, prod = tables(spark, root, "purchase_lines", "products")
    return B.basket_items(lines, prod, B.sample_baskets(lines, n, seed))


def sample_baskets(spark: SparkSession, root: str, n: int | None = 2000, seed: int = 42) -> DataFrame:
    """Seeded sample of distinct basket numbers."""
    (lines,) = tables(spark, root, "purchase_lines")
    return B.sample_baskets(lines, n, seed)


SAMPLE_BASKETS_SQL = """
SELECT basket_num, CAST(ROW_NUMBER() OVER (ORDER BY md5('42:' || basket_num), basket_num) AS INTEGER) AS sample_rank
FROM (SELECT DISTINCT basket_num FROM purchase_lines WHERE basket_num IS NOT NULL) b
QUALIFY sample_rank <= 2000"""

SAMPLED_ITEMS_SQL = f"""
WITH s AS ({SAMPLE_BASKETS_SQL}), c AS ({ATTACH_COMMODITY_SQL})
SELECT c.basket_num, list_sort(list(c.commodity) FILTER (WHERE c.commodity IS NOT NULL)) AS items,
       COUNT(*) AS lines
FROM c JOIN s ON c.basket_num = s.basket_num GROUP BY c.basket_num"""


def basket_items(spark: SparkSession, root: str, n: int | None = 2000) -> DataFrame:
    """Each sampled basket's sorted commodities (repeats kept) and line count."""
    return sampled_items(spark, root, n)


BASKET_ITEMS_SQL = SAMPLED_ITEMS_SQL


def top_commodity_pairs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The commodity pairs found together in the most sampled baskets."""
    return B.top_commodity_pairs(sampled_items(spark, root), k)


TOP_COMMODITY_PAIRS_SQL = f"""
WITH i AS ({SAMPLED_ITEMS_SQL}),
d AS (SELECT DISTINCT basket_num, unnest(items) AS c FROM i),
p AS (SELECT a.c AS commodity1, b.c AS commodity2, COUNT(*) AS baskets
      FROM d a JOIN d b ON a.basket_num = b.basket_num AND a.c < b.c GROUP BY 1, 2)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY baskets DESC, commodity1, commodity2) AS INTEGER) AS rank,
       commodity1, commodity2, baskets FROM p QUALIFY rank <= 10"""


def top_commodities(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The commodities on the most lines of the sampled baskets."""
    return B.top_commodities(sampled_items(spark, root), k)


TOP_COMMODITIES_SQL = f"""
WITH i AS ({SAMPLED_ITEMS_SQL}),
c AS (SELECT commodity, COUNT(*) AS lines FROM (SELECT unnest(items) AS commodity FROM i) x GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY lines DESC, commodity) AS INTEGER) AS rank, commodity, lines
FROM c QUALIFY rank <= 10"""


def commodity_vocabulary(spark: SparkSession, root: str, path: str = DEFAULT) -> DataFrame:
    """Positions of the commodities present in the sampled baskets, stored in ``path``, beside the basket models by default."""
    folder = dataset_folder(spark, root, "models/basket_vocabulary") if path == DEFAULT else path
    B.commodity_vocabulary(sampled_items(spark, root)).coalesce(1).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


COMMODITY_VOCABULARY_SQL = f"""
WITH i AS ({SAMPLED_ITEMS_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY commodity) - 1 AS INTEGER) AS position, commodity
FROM (SELECT DISTINCT unnest(items) AS commodity FROM i) x"""


def encode_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Each sampled basket as 0/1 membership over the commodity vocabulary."""
    items = sampled_items(spark, root).cache()
    vocab = B.vocabulary_list(B.commodity_vocabulary(items))
    return B.encode_baskets(items, vocab)


ENCODE_BASKETS_SQL = f"""
WITH i AS ({SAMPLED_ITEMS_SQL}), v AS ({COMMODITY_VOCABULARY_SQL})
SELECT i.basket_num, list(CASE WHEN list_contains(i.items, v.commodity) THEN 1 ELSE 0 END ORDER BY v.position)
       AS membership
FROM i, v GROUP BY i.basket_num"""


def split_baskets(spark: SparkSession, root: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Exact seeded 80/20 split of the sampled baskets."""
    (lines,) = tables(spark, root, "purchase_lines")
    return B.split_baskets(B.sample_baskets(lines), test_fraction, seed).select("basket_num", "split")


SPLIT_BASKETS_SQL = f"""
WITH s AS ({SAMPLE_BASKETS_SQL}), n AS (SELECT CEIL(COUNT(*) * 0.2) AS q FROM s)
SELECT basket_num, CASE WHEN ROW_NUMBER() OVER (ORDER BY md5('42:' || basket_num), basket_num) <= (SELECT q FROM n)
                        THEN 'test' ELSE 'train' END AS split FROM s"""


def frequent_commodity_sets(spark: SparkSession, root: str, min_support: float = 0.02) -> DataFrame:
    """All commodity sets bought together in at least ``min_support`` of the baskets."""
    lines, prod = tables(spark, root, "purchase_lines", "products")
    return M.frequent_commodity_sets(M.basket_sets(lines, prod), min_support)


def commodity_association_rules(spark: SparkSession, root: str, min_support: float = 0.02,
                                min_confidence: float = 0.2) -> DataFrame:
    """Association rules between commodities with support, confidence and lift."""
    lines, prod = tables(spark, root, "purchase_lines", "products")
    return M.association_rules(M.basket_sets(lines, prod), min_support, min_confidence)


def commodity_cooccurrence(spark: SparkSession, root: str, folder: str = DEFAULT) -> DataFrame:
    """How many of all baskets hold each commodity and each pair of commodities.

    Two tables are left in ``folder``: ``commodities``, with every basket's commodities and
    how often each occurs in it, and ``membership``, 0/1 per position of the vocabulary.
    """
    lines, prod = tables(spark, root, "purchase_lines", "products")
    path = dataset_folder(spark, root, "tables/all_baskets") if folder == DEFAULT else folder
    B.basket_commodities(lines, prod).write.mode("overwrite").parquet(f"{path}/commodities")
    commodities = spark.read.parquet(f"{path}/commodities")
    contents = B.basket_contents(commodities)
    known = commodities.where("commodity is not null").select("commodity").distinct()
    vocabulary = sorted(r["commodity"] for r in known.collect())  # bounded by the catalog
    B.encode_baskets(contents, vocabulary).write.mode("overwrite").parquet(f"{path}/membership")
    return B.commodity_cooccurrence(commodities, contents)


COMMODITY_COOCCURRENCE_SQL = f"""
WITH c AS (SELECT basket_num, commodity, COUNT(*) AS n FROM ({ATTACH_COMMODITY_SQL}) x
           WHERE commodity IS NOT NULL AND basket_num IS NOT NULL GROUP BY ALL)
SELECT a.commodity AS commodity1, b.commodity AS commodity2, COUNT(*) AS baskets,
       CAST(SUM(CASE WHEN a.commodity = b.commodity THEN a.n END) AS BIGINT) AS lines
FROM c a JOIN c b ON a.basket_num = b.basket_num AND a.commodity <= b.commodity GROUP BY 1, 2"""
