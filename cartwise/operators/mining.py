"""Frequent commodity sets and association rules.

Each commodity's baskets are held as bits, so a set of commodities is counted by combining
a few bitmaps.  Sets grow by one commodity at a time, and only from frequent ones.  How many
there are depends on the catalog and the least support, not on the number of baskets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.operators.joins import attach_commodity

SET_SCHEMA = "items array<string>, size int, baskets bigint, support double"
# Sets whose bitmaps are combined at once.
AT_ONCE = 4096


def basket_sets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each basket's distinct non-null commodities; baskets with none are left out."""
    with_c = attach_commodity(lines, products).where(
        F.col("basket_num").isNotNull() & F.col("commodity").isNotNull())
    return with_c.groupBy("basket_num").agg(F.array_sort(F.collect_set("commodity")).alias("items"))


def basket_bitmaps(sets: DataFrame) -> DataFrame:
    """Blocks of ``baskets`` baskets: their ``items``, in how many each occurs, and a bitmap of these for each."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = batch["items"].reset_index(drop=True).explode()
                codes, items = pd.factorize(rows)
                held = np.zeros((len(items), len(batch)), bool)
                held[codes, rows.index] = True
                yield pd.DataFrame({"baskets": [len(batch)], "items": [list(items)], "counts": [held.sum(axis=1)],
                                    "bits": [np.packbits(held, axis=1).tobytes()]})

    return sets.select("items").mapInPandas(pack, "baskets long, items array<string>, counts array<long>, bits binary")


def _count_sets(blocks: DataFrame, items: list[str], sets: list[tuple[int, ...]]) -> dict[tuple[int, ...], int]:
    """In how many baskets each of ``sets`` (positions in ``items``) is found."""
    wanted = np.array(sets)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for own, bits in zip(batch["items"], batch["bits"]):
                held = np.frombuffer(bits, np.uint8).reshape(len(own), -1)
                # The last row stands for items that the block doesn't have.
                held = np.vstack([held, np.zeros_like(held[:1])])
                place = {item: i for i, item in enumerate(own)}
                rows = np.array([place.get(item, len(own)) for item in items])[wanted]
                for start in range(0, len(rows), AT_ONCE):
                    part = rows[start:start + AT_ONCE]
                    together = held[part[:, 0]]
                    for column in part.T[1:]:
                        together &= held[column]
                    totals[start:start + AT_ONCE] += np.bitwise_count(together).sum(axis=1, dtype=np.int64)
        yield pd.DataFrame({"position": np.arange(len(wanted)), "n": totals})

    counted = blocks.select("items", "bits").mapInPandas(count, "position long, n long").groupBy("position").agg(F.sum("n"))
    return {sets[position]: n for position, n in counted.collect()}


def _one_longer(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The sets with one more item all of whose parts are among ``sets``."""
    known, longer = set(sets), []
    for start, group in groupby(sorted(sets), key=lambda items: items[:-1]):
        for pair in combinations([items[-1] for items in group], 2):
            if all((*start[:i], *start[i + 1:], *pair) in known for i in range(len(start))):
                longer.append((*start, *pair))
    return longer


def frequent_commodity_sets(sets: DataFrame, min_support: float = 0.02) -> DataFrame:
    """All commodity sets in at least ``min_support`` of the baskets, with counts and support."""
    blocks = basket_bitmaps(sets).persist()
    n = blocks.agg(F.sum("baskets")).first()[0] or 0
    least = max(1, math.ceil(min_support * n))
    single = blocks.select(F.explode(F.arrays_zip("items", "counts")).alias("c")).groupBy("c.items") \
        .agg(F.sum("c.counts").alias("n")).where(F.col("n") >= least).collect()
    items = sorted(r["items"] for r in single)
    counts = {r["items"]: r["n"] for r in single}
    level = {(i,): counts[item] for i, item in enumerate(items)}
    found = []
    while level:
        found += [([items[i] for i in chosen], len(chosen), k, k / n) for chosen, k in level.items()]
        longer = _one_longer(list(level))
        level = {chosen: k for chosen, k in _count_sets(blocks, items, longer).items() if k >= least} if longer else {}
    blocks.unpersist()
    return sets.sparkSession.createDataFrame(found, SET_SCHEMA)


def association_rules(sets: DataFrame, min_support: float = 0.02, min_confidence: float = 0.2) -> DataFrame:
    """Rules S\\{y} -> y over the frequent sets with support, confidence and lift."""
    frequent = frequent_commodity_sets(sets, min_support)
    rules = frequent.where("size > 1").select("items", "baskets", "support", F.explode("items").alias("consequent")) \
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    given = frequent.select(F.col("items").alias("antecedent"), F.col("baskets").alias("given"))
    alone = frequent.where("size = 1").select(F.col("items")[0].alias("consequent"), F.col("support").alias("alone"))
    return rules.join(given, "antecedent").join(alone, "consequent") \
        .withColumn("confidence", F.col("baskets") / F.col("given")).where(F.col("confidence") >= min_confidence) \
        .select("antecedent", "consequent", "support", "confidence", (F.col("confidence") / F.col("alone")).alias("lift"))
