"""Seeded, exactly sized sampling and splitting.

Rows are ordered by the MD5 of ``'<seed>:<key>'`` (ties by key), so the result
depends only on the data.  Exact ranks are computed without a global sort on
one task: rows are counted per (stratum, hash prefix), the small count table
gives each prefix its offset, and rows are numbered only within their prefix.
The per-prefix numbering is a window partitioned by 65,536 prefixes per
stratum, so it spreads evenly however large the input grows.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.keys import seeded_hash

PREFIX_CHARS = 4


def hash_rank(df: DataFrame, key: str, seed: int, strata: str | None = None) -> DataFrame:
    """Add ``_h`` (the seeded hash) and ``_rank`` (1-based rank within the stratum)."""
    stratum = F.col(strata) if strata else F.lit(0)
    hashed = df.withColumn("_h", seeded_hash(key, seed)).withColumn("_stratum", stratum) \
        .withColumn("_prefix", F.substring("_h", 1, PREFIX_CHARS))
    counts = hashed.groupBy("_stratum", "_prefix").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.partitionBy("_stratum").orderBy("_prefix")
                                    .rowsBetween(Window.unboundedPreceding, -1))) \
        .select("_stratum", "_prefix", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_stratum", "_prefix").orderBy("_h", key)
    ranked = hashed.join(offsets, ["_stratum", "_prefix"], "inner") \
        .withColumn("_rank", F.col("_offset") + F.row_number().over(within))
    return ranked.drop("_prefix", "_offset", "_stratum")


def largest_remainder_quotas(class_counts: dict, fraction: float) -> dict:
    """Test places per class: floor shares, then one more each by largest remainder.

    The total is ceil(fraction * n); remainder ties go to the smaller label.
    """
    share = Fraction(str(fraction))  # floating-point remainders would break ties by rounding noise
    total = math.ceil(share * sum(class_counts.values()))
    quotas = {c: math.floor(share * k) for c, k in class_counts.items()}
    left = total - sum(quotas.values())
    order = sorted(class_counts, key=lambda c: (quotas[c] - share * class_counts[c], c))
    for c in order[:max(left, 0)]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, key: str, label: str, test_fraction: float = 0.4,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` ('train'/'test'): exact per-class test quotas, smallest hashes to test."""
    df = df.persist()
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    quotas = largest_remainder_quotas(counts, test_fraction)
    ranked = hash_rank(df, key, seed, strata=label)
    quota = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))]) if quotas else None
    is_test = F.col("_rank") <= quota[F.col(label)] if quota is not None else F.lit(False)
    return ranked.withColumn("split", F.when(is_test, "test").otherwise("train")).drop("_h", "_rank")


def random_split(df: DataFrame, key: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Unstratified exact split: the ceil(fraction * n) smallest hashes are the test part."""
    df = df.persist()
    n = df.count()
    quota = math.ceil(round(test_fraction * n, 9))
    ranked = hash_rank(df, key, seed)
    return ranked.withColumn("split", F.when(F.col("_rank") <= quota, "test").otherwise("train")) \
        .drop("_h", "_rank")


def sample_keys(df: DataFrame, key: str, n: int | None = 2000, seed: int = 42) -> DataFrame:
    """The first ``n`` distinct non-null keys in order of their seeded hash (all when None or fewer)."""
    ranked = hash_rank(df.select(key).where(F.col(key).isNotNull()).distinct(), key, seed)
    if n is not None:
        ranked = ranked.where(F.col("_rank") <= int(n))
    return ranked.select(key, F.col("_rank").cast("int").alias("sample_rank"))
