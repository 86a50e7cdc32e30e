"""Global row positions and exact percentiles without a one-task sort.

Rows are range-partitioned by their order and stored, so that a row's partition
stays the same however often it is read.  Counting the rows of each partition
tells where it begins; numbering then happens within partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.session import cut_lineage


def with_positions(df: DataFrame, *keys: str) -> DataFrame:
    """Add ``position``, the row's 0-based place in the order of ``keys``.

    The keys together should be nearly unique: rows that agree in all of them share a task.
    """
    ranged = cut_lineage(df.repartitionByRange(*keys)).withColumn("_part", F.spark_partition_id())
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*keys))
    # One row per partition, so the starts are always a small table.
    return ranged.join(F.broadcast(starts), "_part") \
        .withColumn("position", F.col("_start") + within - 1).drop("_part", "_start")


def exact_percentiles_of(df: DataFrame, columns: list[str], key: str, shares: tuple[float, ...]) -> dict[str, list[float]]:
    """Percentiles of each column's non-null values, with linear interpolation between neighbours.

    All columns are ordered in one range-partitioned pass.  ``key`` tells rows with equal
    values apart, so a frequent value spreads over many tasks.
    """
    stacked = df.select(F.col(key).alias("key"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("column"), F.col(c).cast("double").alias("value")) for i, c in enumerate(columns)])).alias("of")) \
        .select("of.*", "key").where("value is not null")
    placed = with_positions(stacked, "column", "value", "key")
    begins = {r["column"]: (r["first"], r["n"]) for r in placed.groupBy("column").agg(
        F.min("position").alias("first"), F.count("*").alias("n")).collect()}
    if missing := [c for i, c in enumerate(columns) if i not in begins]:
        raise ValueError(f"no values of {', '.join(missing)}")
    places = {c: [begins[i][0] + share * (begins[i][1] - 1) for share in shares] for i, c in enumerate(columns)}
    wanted = {f(place) for own in places.values() for place in own for f in (math.floor, math.ceil)}
    at = {r["position"]: r["value"] for r in placed.where(F.col("position").isin(*wanted)).collect()}
    return {c: [at[math.floor(p)] + (p - math.floor(p)) * (at[math.ceil(p)] - at[math.floor(p)]) for p in own]
            for c, own in places.items()}


def exact_percentiles(df: DataFrame, column: str, key: str, shares: tuple[float, ...]) -> list[float]:
    """:func:`exact_percentiles_of` one column."""
    return exact_percentiles_of(df, [column], key, shares)[column]
