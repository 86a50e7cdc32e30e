"""Table profiling: row count and, per column, its type and non-null count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column; a single scan computes every count."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    per_column = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 F.col(f"c{i}").alias("non_null_count"))
        for i, c in enumerate(df.columns)]))
    return counts.select(F.lit(table_name).alias("table_name"), "__rows", per_column.alias("p")).select(
        "table_name", "p.column_name", "p.position", "p.data_type",
        F.col("__rows").alias("row_count"), "p.non_null_count")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Profiles of several tables, unioned."""
    return reduce(DataFrame.unionByName, [profile_table(df, name) for name, df in tables.items()])
