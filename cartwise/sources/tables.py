"""Stored tables.

A data set is a folder holding one Parquet table per name (``<root>/<name>.parquet``).
Readers never infer or cast: the stored schema is authoritative, and cleaning
happens in :mod:`cartwise.operators.cleaning`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.functions.text import strip_column_names

# The domain tables of a data set.
TABLE_NAMES = (
    "purchase_lines", "households", "products", "upload_files",
    "churn_requests", "recommend_requests", "explain_requests",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; column names are trimmed, values are untouched."""
    return strip_column_names(spark.read.parquet(table_path(root, name)))
