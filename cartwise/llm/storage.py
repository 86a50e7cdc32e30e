"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cartwise.session import work_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder name that no other run uses, under the shared work folder."""
    return f"{work_root(spark)}/cartwise-llm/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps survive lost executors.

    ``options`` are Spark's options for writing Parquet.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path, **options)
    return df.sparkSession.read.schema(df.schema).parquet(path)
