"""Micro-batch outputs that may be written again after a restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwise.sources.dataset_store import file_system

# Folder keys of the per-micro-batch output folders, and of the groups of such folders in result tables.
PART, SINCE = "micro_batch", "since"
# Micro-batches after which a result table is written as a whole again.
MERGE_EVERY = 20


def write_batch(df: DataFrame, table: str, batch_id: int, *folders: str) -> None:
    """The rows of one micro-batch under ``<table>/micro_batch=<id>``; a repeated batch replaces itself.

    ``folders`` are columns with few values that get a folder each, so that readers can skip the others.
    """
    df.write.mode("overwrite").partitionBy(*folders).parquet(f"{table.rstrip('/')}/{PART}={int(batch_id)}")


def read_batches(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
    """All rows written so far (without the batch column)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table).drop(PART)


def _newest(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, PART)]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), PART).alias("row"))
    return newest.select(*keys, "row.*")


def write_changes(df: DataFrame, table: str, batch_id: int, *keys: str) -> None:
    """Merge the rows that a micro-batch changed into a result table with one row per key.

    Most batches add their rows only.  Every ``MERGE_EVERY`` batches the whole table is
    written with them, and readers need nothing older, so reading does not slow down with
    the age of the stream.  Older folders stay until their owner removes them.
    """
    since = batch_id - batch_id % MERGE_EVERY
    if batch_id == since > 0:
        earlier = df.sparkSession.read.parquet(f"{table}/{SINCE}={since - MERGE_EVERY}")
        df = _newest(earlier.unionByName(df.withColumn(PART, F.lit(batch_id))), keys)
    write_batch(df, f"{table}/{SINCE}={since}", batch_id)


def read_newest(spark: SparkSession, table: str, *keys: str) -> DataFrame:
    """The current row of every key of a table written by :func:`write_changes`."""
    fs, root = file_system(spark, table)
    path = spark._jvm.org.apache.hadoop.fs.Path
    begun = [int(s.getPath().getName().partition("=")[2]) for s in fs.listStatus(root)
             if s.getPath().getName().startswith(f"{SINCE}=")]
    # The whole table may still be on its way to the newest folder.
    whole = [n for n in begun if fs.exists(path(f"{table}/{SINCE}={n}/{PART}={n}/_SUCCESS"))]
    return _newest(spark.read.parquet(f"{table}/{SINCE}={max(whole)}"), keys)
