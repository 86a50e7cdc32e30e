"""Relational database tables over JDBC.

``overwrite_table`` empties a table and inserts rows while keeping the table's
definition (``truncate``), in parallel batches from every partition.
``scan_table`` reads a table whole, split into parallel range reads on a
numeric column.  Neither is atomic across tables; use a versioned store for
all-or-nothing replacement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def overwrite_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                    batch_size: int = 10_000) -> None:
    """Replace the rows of ``table``; its columns, types and constraints stay as defined."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("truncate", "true").option("batchsize", batch_size)
     .options(**(properties or {})).mode("overwrite").save())


def scan_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
               num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a whole table; with a numeric ``partition_column`` the read is split into ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if partition_column:
        bounds = (spark.read.format("jdbc").option("url", url).options(**(properties or {}))
                  .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                   f"FROM {table}").load().first())
        if bounds and bounds["lo"] is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", int(bounds["lo"])).option("upperBound", int(bounds["hi"]) + 1)
                      .option("numPartitions", num_partitions))
    return reader.load()


def sync_tables(spark: SparkSession, tables: dict[str, DataFrame], url: str, properties: dict | None = None,
                partition_columns: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """Overwrite each table in the database, then read each back whole."""
    for name, df in tables.items():
        overwrite_table(df, url, name, properties)
    keys = partition_columns or {}
    return {name: scan_table(spark, url, name, keys.get(name), properties=properties) for name in tables}
