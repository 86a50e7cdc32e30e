"""Streaming jobs over the purchase-line feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwise.operators import cleaning as C
from cartwise.operators.features import dated_lines
from cartwise.streaming import sinks

QUARANTINE_SCHEMA = ("basket_num bigint, hshd_num bigint, product_num bigint, purchase_raw string, "
                     "loaded_at timestamp, reasons array<string>")


def line_stream(spark: SparkSession, landing: str, schema, max_files: int | None = None) -> DataFrame:
    """The landing folder as a stream of purchase lines, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(landing)


def _run(df: DataFrame, handler, checkpoint: str, name: str, mode: str = "append",
         state_partitions: int | None = None) -> StreamingQuery:
    writer = (df.writeStream.queryName(name).foreachBatch(handler).outputMode(mode)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    # A stream keeps the settings it was started with.
    conf, key = df.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(key)
    try:
        conf.set(key, str(state_partitions or before))
        query = writer.start()
    finally:
        conf.set(key, before)
    query.awaitTermination()
    return query


def clean_lines_stream(spark: SparkSession, landing: str, schema, households: DataFrame, products: DataFrame,
                       out_dir: str, checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Clean arriving lines into ``<out>/clean`` and hold failing ones in ``<out>/quarantine``.

    Every row is kept (late lines included); the dimension keys used for
    validation are read once per micro-batch from the given tables.
    """
    clean_table, quarantine_table = f"{out_dir}/clean", f"{out_dir}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Reading the files again costs less than keeping a large batch in memory.
        sinks.write_batch(C.clean_purchase_lines(batch), clean_table, batch_id)
        unknown = C.unknown_households(batch, households)
        sinks.write_batch(C.quarantine_purchase_lines(batch, households, products, unknown), quarantine_table, batch_id)
        unknown.unpersist()

    return _run(line_stream(spark, landing, schema, max_files), handle, checkpoint, "clean_lines")


def with_first_baskets(lines: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """The lines (``line`` = 1), and one row with ``basket`` = 1 when a key's basket is first seen.

    Spark's streaming state remembers the baskets.  There is no watermark: late lines
    still count for their key, so no basket is ever forgotten.
    """
    firsts = lines.select(*keys, "basket_num").dropDuplicates().select(
        *keys, F.lit(0).alias("line"), F.lit(1).alias("basket"))
    return lines.select(*keys, *measures, F.lit(1).alias("line"), F.lit(0).alias("basket")) \
        .unionByName(firsts, allowMissingColumns=True)


def _run_totals(totals: DataFrame, keys: list[str], table: str, checkpoint: str, name: str,
                state_partitions: int | None) -> StreamingQuery:
    """Merge the keys that each micro-batch changes, with their new totals, into the result table.

    Every micro-batch saves each of the ``state_partitions``, so there should be no more than the
    baskets need; the session's shuffle partitions by default.  The first run decides for good.
    """
    return _run(totals, lambda batch, batch_id: sinks.write_changes(batch, table, batch_id, *keys), checkpoint, name,
                "update", state_partitions)


def weekly_spend_stream(spark: SparkSession, landing: str, schema, out_dir: str, checkpoint: str,
                        max_files: int | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Running spend, units, lines and distinct baskets per stored (year, week) in ``<out>/totals``.

    Read the table with :func:`cartwise.streaming.sinks.read_newest`.
    """
    lines = line_stream(spark, landing, schema, max_files).where("year is not null and week_num is not null")
    totals = with_first_baskets(lines, ["year", "week_num"], ["spend", "units"]).groupBy("year", "week_num").agg(
        F.sum("spend").cast("decimal(25,4)").alias("total_spend"), F.sum("units").alias("total_units"),
        F.sum("line").alias("lines"), F.sum("basket").alias("baskets"))
    return _run_totals(totals, ["year", "week_num"], f"{out_dir}/totals", checkpoint, "weekly_spend", state_partitions)


def household_activity_stream(spark: SparkSession, landing: str, schema, out_dir: str, checkpoint: str,
                              max_files: int | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Lifetime activity per household in ``<out>/households``, updated as lines arrive.

    Read the table with :func:`cartwise.streaming.sinks.read_newest`.
    """
    lines = dated_lines(line_stream(spark, landing, schema, max_files)).where("hshd_num is not null") \
        .withColumn("spend", F.coalesce("spend", F.lit(0).cast("decimal(15,4)")))
    activity = with_first_baskets(lines, ["hshd_num"], ["spend", "purchase_date"]).groupBy("hshd_num").agg(
        F.sum("spend").cast("decimal(25,4)").alias("spend_lifetime"), F.sum("basket").alias("transactions_lifetime"),
        F.sum("line").alias("lines"), F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"))
    return _run_totals(activity, ["hshd_num"], f"{out_dir}/households", checkpoint, "household_activity",
                       state_partitions)
