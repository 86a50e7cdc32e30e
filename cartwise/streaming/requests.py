"""Streaming jobs over request logs and uploaded files."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwise.operators import features as FE
from cartwise.operators.models import score_whatif
from cartwise.sources import uploads as U
from cartwise.streaming import sinks

# Folders that uploaded files are dealt to.
BUCKETS = 64


def _stream(spark: SparkSession, landing: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(landing)


def _run(df: DataFrame, handler, checkpoint: str, name: str) -> StreamingQuery:
    query = (df.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def score_requests_stream(spark: SparkSession, landing: str, schema, model: PipelineModel, out_dir: str,
                          checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Score arriving what-if requests with one model loaded before the stream starts.

    Valid requests go to ``<out>/scores``, invalid payloads to ``<out>/quarantine``;
    both are written per micro-batch, so each request is scored exactly once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        inputs = FE.whatif_features(batch).cache()
        sinks.write_batch(score_whatif(model, inputs), f"{out_dir}/scores", batch_id)
        sinks.write_batch(batch.join(inputs.where(~F.col("valid")).select("request_id"), "request_id", "left_semi"),
                          f"{out_dir}/quarantine", batch_id)
        inputs.unpersist()

    return _run(_stream(spark, landing, schema, max_files), handle, checkpoint, "score_requests")


def upload_batches_stream(spark: SparkSession, landing: str, schema, out_dir: str, store_path: str,
                          checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Collect uploaded files as they arrive and load each batch once all its files are valid.

    Only the batches that a micro-batch adds files to are checked again.  Collected files lie
    in ``BUCKETS`` folders by batch, and only the folders of those batches are read.  Outcomes go
    to ``<out>/outcomes`` (see :func:`cartwise.streaming.sinks.read_newest`), and the newest
    accepted batch replaces the stored tables unless it is the one already loaded.
    """
    files_table, outcomes_table = f"{out_dir}/files", f"{out_dir}/outcomes"

    def bucket(upload):
        return F.pmod(F.xxhash64(upload), F.lit(BUCKETS)).cast("int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.withColumn("bucket", bucket("batch_id"))
        sinks.write_batch(arrived, files_table, batch_id, "bucket")
        files = sinks.read_batches(spark, files_table, arrived.schema)
        touched = arrived.select("bucket", "batch_id").distinct()
        folders = [row["bucket"] for row in touched.select("bucket").distinct().collect()]
        again = files.where(F.col("bucket").isin(folders)).join(touched, ["bucket", "batch_id"], "left_semi")
        sinks.write_changes(U.batch_outcomes(again), outcomes_table, batch_id, "batch_id")
        best = U.newest_accepted(sinks.read_newest(spark, outcomes_table, "batch_id"))
        if best is not None:
            own = bucket(F.lit(best["batch_id"]).cast(arrived.schema["batch_id"].dataType))
            U.load_batch(spark, files.where(F.col("bucket") == own), best["batch_id"], store_path)

    return _run(_stream(spark, landing, schema, max_files), handle, checkpoint, "upload_batches")
