"""Session settings and the shared work folder.

Jobs that store models, checkpoints or intermediate tables write them under one
shared folder.  On a cluster that folder is the one named by
``spark.checkpoint.dir`` (a distributed file system path); it is read from the
session and never replaced.  Local sessions without the setting use a folder under
the SQL warehouse; a cluster without it is an error, since its machines would each
write to a disk of their own.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on, applied by ``build_session``.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streams remember every basket; this store keeps them on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "cartwise",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``shuffle_partitions`` defaults to the session's own setting; adaptive execution
    merges small partitions but never adds any, so it should suit the largest shuffle.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored models, checkpoints and job tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_cartwise"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable; keeps a directory that is already set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = work_root(spark) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def dataset_folder(spark: SparkSession, root: str, purpose: str) -> str:
    """The folder under the work root for artifacts derived from the data set at ``root``.

    It depends on the data set's path alone, so models, merged tables and loaded
    batches are found again after new data has arrived.  Training jobs replace a
    stored model; scoring jobs only read it.
    """
    tag = hashlib.md5(root.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/cartwise/{tag}/{purpose}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used ahead of iterative work (model fitting, repeated passes) so a lost
    executor recomputes from the checkpoint, not from the raw scan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
