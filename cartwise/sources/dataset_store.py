"""Versioned table sets with completion markers.

A store is a folder of versions.  Writing a version puts every table of the set
under ``<store>/v<sequence>/<table>`` and only then writes the marker file
``<store>/v<sequence>/_COMPLETE``.  Readers take the newest version that has a
marker, so a failed or partial write is never seen and the previous version
stays readable.  The file system is reached through Hadoop's API, so the same
code works on local disk, HDFS or object stores.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMPLETE"


def file_system(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def completed_versions(spark: SparkSession, store: str) -> list[str]:
    """Names of the completed versions in ascending order."""
    fs, root = file_system(spark, store)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and fs.exists(
                spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)):
            out.append(name)
    return sorted(out)


def latest_version(spark: SparkSession, store: str) -> str | None:
    versions = completed_versions(spark, store)
    return versions[-1] if versions else None


def write_version(spark: SparkSession, store: str, tables: dict[str, DataFrame],
                  meta: str = "") -> str:
    """Write all tables as one new version; the marker is written last."""
    existing = completed_versions(spark, store)
    seq = int(existing[-1][1:].split("_")[0]) + 1 if existing else 1
    name = f"v{seq:08d}_{int(time.time() * 1000)}"
    base = f"{store.rstrip('/')}/{name}"
    for table, df in tables.items():
        df.write.mode("overwrite").parquet(f"{base}/{table}")
    fs, _ = file_system(spark, base)
    stream = fs.create(spark._jvm.org.apache.hadoop.fs.Path(f"{base}/{MARKER}"), True)
    stream.write(bytearray(meta.encode("utf-8")))
    stream.close()
    return name


def read_marker(spark: SparkSession, store: str, version: str) -> str:
    fs, path = file_system(spark, f"{store.rstrip('/')}/{version}/{MARKER}")
    stream = fs.open(path)
    try:
        buf = spark._jvm.java.io.ByteArrayOutputStream()
        spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, buf, 4096, False)
        data = bytes(buf.toByteArray())
    finally:
        stream.close()
    return data.decode("utf-8")


def read_current(spark: SparkSession, store: str, table: str) -> DataFrame | None:
    """The table of the newest completed version, or None when there is none."""
    version = latest_version(spark, store)
    if version is None:
        return None
    return spark.read.parquet(f"{store.rstrip('/')}/{version}/{table}")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))
