"""JSON record export: one object per row, keyed by column name, NULLs written."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_json_records(df: DataFrame, path: str) -> str:
    """Write ``df`` as JSON lines under ``path`` (replacing it), keeping NULL fields."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return path
