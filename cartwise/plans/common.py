"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwise.session import dataset_folder
from cartwise.sources.export import export_json_records
from cartwise.sources.tables import read_table

DEFAULT = "default"


def tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """The named tables of a data set."""
    return [read_table(spark, root, n) for n in names]


def with_export(spark: SparkSession, root: str, df: DataFrame, name: str,
                export_path: str | None) -> DataFrame:
    """Export ``df`` as JSON records and return it (cached, so the export is reused).

    ``export_path`` of ``"default"`` writes under the shared work folder; ``None`` skips.
    """
    if export_path is None:
        return df
    path = dataset_folder(spark, root, f"exports/{name}") if export_path == DEFAULT else export_path
    df = df.cache()
    export_json_records(df, path)
    return df
