"""Standardisation with training statistics: (x - mean) / scale.

The mean and population deviation are fitted on training rows only; a
deviation of 0 becomes scale 1.  The statistics are a handful of numbers, so
they are applied as literals (constant-folded by Catalyst, no join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def fit_scaler(train: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Per feature (mean, scale) over the given rows, NULL counted as 0."""
    exprs = []
    for f in features:
        x = F.coalesce(F.col(f).cast("double"), F.lit(0.0))
        exprs += [F.avg(x).alias(f"m_{f}"), F.stddev_pop(x).alias(f"s_{f}")]
    row = train.agg(*exprs).first()
    stats = {}
    for f in features:
        mean = row[f"m_{f}"] or 0.0
        sd = row[f"s_{f}"]
        stats[f] = (float(mean), float(sd) if sd else 1.0)
    return stats


def apply_scaler(df: DataFrame, stats: dict[str, tuple[float, float]], prefix: str = "z_",
                 keep: list[str] | None = None) -> DataFrame:
    """Add ``<prefix><feature>`` z values; NULL features are 0 first."""
    z = {f"{prefix}{f}": (F.coalesce(F.col(f).cast("double"), F.lit(0.0)) - F.lit(m)) / F.lit(s)
         for f, (m, s) in stats.items()}
    cols = keep if keep is not None else df.columns
    return df.select(*cols, *[c.alias(n) for n, c in z.items()])


def unstandardize(df: DataFrame, stats: dict[str, tuple[float, float]], prefix: str = "z_",
                  keep: list[str] | None = None) -> DataFrame:
    """Map z values back to raw units: z * scale + mean, named as the feature."""
    cols = keep if keep is not None else []
    return df.select(*cols, *[(F.col(f"{prefix}{f}") * F.lit(s) + F.lit(m)).alias(f)
                              for f, (m, s) in stats.items()])


def stats_frame(spark: SparkSession, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """The statistics as a table (feature, position, mean, scale) for storage."""
    rows = [(f, i, m, s) for i, (f, (m, s)) in enumerate(stats.items())]
    return spark.createDataFrame(rows, "feature string, position int, mean double, scale double")


def stats_from_frame(df: DataFrame) -> dict[str, tuple[float, float]]:
    return {r.feature: (r.mean, r.scale) for r in df.orderBy("position").collect()}
