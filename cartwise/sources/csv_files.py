"""CSV files on storage: an inferring reader and a strict positional reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwise.functions.csvtext import DECIMAL_PATTERN
from cartwise.functions.text import NULL_TOKENS, strip_column_names

# Numbers may have an exponent, but no letter for their type, which Spark's own cast would accept.
NUMBER_PATTERN = DECIMAL_PATTERN.removesuffix("$") + "([eE][+-]?[0-9]+)?$"


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header and inferred types; padded names and values are trimmed.

    Values are read as text first so that every null token maps to NULL before
    the types are inferred from the cleaned values.
    """
    raw = strip_column_names(spark.read.option("header", True).option("escape", '"').csv(path))
    cleaned = raw.select(*[F.when(F.lower(F.trim(F.col(f"`{c}`"))).isin(*NULL_TOKENS), None)
                           .otherwise(F.trim(F.col(f"`{c}`"))).alias(c) for c in raw.columns])
    types = _infer_types(cleaned)
    return cleaned.select(*[F.col(f"`{c}`").try_cast(t).alias(c) for c, t in types.items()])


def _infer_types(df: DataFrame) -> dict[str, str]:
    """Per column the narrowest of bigint, double, date, timestamp, string that fits every value."""
    checks = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        checks += [F.bool_and(col.isNull() | col.rlike(r"^[+-]?[0-9]+$") & col.try_cast("bigint").isNotNull())
                   .alias(f"{c}\u0001int"),
                   F.bool_and(col.isNull() | col.rlike(NUMBER_PATTERN)).alias(f"{c}\u0001dbl"),
                   F.bool_and(col.isNull() | F.try_to_date(col, "yyyy-MM-dd").isNotNull()).alias(f"{c}\u0001date")]
    row = df.agg(*checks).first()
    out = {}
    for c in df.columns:
        if row[f"{c}\u0001int"]:
            out[c] = "bigint"
        elif row[f"{c}\u0001dbl"]:
            out[c] = "double"
        elif row[f"{c}\u0001date"]:
            out[c] = "date"
        else:
            out[c] = "string"
    return out


def read_csv_positional(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Strict read: the first record is a header, fields bind by position, any bad record fails.

    Whitespace around values is ignored and empty fields are NULL.  Every column
    is materialised once (a count over all columns), because a pruned read would
    not see surplus fields or unparsable values.
    """
    df = (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
          .option("escape", '"').option("ignoreLeadingWhiteSpace", True)
          .option("ignoreTrailingWhiteSpace", True).option("enforceSchema", True).csv(path))
    df.select(F.hash(*[F.col(f"`{c}`") for c in df.columns]).alias("h")).agg(F.sum("h")).collect()
    return df
