"""Cleaning of raw text values.

Feeds deliver padded strings and spell missing values as text.  A value is
trimmed of surrounding spaces; afterwards the empty string and the tokens below
(compared without regard to case) mean "no value".  Case is otherwise kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text spellings of a missing value, compared in lower case after trimming.
NULL_TOKENS = ("", "null", "na")


def clean_text(col: Column | str) -> Column:
    """Trim a string and map empty and null tokens to SQL NULL."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(c)
    return F.when(F.lower(trimmed).isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(trimmed)


def clean_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Apply :func:`clean_text` to the named string columns, in place."""
    return df.withColumns({c: clean_text(c) for c in columns})


def strip_column_names(df: DataFrame) -> DataFrame:
    """Trim whitespace around column names; values are untouched."""
    return df.toDF(*[c.strip() for c in df.columns])
