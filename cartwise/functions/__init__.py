"""Column expressions shared by the jobs.  All run inside the JVM (no Python UDFs)."""

from cartwise.functions.text import clean_text, clean_columns, NULL_TOKENS
from cartwise.functions.dates import parse_purchase_date, PURCHASE_DATE_FORMATS
from cartwise.functions.keys import seeded_hash
from cartwise.functions.display import money_text, short_date, week_key

__all__ = [
    "clean_text", "clean_columns", "NULL_TOKENS",
    "parse_purchase_date", "PURCHASE_DATE_FORMATS",
    "seeded_hash", "money_text", "short_date", "week_key",
]
