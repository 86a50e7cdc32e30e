"""Purchase-date parsing.

The feed writes the purchase date as text in a few layouts.  Each layout is
tried in turn on the trimmed text; an impossible date (``2019-02-30``) or any
other text gives NULL and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts, tried in this order: ISO date, ISO timestamp (date part),
# day-abbreviated month-two digit year (month in any case, year 2000 + yy),
# US month/day/year.
PURCHASE_DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "dd-MMM-yy", "M/d/yyyy")


def parse_purchase_date(col: Column | str, formats: tuple[str, ...] = PURCHASE_DATE_FORMATS) -> Column:
    """Parse a text date with the first matching layout; NULL when none matches.

    For the default layouts the text's shape (a slash, or its length) selects
    the one layout that could match, so each value is parsed once; any other
    list of layouts is tried in order.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(c)
    if tuple(formats) != PURCHASE_DATE_FORMATS:
        return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])
    n = F.length(text)
    return (F.when(F.instr(text, "/") > 0, F.try_to_date(text, "M/d/yyyy"))
            .when(n == 10, F.try_to_date(text, "yyyy-MM-dd"))
            .when(n == 19, F.try_to_date(text, "yyyy-MM-dd HH:mm:ss"))
            .when(n == 9, F.try_to_date(text, "dd-MMM-yy")))


def parse_purchase_date_any(col: Column | str, formats: tuple[str, ...] = PURCHASE_DATE_FORMATS) -> Column:
    """Reference form: every layout tried in order (used to check the shape dispatch)."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(c)
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])
