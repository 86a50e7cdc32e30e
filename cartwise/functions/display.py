"""Display formats used by the household explorer and the weekly charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def short_date(col: Column | str) -> Column:
    """``Aug 5, 2020``: short month, unpadded day, comma, four-digit year."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "MMM d, yyyy")


def money_text(col: Column | str) -> Column:
    """``$12.50``; the sign follows the dollar sign (``$-1.50``); NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("$"), F.round(c.cast("decimal(25,4)"), 2).cast("decimal(25,2)").cast("string"))


def week_key(year: Column | str, week: Column | str) -> Column:
    """``2019-W05``: year, ``-W`` and the week number padded to two digits."""
    y = F.col(year) if isinstance(year, str) else year
    w = F.col(week) if isinstance(week, str) else week
    return F.format_string("%d-W%02d", y, w)
