"""SQL text fragments shared by the SQL statements that state each job's result (DuckDB dialect)."""

from __future__ import annotations


def clean(col: str) -> str:
    """Trimmed text, with empty, 'null' and 'NA' (any case) as NULL."""
    return f"(CASE WHEN lower(trim({col})) IN ('', 'null', 'na') THEN NULL ELSE trim({col}) END)"


def purchase_date(col: str = "purchase_raw") -> str:
    """The purchase date parsed with the accepted layouts, in order."""
    t = f"trim({col})"
    return ("COALESCE("
            f"TRY_STRPTIME({t}, '%Y-%m-%d')::DATE, "
            f"TRY_STRPTIME({t}, '%Y-%m-%d %H:%M:%S')::DATE, "
            f"TRY_STRPTIME({t}, '%d-%b-%y')::DATE, "
            f"TRY_STRPTIME({t}, '%m/%d/%Y')::DATE)")


HOUSEHOLDS_CLEAN = f"""SELECT hshd_num, {clean('loyalty')} AS loyalty, {clean('age_range')} AS age_range,
       {clean('marital')} AS marital, {clean('income_range')} AS income_range,
       {clean('homeowner')} AS homeowner, {clean('hshd_composition')} AS hshd_composition,
       {clean('hh_size')} AS hh_size, children, updated_at
FROM households"""

PRODUCTS_CLEAN = f"""SELECT product_num, {clean('department')} AS department, {clean('commodity')} AS commodity
FROM products"""

LINES_CLEAN = f"""SELECT basket_num, hshd_num, {purchase_date()} AS purchase_date, product_num, spend, units,
       {clean('store_r')} AS store_r, week_num, year, loaded_at
FROM purchase_lines"""
