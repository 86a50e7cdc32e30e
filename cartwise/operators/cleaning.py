"""Cleaning of the raw feeds into typed, trimmed tables.

* purchase lines: parse the purchase date, clean the store region, keep every row;
* households: one current row per household out of its record versions;
* products: one row per product with a single department and commodity;
* quarantine: lines failing validation, with every reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.dates import parse_purchase_date
from cartwise.functions.text import clean_text

LINE_COLUMNS = ["basket_num", "hshd_num", "purchase_date", "product_num", "spend",
                "units", "store_r", "week_num", "year", "loaded_at"]
HOUSEHOLD_TEXT = ["loyalty", "age_range", "marital", "income_range", "homeowner",
                  "hshd_composition", "hh_size"]
HOUSEHOLD_ATTRS = HOUSEHOLD_TEXT + ["children"]


def clean_purchase_lines(lines: DataFrame) -> DataFrame:
    """Typed purchase lines: ``purchase_date`` replaces the raw text; one row per input row."""
    return lines.select(
        "basket_num", "hshd_num",
        parse_purchase_date("purchase_raw").alias("purchase_date"),
        "product_num", "spend", "units",
        clean_text("store_r").alias("store_r"),
        "week_num", "year", "loaded_at",
    )


def clean_households(households: DataFrame) -> DataFrame:
    """Every household row with cleaned text; versions and repeats are kept."""
    return households.select(
        "hshd_num", *[clean_text(c).alias(c) for c in HOUSEHOLD_TEXT], "children", "updated_at")


def clean_products(products: DataFrame) -> DataFrame:
    """Every product row with cleaned department and commodity; duplicates kept."""
    return products.select("product_num", clean_text("department").alias("department"),
                           clean_text("commodity").alias("commodity"))


def current_households(households: DataFrame) -> DataFrame:
    """One current row per household: the latest ``updated_at`` wins.

    Ties on the time go to the smallest attribute values (in column order, NULLs
    last).  The choice is a single ``min`` over an ordering struct, so it is a
    partial (map-side) aggregation with no window and no skew-prone sort.
    """
    cleaned = clean_households(households).where(F.col("hshd_num").isNotNull())
    order_fields = [(-F.unix_micros("updated_at")).alias("neg_updated")]
    for c in HOUSEHOLD_ATTRS:
        order_fields += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    best = cleaned.groupBy("hshd_num").agg(
        F.min(F.struct(*order_fields, F.col("updated_at").alias("updated_at"))).alias("best"),
        F.count(F.lit(1)).alias("versions"))
    return best.select("hshd_num", *[F.col(f"best.{c}").alias(c) for c in HOUSEHOLD_ATTRS],
                       F.col("best.updated_at").alias("updated_at"), "versions")


def current_products(products: DataFrame) -> DataFrame:
    """One row per product: greatest commodity (NULL lowest), then greatest department."""
    cleaned = clean_products(products).where(F.col("product_num").isNotNull())
    best = cleaned.groupBy("product_num").agg(
        F.max(F.struct(F.col("commodity").isNotNull().alias("has_c"), F.col("commodity"),
                       F.col("department").isNotNull().alias("has_d"), F.col("department"))).alias("best"),
        F.count(F.lit(1)).alias("rows"))
    return best.select("product_num", F.col("best.department").alias("department"),
                       F.col("best.commodity").alias("commodity"), "rows")


def product_commodity(products: DataFrame) -> DataFrame:
    """``(product_num, commodity)``: the greatest non-null cleaned commodity per product.

    The catalog is bounded (tens of thousands of products), so the result is a
    safe broadcast side for joins against the line feed.
    """
    return (clean_products(products).where(F.col("product_num").isNotNull())
            .groupBy("product_num").agg(F.max("commodity").alias("commodity")))


QUARANTINE_REASONS = ("bad_date", "no_household", "no_spend", "no_units",
                      "unknown_household", "unknown_product")


def unknown_households(lines: DataFrame, households: DataFrame) -> DataFrame:
    """The household numbers of ``lines`` that are not in ``households``, each once.

    They are found right away, so that Spark knows how few they are and sends them to the lines
    instead of shuffling every line to meet its household.  They stay in memory until released.
    """
    unknown = lines.select("hshd_num").where(F.col("hshd_num").isNotNull()).distinct() \
        .join(households.select("hshd_num"), "hshd_num", "left_anti").persist()
    unknown.count()
    return unknown


def flag_line_problems(lines: DataFrame, households: DataFrame, products: DataFrame,
                       unknown: DataFrame | None = None) -> DataFrame:
    """Add ``purchase_date`` and ``reasons`` (sorted distinct failure reasons) to every line.

    Callers that release the :func:`unknown_households` of ``lines`` themselves pass them as ``unknown``.
    """
    unknown = (unknown or unknown_households(lines, households)).withColumn("_unknown_hh", F.lit(True))
    prod_keys = products.select("product_num").where(F.col("product_num").isNotNull()).distinct() \
        .withColumn("_known_prod", F.lit(True))
    joined = (lines.withColumn("purchase_date", parse_purchase_date("purchase_raw"))
              .join(unknown, "hshd_num", "left")
              .join(F.broadcast(prod_keys), "product_num", "left"))
    checks = F.array(
        F.when(F.col("purchase_date").isNull(), F.lit("bad_date")),
        F.when(F.col("hshd_num").isNull(), F.lit("no_household")),
        F.when(F.col("spend").isNull(), F.lit("no_spend")),
        F.when(F.col("units").isNull(), F.lit("no_units")),
        F.when(F.col("_unknown_hh"), F.lit("unknown_household")),
        F.when(F.col("_known_prod").isNull(), F.lit("unknown_product")),
    )
    return joined.withColumn("reasons", F.array_sort(F.filter(checks, lambda x: x.isNotNull()))) \
        .drop("_unknown_hh", "_known_prod")


def quarantine_purchase_lines(lines: DataFrame, households: DataFrame, products: DataFrame,
                              unknown: DataFrame | None = None) -> DataFrame:
    """Lines with at least one failure reason, as delivered, plus the sorted reasons."""
    flagged = flag_line_problems(lines, households, products, unknown)
    return flagged.where(F.size("reasons") > 0).select(
        "basket_num", "hshd_num", "product_num", "purchase_raw", "loaded_at", "reasons")


def purchase_history(valid: DataFrame, households: DataFrame, products: DataFrame) -> DataFrame:
    """Valid lines without re-sent copies, with current household and product attributes.

    ``valid`` holds cleaned lines that passed every check.  Lines that agree in everything but
    the load time were sent again; those of the earliest load stay, each as often as it was
    in that load.  Copies are counted before they are compared, so a line that was sent very
    often does not gather in one task.  Then the lines of a household come together once, both
    to be compared and to get its attributes.
    """
    columns = [c for c in LINE_COLUMNS if c != "loaded_at"]
    loads = valid.groupBy(*columns, "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    first = loads.repartition("hshd_num").groupBy(*columns).agg(F.min(F.struct("loaded_at", "n")).alias("first"))
    lines = first.select(*columns, "first.loaded_at", F.explode(F.sequence(F.lit(1), F.col("first.n")))).drop("col")
    return (lines.join(current_households(households).drop("updated_at", "versions"), "hshd_num", "left")
            .join(F.broadcast(current_products(products).drop("rows")), "product_num", "left")
            .select(*LINE_COLUMNS, *HOUSEHOLD_ATTRS, "department", "commodity"))


def merge_current_households(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert current household rows: per key the newer ``updated_at`` wins.

    Both inputs have the shape of :func:`current_households`; ``versions`` is
    the larger count, so merging the same rows again changes nothing.
    """
    both = existing.select(*incoming.columns).unionByName(incoming)
    order_fields = [(-F.unix_micros("updated_at")).alias("neg_updated")]
    for c in HOUSEHOLD_ATTRS:
        order_fields += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    best = both.groupBy("hshd_num").agg(
        F.min(F.struct(*order_fields, F.col("updated_at").alias("updated_at"))).alias("best"),
        F.max("versions").alias("versions"))
    return best.select("hshd_num", *[F.col(f"best.{c}").alias(c) for c in HOUSEHOLD_ATTRS],
                       F.col("best.updated_at").alias("updated_at"), "versions")
