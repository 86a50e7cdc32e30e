"""Classification metrics over a predictions table (label and prediction columns)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASSES = (0, 1)


def accuracy(predictions: DataFrame, label: str = "churn", prediction: str = "churn_prediction") -> DataFrame:
    """One row: the share of rows predicted correctly."""
    return predictions.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))


def confusion_matrix(predictions: DataFrame, label: str = "churn",
                     prediction: str = "churn_prediction") -> DataFrame:
    """Counts per (actual, predicted) over the 2 x 2 class grid, zero cells included."""
    counts = [F.count(F.when((F.col(label) == a) & (F.col(prediction) == p), 1)).alias(f"c{a}{p}")
              for a in CLASSES for p in CLASSES]
    row = predictions.agg(*counts)
    cells = F.explode(F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                                         F.col(f"c{a}{p}").alias("rows"))
                                for a in CLASSES for p in CLASSES]))
    return row.select(cells.alias("c")).select("c.actual", "c.predicted", F.col("c.rows").cast("bigint").alias("rows"))


def classification_report(predictions: DataFrame, label: str = "churn",
                          prediction: str = "churn_prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy and macro/weighted averages.

    An undefined ratio is 0.  All figures come from one aggregate of the four
    confusion counts, so the report costs a single pass.
    """
    cm = confusion_matrix(predictions, label, prediction)
    counts = cm.agg(*[F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("rows")))
                      .alias(f"c{a}{p}") for a in CLASSES for p in CLASSES])

    def safe(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    per_class = []
    for c in CLASSES:
        other = 1 - c
        tp, fp, fn = F.col(f"c{c}{c}"), F.col(f"c{other}{c}"), F.col(f"c{c}{other}")
        precision = safe(tp, tp + fp)
        recall = safe(tp, tp + fn)
        f1 = safe(2 * precision * recall, precision + recall)
        per_class.append((str(c), precision, recall, f1, tp + fn))
    rows = [counts.select(F.lit(n).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                          s.cast("bigint").alias("support")) for n, p, r, f, s in per_class]
    classes = reduce(DataFrame.unionByName, rows)
    total = F.sum("support")
    summary = classes.agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / total).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / total).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / total).alias("wf"), total.alias("n"))
    acc = counts.select((F.col("c00") + F.col("c11")).alias("correct"),
                        (F.col("c00") + F.col("c01") + F.col("c10") + F.col("c11")).alias("n"))
    acc_row = acc.select(F.lit("accuracy").alias("label"), *[
        F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("n").cast("double")), F.lit(0.0)).alias(x)
        for x in ("precision", "recall", "f1")], F.col("n").cast("bigint").alias("support"))
    macro = summary.select(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                           F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").cast("bigint").alias("support"))
    weighted = summary.select(F.lit("weighted avg").alias("label"), F.coalesce(F.col("wp"), F.lit(0.0)).alias("precision"),
                              F.coalesce(F.col("wr"), F.lit(0.0)).alias("recall"),
                              F.coalesce(F.col("wf"), F.lit(0.0)).alias("f1"), F.col("n").cast("bigint").alias("support"))
    return reduce(DataFrame.unionByName, [classes, acc_row, macro, weighted])
