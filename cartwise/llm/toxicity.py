"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary texts.

Both models predict each byte from the three before it and share their lower
orders: what one class has rarely or never seen is estimated from the continuation
counts of both, so it speaks for neither.  A text's evidence is the difference of
its two log-likelihoods per byte, over the whole text and over the passage of
``PASSAGE`` bytes where it is largest, since a few insults in a long text are
soon averaged out.  A logistic curve fitted on labelled texts that were kept out of
the counts turns the two into a score from 0 to 1.

Only texts are read.  Null and empty texts have no evidence: their score is the share
of toxic texts among the labelled ones.  So is every score, unless the labelled texts
show both classes (0 if there are none).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.ngrams import ORDER, discount, ending, estimated_discounts, ngram_counts, shared_chances, text_codes
from cartwise.llm.storage import stored

PASSAGE = 200
# Evidence beyond this comes from endless repetition and would only flatten the curve.
STRONGEST = 0.5


@dataclass
class Evidence:
    """The evidence of every n-gram that was counted, and of every other one by the context it begins with.

    Codes are sorted; a context that was not counted has no evidence.
    """

    codes: np.ndarray
    values: np.ndarray
    contexts: np.ndarray
    context_values: np.ndarray

    def of(self, codes: np.ndarray) -> np.ndarray:
        found, known = _look_up(self.codes, self.values, codes)
        found[~known] = _look_up(self.contexts, self.context_values, codes[~known] >> np.uint32(8))[0]
        return found


def _look_up(keys: np.ndarray, values: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
    known = keys[at] == sought
    return np.where(known, values[at], np.float32(0)), known


def evidence(text: str | None, table: Evidence) -> tuple[float, float]:
    """Mean evidence per byte of the whole text and of its most telling passage."""
    found = table.of(text_codes(text))
    if not len(found):
        return 0.0, 0.0
    sums = np.concatenate([[0.0], np.cumsum(found, dtype=np.float64)])
    span = min(PASSAGE, len(found))
    both = sums[-1] / len(found), (sums[span:] - sums[:-span]).max() / PASSAGE
    return tuple(float(np.clip(x, -STRONGEST, STRONGEST)) for x in both)


def compare_classes(counts: DataFrame) -> Evidence:
    """Smooth the counts ``n1`` of toxic and ``n0`` of ordinary texts and compare their probabilities."""
    taken = {n: discount(n, estimated_discounts(counts, n)) for n in ("n0", "n1")}
    contexts = stored(counts.groupBy(F.shiftright("code", 8).alias("context")).agg(
        *[F.sum(n).alias(f"total_{n}") for n in taken],
        # A class that has not seen the context leaves everything to the lower order.
        *[F.when(F.sum(n) > 0, F.sum(taken[n]) / F.sum(n)).otherwise(1.0).alias(f"left_{n}") for n in taken]), "contexts")

    def chance(n: str) -> Column:
        own = F.when(F.col(f"total_{n}") > 0, (F.col(n) - taken[n]) / F.col(f"total_{n}")).otherwise(0.0)
        return own + F.col(f"left_{n}") * F.col("chance")

    seen = (counts.withColumns({"context": F.shiftright("code", 8), "ending": ending(ORDER - 1)})
            .join(contexts, "context").join(shared_chances(counts), "ending")
            .select("code", (F.log(chance("n1")) - F.log(chance("n0"))).cast("float").alias("value")))
    unseen = contexts.select(F.col("context").alias("code"), (F.log("left_n1") - F.log("left_n0")).cast("float").alias("value"))
    columns = []
    for part in (seen, unseen):
        rows = part.toArrow().sort_by("code")
        columns += [rows["code"].to_numpy().astype(np.uint32), rows["value"].to_numpy()]
    return Evidence(*columns)


class ToxicityModel:
    """Evidence of the n-grams, eight bytes for each that occurs, and the curve from evidence to score."""

    def __init__(self, table: Evidence | None, slopes: list[float] | None = None, at_zero: float = 0.0,
                 constant: float = 0.0):
        self.table, self.slopes, self.at_zero, self.constant = table, slopes, at_zero, constant

    def evidence_of(self, docs: DataFrame, text: str) -> Column:
        table = docs.sparkSession.sparkContext.broadcast(self.table)

        @F.pandas_udf("array<double>")
        def read(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([evidence(t, table.value) for t in texts], dtype=object)

        return read(text)

    def score(self, docs: DataFrame, text: str = "text", name: str = "toxicity") -> DataFrame:
        """``docs`` with the score of each text."""
        if self.slopes is None:
            return docs.withColumn(name, F.lit(self.constant))
        found = self.evidence_of(docs, text)
        line = found[0] * self.slopes[0] + found[1] * self.slopes[1] + self.at_zero
        blank = F.coalesce(F.char_length(text), F.lit(0)) == 0
        return docs.withColumn(name, F.when(blank, self.constant).otherwise(1 / (1 + F.exp(-line))))


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", held_back: str = "held_back") -> ToxicityModel:
    """Fit on rows with label 0 or 1; those where ``held_back`` holds fit the curve, the others the counts."""
    rows = labelled.where(F.col(label).isin(0, 1))
    counts = stored(ngram_counts(rows.where(~F.col(held_back)), text, label), "ngram-counts")
    totals = counts.agg(F.sum("n0"), F.sum("n1")).first()
    classes = {r[0]: r[1] for r in rows.where(held_back).groupBy(F.col(label).cast("int")).count().collect()}
    if not all(totals) or len(classes) < 2:
        share = rows.agg(F.avg(F.col(label).cast("double"))).first()[0]
        return ToxicityModel(None, constant=share or 0.0)
    model = ToxicityModel(compare_classes(counts), constant=classes[1] / sum(classes.values()))
    known = stored(rows.where(held_back).select(F.col(label).cast("double").alias("label"),
                                                model.evidence_of(rows, text).alias("evidence")), "evidence")
    curve = LogisticRegression(maxIter=50, regParam=1e-5).fit(
        known.select("label", array_to_vector("evidence").alias("features")))
    model.slopes, model.at_zero = [float(x) for x in curve.coefficients], float(curve.intercept)
    return model
