"""Byte n-grams and Kneser-Ney smoothing over tables of counts.

Texts are read as UTF-8 bytes.  An n-gram's code holds its bytes, oldest first, so
every n-gram has a code of its own in any script.  The tables hold the n-grams that
occur and grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.batches import text_chunks
from cartwise.llm.storage import stored

ORDER = 4
# Letters A-Z count as small ones; every other byte stands for itself.
SMALL = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint32)


def text_codes(text: str | None) -> np.ndarray:
    """The code of the n-gram ending at each byte of ``text``, which is preceded by ``ORDER - 1`` blanks."""
    data = SMALL[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    padded = np.concatenate([np.full(ORDER - 1, 32, np.uint32), data])
    codes = np.zeros(len(data), np.uint32)
    for k in range(ORDER):
        codes = (codes << np.uint32(8)) | padded[k:k + len(data)]
    return codes


def discounts(n1: float, n2: float, n3: float, n4: float) -> list[float]:
    """Discounts for counts of 0, 1, 2 and 3 or more, from how many n-grams were counted 1 to 4 times."""
    if not (n1 and n2 and n3 and n4):
        return [0.0, 0.5, 0.75, 0.9]
    y = n1 / (n1 + 2 * n2)
    found = [0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    # Always above zero, so that every context leaves something to the lower order.
    return np.clip(found, [0.0, 0.1, 0.1, 0.1], [0.0, 1.0, 2.0, 3.0]).tolist()


def estimated_discounts(counts: DataFrame, n: str) -> list[float]:
    """Discounts for the numbers in column ``n``, estimated from how often 1 to 4 occur in it."""
    return discounts(*counts.agg(*[F.count_if(F.col(n) == k) for k in (1, 2, 3, 4)]).first())


def discount(n: str, steps: list[float]) -> Column:
    """What is taken from the count in column ``n``."""
    return F.when(F.col(n) == 0, 0.0).when(F.col(n) == 1, steps[1]).when(F.col(n) == 2, steps[2]).otherwise(steps[3])


def ngram_counts(docs: DataFrame, text: str, group: str) -> DataFrame:
    """How often each n-gram occurs in the texts of groups 0 and 1: ``code``, ``n0``, ``n1``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for value, part in batch.groupby("group"):
                for texts in text_chunks(part["text"]):
                    codes, n = np.unique(np.concatenate([text_codes(t) for t in texts]), return_counts=True)
                    none = np.zeros(len(n), np.int64)
                    yield pd.DataFrame({"code": codes.astype(np.int64), "n0": none if value else n, "n1": n if value else none})

    return (docs.select(F.col(group).cast("int").alias("group"), F.col(text).alias("text"))
            .mapInPandas(count, "code long, n0 long, n1 long")
            .groupBy("code").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")))


def ending(length: int) -> Column:
    """The code of the last ``length`` bytes of an n-gram."""
    return F.col("code").bitwiseAND(F.lit((1 << 8 * length) - 1))


def shared_chances(counts: DataFrame) -> DataFrame:
    """``ending`` and ``chance``: Kneser-Ney probabilities of one order less than ``counts``.

    They rest on continuation counts, before how many different bytes each shorter n-gram occurs.
    """
    levels = [counts]
    for length in range(ORDER - 1, 0, -1):
        levels.append(stored(levels[-1].groupBy(ending(length).alias("code")).agg(F.count("*").alias("n")), "continuations"))
    found = None
    for length, level in enumerate(reversed(levels[1:]), start=1):
        taken = discount("n", estimated_discounts(level, "n"))
        level = level.withColumn("context", F.shiftright("code", 8))
        contexts = level.groupBy("context").agg(F.sum("n").alias("total"), F.sum(taken).alias("free"))
        level = level.join(contexts, "context")
        if found is None:
            level = level.withColumn("chance", F.lit(1 / 256))
        else:
            level = level.withColumn("ending", ending(length - 1)).join(found, "ending")
        found = level.select(F.col("code").alias("ending"),
                             ((F.col("n") - taken + F.col("free") * F.col("chance")) / F.col("total")).alias("chance"))
    return found
