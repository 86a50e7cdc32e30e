"""Bringing labels to documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labels sent to the texts at a time; as ids and labels they take some tens of megabytes.
SENT_AT_ONCE = 2_000_000


def with_labels(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", at_once: int = SENT_AT_ONCE) -> DataFrame:
    """``docs`` that have labels, with the other columns of ``labels``.

    All labels are used.  They travel to the texts in parts of about ``at_once`` rows,
    each with a scan of its own; the texts themselves stay where they are.
    """
    parts = max(1, -(-labels.count() // at_once))
    part = F.pmod(F.xxhash64(doc_id), F.lit(parts))
    return reduce(DataFrame.unionByName, [docs.join(F.broadcast(labels.where(part == k)), doc_id) for k in range(parts)])
