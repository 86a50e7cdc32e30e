"""Seeded, reproducible ordering keys.

Sampling and splitting order rows by the lower-case hex MD5 of ``'<seed>:<key>'``.
The key is data, not row position, so the result does not depend on how the
input is partitioned or ordered, and any SQL engine with ``md5`` reproduces it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(key: Column | str, seed: int) -> Column:
    """Lower-case hex MD5 of the seed, a colon and the key in decimal text."""
    c = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{int(seed)}:"), c.cast("string")))
