"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has 64 bits, each the majority over the hashes of a text's word
shingles.  Fingerprints that differ in at most ``max_bits`` bits link documents,
and linked documents form groups.

Candidates share some of the blocks that the 64 bits are divided into: few enough
differing bits leave that many blocks untouched.  Among candidates a table of
distances to fixed reference fingerprints (pivots) discards pairs, because two
fingerprints' distances to any pivot differ by no more than their own distance.
Rows are sorted by the first pivot distance, so comparing stops early; survivors
are verified bit by bit.

Texts are read as the words between ASCII white space, A-Z lower-cased.  Fewer
words than a shingle count as one shingle; null, empty and blank texts have
fingerprint zero and link like any other.  A null id never names a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.components import connected_components
from cartwise.llm.storage import stored

SHINGLES_AT_A_TIME = 65_536
PIVOTS = [int(x) for x in np.random.default_rng(7).integers(-2**63, 2**63, 8)]
# Fingerprints compared in one group at most; larger groups are divided into pairs of parts.
GROUP_ROWS = 4_096


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """The fingerprint of one text as a signed 64-bit integer."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(words, len(parts))
    first, last = starts[:len(parts) - size + 1].tolist(), ends[size - 1:].tolist()
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for k in range(0, len(first), SHINGLES_AT_A_TIME):
        span = zip(first[k:k + SHINGLES_AT_A_TIME], last[k:k + SHINGLES_AT_A_TIME])
        hashes = np.frombuffer(b"".join([digest(joined[s:e], seed) for s, e in span]), np.uint8)
        ones += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(first)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, text: str = "text", words: int = 3, seed: int = 42,
                      name: str = "fingerprint") -> DataFrame:
    """``docs`` with each text's fingerprint as a bigint."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words, seed) for t in texts], dtype="int64")

    return docs.withColumn(name, prints(text))


def _block_masks(max_bits: int) -> list[int]:
    """Masks of which at least one covers no differing bit: all pairs of ``max_bits + 2`` blocks."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [((1 << int(e)) - 1) ^ ((1 << int(s)) - 1) for s, e in zip(edges, edges[1:])]
    signed = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in signed]


def _join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees of ``a`` and ``b``; every node then points at the first row of its tree."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(root, up := root[root]):
            root[:] = up


def spanning_links(group: np.ndarray, prints: np.ndarray, table: np.ndarray, max_bits: int) -> np.ndarray:
    """The first linked row of each row, over links within groups.

    Rows are sorted by group and first pivot distance; ``table`` has a row of
    pivot distances for each.  All pairs are looked at, none are listed.
    """
    root = np.arange(len(prints))
    near = table.astype(np.int16)
    rows, step = root.copy(), 1
    while len(rows := rows[rows + step < len(prints)]):
        other = rows + step
        open_ = (group[rows] == group[other]) & (near[other, 0] - near[rows, 0] <= max_bits)
        rows, other = rows[open_], other[open_]
        apart = root[rows] != root[other]
        a, b = rows[apart], other[apart]
        close = np.abs(near[a] - near[b]).max(axis=1, initial=0) <= max_bits
        a, b = a[close], b[close]
        linked = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        if linked.any():
            _join_roots(root, a[linked], b[linked])
        step += 1
    return root


def fingerprint_links(prints: DataFrame, max_bits: int = 3, name: str = "fingerprint") -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` bits.

    Of a dense group only enough links to connect it are returned.
    """
    pivots = [F.shiftleft(F.bit_count(F.col(name).bitwiseXOR(F.lit(p))).cast("long"), 56 - 8 * k)
              for k, p in enumerate(PIVOTS)]
    table = pivots[0]
    for part in pivots[1:]:
        table = table.bitwiseOR(part)
    keys = F.array(*[F.struct(F.lit(k).alias("mask"), F.col(name).bitwiseAND(F.lit(m)).alias("part"))
                     for k, m in enumerate(_block_masks(max_bits))])
    keyed = prints.select(F.col(name).alias("print"), table.alias("distances"), F.explode(keys).alias("key")) \
        .select("print", "distances", "key.*")
    crowded = keyed.groupBy("mask", "part").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("n")).where("n > 1")
    # A crowded group is cut into parts of bounded size, and every two parts meet in a group of their own.
    own = F.pmod(F.xxhash64("print"), F.col("n"))
    met = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1))
    dealt = (keyed.join(crowded, ["mask", "part"], "left").withColumn("n", F.coalesce("n", F.lit(1)).cast("long"))
             .select("*", own.alias("own"), met.alias("met"))
             .select("print", "distances", F.xxhash64("mask", "part", F.least("own", "met"),
                                                      F.greatest("own", "met")).alias("group")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            open_ = rows["group"].to_numpy() == rows["group"].iloc[-1] if len(rows) else np.zeros(0, bool)
            yield links_of(rows[~open_])
            held = rows[open_]
        if held is not None:
            yield links_of(held)

    def links_of(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["print"].to_numpy(np.int64)
        distances = rows["distances"].to_numpy(np.int64).astype(">i8").view(np.uint8).reshape(-1, 8)
        root = spanning_links(rows["group"].to_numpy(), values.view(np.uint64), distances, max_bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": values[root[linked]], "b": values[linked]})

    return (dealt.repartition("group").sortWithinPartitions("group", "distances")
            .mapInPandas(compare, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3,
                          max_bits: int = 3) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``, the group's smallest id."""
    read = docs.select(F.col(doc_id), F.col(text).alias("_text"))
    prints = stored(with_fingerprints(read, "_text", words).select(doc_id, "fingerprint"), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(doc_id).alias("first")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_bits))
    member = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left") \
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = member.groupBy("root").agg(F.min("first").alias("component_id"))
    named = member.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(doc_id, "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3,
                  max_bits: int = 3) -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate group; rows without an id stay.

    Rows are told apart by id and text, and of those that repeat both one stays.
    """
    read = docs.withColumn("_body", F.xxhash64(F.coalesce(text, F.lit(""))))
    row = F.when(F.col(doc_id).isNotNull(), F.struct(F.col(doc_id).alias("id"), F.col("_body").alias("body")))
    groups = near_duplicate_groups(read.withColumn("_row", row), "_row", text, words, max_bits)
    surplus = groups.where(F.col("_row") != F.col("component_id")).select(
        F.col("_row.id").alias(doc_id), F.col("_row.body").alias("_body"))
    # Surplus copies have no bound, so they are never broadcast.
    kept = read.join(surplus.hint("merge"), [doc_id, "_body"], "left_anti")
    repeat = F.row_number().over(Window.partitionBy(doc_id, "_body").orderBy("_body"))
    return kept.withColumn("_repeat", repeat).where(F.col(doc_id).isNull() | (F.col("_repeat") == 1)).select(*docs.columns)
