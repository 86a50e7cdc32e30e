"""Removing lines that many documents share, with DataFrame functions only.

The lines' hashes, never the lines, are range-partitioned and sorted by hash,
document and position.  The first occurrence in each document counts towards the
number of documents that hold the line, so repeats inside one document add
nothing.  What comes back to the documents is one bitmap each, with a word for
every 64 lines, instead of text.

A line's key is the line without ASCII white space at its ends, A-Z lower-cased.
Nulls and empty texts are one empty line.  Rows that repeat an id and text are
one document; rows that share an id but not the text are different documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; ``lower`` does the same, faster, where all characters are ASCII."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def _whole(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def line_hashes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = 1) -> DataFrame:
    """One row per line with a key of ``min_chars`` or more: 128 hash bits, document and position."""
    whole = _whole(text)
    lines = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(whole).alias("body"),
                        F.posexplode(F.split(ascii_lower(whole), "\n")).alias("pos", "line"))
    key = F.btrim("line", F.lit(BLANKS))
    return (lines.select("doc", "body", "pos", key.alias("key")).where(F.char_length("key") >= min_chars)
            .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc", "body", "pos"))


def drop_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_docs: int = 10,
                 min_chars: int = 1) -> DataFrame:
    """Per document with dropped lines: ``doc``, ``body`` and ``dropped``, 64 lines to a number.

    Bit ``pos % 64`` of ``dropped[pos / 64]`` is set for a line found in at least
    ``min_docs`` documents.  A line that a third of all documents hold is spread
    over many partitions, since ranges are cut by document too.
    """
    lines = line_hashes(docs, doc_id, text, min_chars)
    occurrences = lines.repartitionByRange("h1", "h2", "doc", "body")
    in_document = Window.partitionBy("h1", "h2", "doc", "body").orderBy("pos")
    shared = (occurrences.withColumn("nth", F.row_number().over(in_document)).where("nth = 1")
              .groupBy("h1", "h2").agg(F.count("*").alias("docs")).where(F.col("docs") >= min_docs)
              .select("h1", "h2"))
    words = (lines.join(shared, ["h1", "h2"], "left_semi")
             .groupBy("doc", "body", F.shiftright("pos", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits")))
    sparse = words.groupBy("doc", "body").agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("set"))
    zeros = "array_repeat(0L, x.word - if(i = 0, 0, set[i - 1].word + 1))"
    return sparse.select("doc", "body", F.expr(
        f"flatten(transform(set, (x, i) -> concat({zeros}, array(x.bits))))").alias("dropped"))


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_docs: int = 10,
                      min_chars: int = 1, n_lines: str | None = None, n_dropped: str | None = None) -> DataFrame:
    """``docs`` without shared lines in ``text``.

    ``n_lines`` and ``n_dropped`` name columns for the number of lines before and of
    those dropped; they are left out unless named.
    """
    bitmaps = drop_bitmaps(docs, doc_id, text, min_docs, min_chars)
    whole, dropped = F.coalesce(docs[text], F.lit("")), bitmaps["dropped"]
    joined = docs.join(bitmaps, docs[doc_id].eqNullSafe(bitmaps["doc"]) & (F.xxhash64(whole) == bitmaps["body"]), "left")

    def stays(_, position):
        word = F.coalesce(F.get(dropped, F.shiftright(position, 6)), F.lit(0).cast("long"))
        return F.getbit(word, position % 64) == 0

    kept = F.when(dropped.isNull(), whole).otherwise(F.array_join(F.filter(F.split(whole, "\n"), stays), "\n"))
    breaks = F.char_length(whole) - F.char_length(F.replace(whole, F.lit("\n"), F.lit("")))
    bits = F.aggregate(dropped, F.lit(0).cast("long"), lambda n, word: n + F.bit_count(word))
    counts = {n_lines: (breaks + 1).cast("long"), n_dropped: F.coalesce(bits, F.lit(0)).cast("long")}
    return joined.select(*[kept.alias(c) if c == text else docs[c] for c in docs.columns],
                         *[value.alias(name) for name, value in counts.items() if name])
