"""Finding exact copies of documents, with DataFrame functions only.

Texts are equal when their bytes are, after every run of ASCII white space has been
read as one blank.  They are grouped by a 128-bit hash of the content and, inside each
group, by the bytes themselves, so texts whose hashes collide stay apart.  Copies are
combined before they are shuffled, and only ids and digests travel back to the rows.

A null text is an empty one.  Of equal texts the row with the smallest id stays; rows
without an id come last.  Of rows that repeat both id and text, one stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.storage import stored

BLANKS = r"[\x20\x09-\x0D]+"
# At most this many texts can each make up more than one part in as many of all rows.
MOST_LARGE_GROUPS = 1_000

EXACT_COPIES_SQL = r"""
WITH t AS (SELECT doc_id, regexp_replace(COALESCE(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents)
SELECT doc_id, MIN(doc_id) OVER same AS keep_id, COUNT(*) OVER same AS group_size,
       doc_id = MIN(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM t WINDOW same AS (PARTITION BY body)"""


def plain_text(text: str | Column) -> Column:
    """The text with every run of ASCII white space as one blank; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    A few texts may have so many copies that one task could not take them all.  Those that
    make up more than a thousandth of all rows are at most a thousand, so they are broadcast.
    The others meet their rows in a shuffled join.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), plain_text(F.col(text)).alias("body")) \
        .select("doc_id", "body", content_hash(F.col("body")).alias("hash"))
    digest = F.sha2("body", 256).alias("text_sha256")
    texts = stored(rows.groupBy("hash", "body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
                   .select("hash", digest, "keep_id", "group_size"), "distinct-texts")
    members = stored(rows.select("doc_id", "hash", digest).groupBy("doc_id", "hash", "text_sha256")
                     .agg(F.count("*").alias("repeats")), "members")
    everything = texts.agg(F.sum("group_size")).first()[0] or 0
    is_large = F.col("group_size") > everything / MOST_LARGE_GROUPS
    large, small, same = F.broadcast(texts.where(is_large)), texts.where(~is_large), ["hash", "text_sha256"]
    found = members.join(large, same).unionByName(members.join(large, same, "left_anti").join(small, same))
    return found.select("doc_id", "keep_id", "group_size", "text_sha256",
                        F.explode(F.sequence(F.lit(1).cast("long"), "repeats")).alias("nth")) \
        .select("doc_id", "keep_id", "group_size",
                (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    firsts = copy_groups(docs, doc_id, text).where("kept").select(F.col("doc_id").alias("first"), "text_sha256")
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"),
                       F.sha2(plain_text(F.col(text)), 256).alias("digest"))
    same = (F.col("digest") == F.col("text_sha256")) & F.col("id").eqNullSafe(F.col("first"))
    return rows.join(firsts, same, "left_semi").dropDuplicates(["id", "digest"]).select("row.*")
