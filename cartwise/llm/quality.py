"""Filtering documents by their perplexity under a model of trusted text.

An interpolated modified Kneser-Ney model of word pairs is trained on the texts
labelled as good, but for a fifth of them.  Every language has its own limit, a high
quantile of its trusted documents.  The fifth that the model has not read has a say
in it, since texts look more familiar to a model that has read them.

The model is a table that grows with the trusted texts.  A text's information is a
sum over its words and word pairs, so it can be looked up in parts.  The most frequent
entries, a bounded number, are sent to the texts: they are in nearly every document
and would burden a join.  The others are joined by key, after a filter of fixed size
has dropped most of what the model does not hold.

Pairs seen once are part of the model like all others; how far they are discounted is
estimated from the counts.

Every text ends with an end mark, so null and empty texts have a perplexity too.
A language without trusted documents is held to the limit over all languages;
without any trusted document everything is kept.  Rows that repeat an id and text
are one row in the scores, and all of them are kept or none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.batches import text_chunks
from cartwise.llm.ngrams import discount, estimated_discounts
from cartwise.llm.storage import stored

# Words are known by 32-bit hashes, and these numbers stand for marks: a pair with ALONE is a single word.
START, END, ALONE = 0, 1, 2
FREQUENT = 1 << 22       # model entries sent to the texts at most, 48 megabytes
MOST_SENT = 4_000_000    # trusted ids sent to the texts at most; of more than that, the texts are shuffled
FILTER_BITS = 27         # the filter of the other entries has 2 ** 27 bits, 16 megabytes


def word_pairs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of neighbouring words of all texts, marks included, and the number of pairs of each text."""
    words, sizes = [], []
    for text in texts:
        own = (text or "").encode("utf-8", "replace").split()
        sizes.append(len(own) + 1)
        words.append(np.fromiter(map(crc32, own), np.uint64, len(own)))
    after = np.concatenate([part for own in words for part in (own, [np.uint64(END)])]).astype(np.uint64)
    before = np.concatenate([part for own in words for part in ([np.uint64(START)], own)]).astype(np.uint64)
    return (before << np.uint64(32) | after).view(np.int64), np.array(sizes)


def pair_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``pair`` and ``n``, how often each pair of words occurs in all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts in text_chunks(batch["text"]):
                pairs, n = np.unique(word_pairs(texts)[0], return_counts=True)
                yield pd.DataFrame({"pair": pairs, "n": n})

    return (docs.select(F.col(text).alias("text")).mapInPandas(count, "pair long, n long")
            .groupBy("pair").agg(F.sum("n").alias("n")))


@dataclass
class QualityModel:
    """``entries`` has ``pair``, ``n`` and ``bits``, what an entry adds to the information of a text that holds it.

    ``unseen`` is the information of a word that the model does not know.
    """

    entries: DataFrame
    unseen: float


def train(trusted: DataFrame, text: str = "text") -> QualityModel:
    """Count the word pairs of all ``trusted`` texts and smooth them."""
    # Sorted, the pairs of one first word lie together and take half the space.
    pairs = stored(pair_counts(trusted, text).sortWithinPartitions("pair"), "word-pairs", compression="zstd")
    first, second = F.shiftrightunsigned("pair", 32), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    steps = estimated_discounts(pairs, "n")
    # What the discounts leave to the lower order after each word, and before how many words each one occurs.
    opening = pairs.groupBy(first.alias("word")).agg(
        F.sum("n").alias("total"), (F.sum(discount("n", steps)) / F.sum("n")).alias("left_over"))
    following = pairs.groupBy(second.alias("word")).agg(F.count("*").alias("contexts"))
    words = stored(opening.join(following, "word", "full"), "words")
    lower = estimated_discounts(words, "contexts")
    sums = words.agg(F.sum("contexts"), F.count("contexts"), F.sum(F.when(
        F.col("contexts").isNotNull(), discount("contexts", lower)))).first()
    types, known, free = (float(x or 0) for x in sums)
    rest = free / types / (known + 1) if types else 1.0
    share = (F.col("contexts") - discount("contexts", lower)) / F.lit(max(types, 1.0)) + F.lit(rest)
    words = words.select("word", "total", "left_over", F.coalesce(share, F.lit(rest)).alias("share"),
                         F.coalesce("total", "contexts").alias("n"))
    alone = words.select(
        F.shiftleft("word", 32).bitwiseOR(F.lit(ALONE)).alias("pair"), "n",
        (F.log2(F.lit(rest)) - F.log2("share") - F.log2(F.coalesce("left_over", F.lit(1.0)))).alias("bits"))
    # The pairs travel twice, so they carry little: their share after the first word and what that leaves over.
    own = ((F.col("n") - discount("n", steps)) / F.col("total")).cast("float").alias("own")
    backoff = F.col("left_over") * F.col("share")
    together = (pairs.join(words.select(F.col("word").alias("first"), "total", "left_over"), first == F.col("first"))
                .select("pair", "n", own, F.col("left_over").cast("float").alias("left_over"))
                .join(words.select(F.col("word").alias("second"), "share"), second == F.col("second"))
                .select("pair", "n", (F.log2(backoff) - F.log2(F.col("own") + backoff)).alias("bits")))
    entries = (alone.where("abs(bits) > 1e-9").unionByName(together)
               .select("pair", "n", F.col("bits").cast("float").alias("bits")))
    return QualityModel(stored(entries, "quality-model", compression="zstd"), -math.log2(rest))


def _least_frequent(entries: DataFrame, most: int) -> int:
    """The smallest power of two that at most ``most`` entries reach with their counts."""
    classes = entries.groupBy(F.floor(F.log2("n")).cast("int").alias("k")).count().orderBy(F.desc("k")).collect()
    reached, cut = 0, 1 << 62
    for k, count in classes:
        reached += count
        if reached > most:
            break
        cut = 1 << k
    return cut


def _filter(entries: DataFrame) -> np.ndarray:
    """A bit for each hash of a key, 64 to a number, set where ``entries`` has such a key."""
    place = F.col("pair").bitwiseXOR(F.shiftrightunsigned("pair", 37)).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    held = (entries.select(place.alias("place"))
            .groupBy(F.shiftright("place", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toArrow())
    found = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    found[held["word"].to_numpy()] = held["bits"].to_numpy()
    return found


def _may_hold(held: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    keys = pairs.view(np.uint64)
    place = (keys ^ (keys >> np.uint64(37))) & np.uint64((1 << FILTER_BITS) - 1)
    return (held.view(np.uint64)[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def perplexities(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text",
                 lang: str = "lang", frequent: int = FREQUENT) -> DataFrame:
    """``doc_id``, ``body`` (the text's hash), ``lang`` and ``bits`` per word of each document.

    ``frequent`` entries of the model at most are sent to the texts; the others are joined.
    """
    cut = _least_frequent(model.entries, frequent)
    common = model.entries.where(F.col("n") >= cut).select("pair", "bits").toArrow().sort_by("pair")
    rare = model.entries.where(F.col("n") < cut)
    unseen = model.unseen
    known = docs.sparkSession.sparkContext.broadcast(
        (common["pair"].to_numpy(), common["bits"].to_numpy(), _filter(rare)))

    def look_up(texts: list[str | None]) -> pd.DataFrame:
        keys, values, held = known.value
        pairs, sizes = word_pairs(texts)
        owner = np.repeat(np.arange(len(texts)), sizes)
        # Every pair brings its first word; the end mark is added to each text as a word of its own.
        first = (pairs.view(np.uint64) >> np.uint64(32) << np.uint64(32) | np.uint64(ALONE)).view(np.int64)
        ends = np.full(len(texts), END << 32 | ALONE, np.int64)
        sought, owner = np.concatenate([pairs, first, ends]), np.concatenate([owner, owner, np.arange(len(texts))])
        at = np.minimum(np.searchsorted(keys, sought), max(len(keys) - 1, 0))
        hit = keys[at] == sought if len(keys) else np.zeros(len(sought), bool)
        bits = sizes * unseen + np.bincount(owner[hit], values[at[hit]], len(texts))
        open_ = np.flatnonzero(~hit)
        open_ = open_[_may_hold(held, sought[open_])]
        open_ = open_[np.argsort(owner[open_], kind="stable")]
        rest = np.split(sought[open_], np.searchsorted(owner[open_], np.arange(1, len(texts))))
        return pd.DataFrame({"bits": bits, "words": sizes, "rest": rest})

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for texts in text_chunks(batch["text"]):
                part = batch.iloc[done:done + len(texts)].drop(columns="text").reset_index(drop=True)
                yield pd.concat([part, look_up(texts)], axis=1)
                done += len(texts)

    whole = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("body"),
                        F.col(lang).alias("lang"), F.col(text).alias("text"))
    kind = whole.schema["doc_id"].dataType.simpleString()
    looked_up = stored(whole.mapInPandas(
        score, f"doc_id {kind}, body long, lang string, bits double, words long, rest array<long>"), "looked-up")
    # One number stands for a document on the way through the join.
    row = F.xxhash64("doc_id", "body", "lang").alias("row")
    joined = (looked_up.select(row, F.explode("rest").alias("pair")).join(rare.select("pair", "bits"), "pair")
              .groupBy("row").agg(F.sum("bits").alias("more")))
    return (looked_up.groupBy("doc_id", "body", "lang", row).agg(F.sum("bits").alias("bits"), F.sum("words").alias("words"))
            .join(joined, "row", "left")
            .select("doc_id", "body", "lang", ((F.col("bits") + F.coalesce("more", F.lit(0.0))) / F.col("words")).alias("bits")))


def _left_out(doc_id: str) -> Column:
    """Whether a trusted document is left out of the counts, to see how familiar unread texts look."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def judge(docs: DataFrame, trusted_ids: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
          keep_share: float = 0.998) -> DataFrame:
    """Perplexity, limit and ``keep`` of every document; ``trusted_ids`` holds the ids of good ones.

    ``keep_share`` of a language's trusted documents lie within its limit, and as large
    a share of those whose texts the model has not read.
    """
    good = trusted_ids.select(F.col(doc_id))
    few = good.count() <= MOST_SENT
    trusted = docs.select(doc_id, text).join(F.broadcast(good) if few else good, doc_id, "left_semi")
    model = train(trusted.where(~_left_out(doc_id)), text)
    scores = stored(perplexities(docs, model, doc_id, text, lang), "perplexities")
    known = scores.join(good.withColumnRenamed(doc_id, "doc_id"), "doc_id", "left_semi")
    unread = F.when(_left_out("doc_id"), F.col("bits"))
    # The fewer unread documents there are, the less their quantile tells, so the limit gets a margin.
    margin = 3 * F.stddev_pop("bits") / F.sqrt(F.count(unread) + 1)
    highest = F.greatest(*[F.percentile_approx(bits, keep_share, 10_000) for bits in (F.col("bits"), unread)]) + margin
    overall = known.agg(highest).first()[0]
    limits = known.groupBy(F.col("lang").alias("_lang")).agg(highest.alias("highest"))
    by_lang = scores.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    limit = F.coalesce("highest", F.lit(float("inf") if overall is None else overall))
    return by_lang.select("doc_id", "body", "lang", F.pow(F.lit(2.0), "bits").alias("perplexity"),
                          F.pow(F.lit(2.0), limit).alias("highest"), (F.col("bits") <= limit).alias("keep"))


def keep_good(docs: DataFrame, trusted_ids: DataFrame, doc_id: str = "doc_id", text: str = "text",
              lang: str = "lang", keep_share: float = 0.998) -> DataFrame:
    """``docs`` without the documents beyond their language's limit."""
    rejected = judge(docs, trusted_ids, doc_id, text, lang, keep_share).where("not keep")
    same = docs[doc_id].eqNullSafe(rejected["doc_id"]) \
        & (F.xxhash64(F.coalesce(docs[text], F.lit(""))) == rejected["body"])
    # Rejected documents have no bound, so they are never broadcast.
    return docs.join(rejected.hint("merge"), same, "left_anti")
