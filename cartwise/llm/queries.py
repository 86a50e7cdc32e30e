"""The operators applied to whole stored tables, with results reduced to ids, counts and digests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import (bpe, decontamination, exact_dedup, html_text, line_dedup, neighbours, periodic_runs, quality, simhash,
                          token_alignment, toxicity, warc)
from cartwise.llm.labels import with_labels
from cartwise.llm.page_layouts import labelled_pages
from cartwise.llm.storage import new_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, which defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model_file(folder: str | None = None) -> str:
    """The sentencepiece model in ``folder``, which defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_and_decode(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    codec = bpe.Codec(spark, tokenizer or tokenizer_file())
    encoded = _table(spark, root, "documents").select("doc_id", codec.encode_and_decode(F.col("text")).alias("by"))
    return encoded.select(
        "doc_id", bpe.token_count(F.col("by.token_ids")).alias("n_tokens"),
        F.sha2("by.token_ids", 256).alias("ids_sha256"), F.sha2("by.decoded", 256).alias("decoded_sha256"))


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines before, lines dropped and digest of the remaining text, for every document."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_shared_lines(docs, n_lines="n_lines", n_dropped="n_dropped")
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector id."""
    return neighbours.nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of the ids.

    The remaining fifth is held out, to measure accuracy on documents the model has not seen.
    """
    docs = _table(spark, root, "documents").select("doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    labels = _table(spark, root, "labels").where(fold != 0).select("doc_id", "toxic", (fold == 4).alias("held_back"))
    model = toxicity.train(with_labels(docs, labels))
    return model.score(docs, name="score").select(
        "doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and its number of edits."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    leaks = decontamination.leak_finder(_table(spark, root, "benchmark"))
    return docs.select("doc_id", F.explode(leaks(F.col("text"))).alias("leak")).select("doc_id", "leak.*")


def quality_judgements(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of the texts labelled good, and whether it is kept."""
    good = _table(spark, root, "labels").where("quality = 1")
    return quality.judge(_table(spark, root, "documents"), good).drop("body")


def archived_pages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write all pages to web archives and tell what reading them back finds for each page."""
    folder = folder or new_folder(spark, "archive")
    index = warc.write_archive(_table(spark, root, "pages"), folder)
    return warc.read_archive(index, folder).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    extract = html_text.extractor(spark, html_text.ContentModel.fit(labelled_pages()))
    pages = _table(spark, root, "pages").select("page_id", "url", extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays of those with the same text, and how many there are."""
    return exact_dedup.copy_groups(_table(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str, byte_tokenizer: str | None = None, piece_model: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers group in every document, and how well all documents support their links."""
    aligned = token_alignment.align_documents(_table(spark, root, "documents"), byte_tokenizer or tokenizer_file(),
                                              piece_model or piece_model_file())
    digest = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2("groups", 256))
    return token_alignment.link_support(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def phrase_repeats(docs: DataFrame) -> DataFrame:
    """Number of runs, the run with most repeats, and digests of all runs and of the collapsed text, for every document."""
    found = periodic_runs.collapse_runs(docs)
    # The quotient of two such numbers is exact enough to tell all different ones apart.
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
