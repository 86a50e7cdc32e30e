"""Cleaning a document corpus for language-model training, from raw texts to token ids.

Every stage takes the documents that the stage before it kept and returns the same
columns, except for the last, which adds the token ids.  Stages are written to the
shared work folder one by one, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm import bpe, decontamination, line_dedup, quality, simhash
from cartwise.llm.queries import tokenizer_file
from cartwise.llm.storage import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents less predictable than trusted texts in their language."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.keep_good(docs, labels.where("quality = 1"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and count the remaining characters anew."""
    cleaned = line_dedup.drop_shared_lines(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontamination.leak_finder(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.where(F.size(leaks(F.col("text"))) == 0)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the packed token ids of each text and their number."""
    encoded = bpe.encode_documents(docs, bpe.Codec(spark, tokenizer_file()))
    return encoded.withColumn("n_tokens", bpe.token_count(F.col("token_ids")))


STAGES = [
    ("quality classifier", filter_quality),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
