"""The pipeline and the queries over whole stored tables."""

from __future__ import annotations

import base64
import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cartwise.llm import decontamination, queries, simhash

BLANKS = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="module")
def texts(spark, tiny_root):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tiny_root}/documents.parquet").select("doc_id", "text").collect()}


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _lower(text: str) -> str:
    return text.encode().lower().decode()


def test_pipeline_keeps_clean_documents_once_and_encodes_them(spark, tiny_root, texts):
    kept = corpus_pipeline.run(spark, tiny_root).cache()
    assert set(spark.read.parquet(f"{tiny_root}/documents.parquet").columns) < set(kept.columns)
    rows = kept.select("doc_id", "text", "token_ids", "n_tokens").collect()
    assert len(texts) / 2 < len(rows) == len({r.doc_id for r in rows}) < len(texts)
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    for row in rows:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert len(ids) == row.n_tokens and tokenizer.decode(ids, skip_special_tokens=False) == row.text
    groups = simhash.near_duplicate_groups(kept.select("doc_id", "text"))
    assert groups.where("component_id <> doc_id").count() == 0
    leaks = decontamination.leak_finder(spark.read.parquet(f"{tiny_root}/benchmark.parquet"))
    assert kept.where(F.size(leaks(F.col("text"))) > 0).count() == 0


def test_shared_lines_match_a_plain_count(spark, tiny_root, texts):
    holders = Counter()
    for text in texts.values():
        holders.update({_lower(line.strip(BLANKS)) for line in text.split("\n")})
    expected = {}
    for doc, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if not (key := _lower(line.strip(BLANKS))) or holders[key] < 10]
        expected[doc] = len(lines), len(lines) - len(kept), _digest("\n".join(kept))
    assert {r[0]: tuple(r)[1:] for r in queries.shared_lines(spark, tiny_root).collect()} == expected


def test_tokens_match_the_tokenizer(spark, tiny_root, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    expected = {}
    for doc, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected[doc] = (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         _digest(tokenizer.decode(ids, skip_special_tokens=False)))
    assert {r[0]: tuple(r)[1:4] for r in queries.encode_and_decode(spark, tiny_root).collect()} == expected


def test_archived_pages_point_to_the_largest_id_with_their_payload(spark, tiny_root):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{tiny_root}/pages.parquet").collect()}
    same = defaultdict(list)
    for page, payload in pages.items():
        same[payload].append(page)
    expected = {page: (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                       *(("response", None) if page == max(same[payload]) else ("revisit", max(same[payload]))))
                for page, payload in pages.items()}
    assert {r[0]: tuple(r)[1:5] for r in queries.archived_pages(spark, tiny_root).collect()} == expected
