"""Exact copies, aligned tokens and repeated phrases against brute force.  All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from cartwise.llm import exact_dedup, periodic_runs, token_alignment
from cartwise.llm.queries import phrase_repeats, piece_model_file, tokenizer_file

WORDS = "the of and river stone window letter garden seven candle".split()
ODD = [(1, "same  text\n"), (2, "same text "), (3, "Same text"), (4, None), (5, ""), (6, " \t"), (7, "same\vtext "), (7, "same text "),
       (None, "same text "), (None, "alone"), (8, "é\xa0日"), (9, "x" * 200_000), (10, "x" * 200_000), (7, "same text ")]
SCHEMA = "doc_id long, text string, hash string, body int, links string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, "h", 1, "l") for i, t in ODD], SCHEMA)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("content_hash", [F.md5, lambda body: F.char_length(body).cast("string"), lambda body: F.lit("one")])
def test_copies_are_grouped_by_their_bytes_whatever_the_hash(odd_docs, content_hash):
    plain = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in ODD]
    expected = Counter()
    for body, size in Counter(b for _, b in plain).items():
        ids = [i for i, b in plain if b == body]
        first = min((i for i in ids if i is not None), default=None)
        kept = ids.index(first)
        expected.update((i, first, size, k == kept, sha(body)) for k, i in enumerate(ids))
    assert Counter(map(tuple, exact_dedup.copy_groups(odd_docs, content_hash=content_hash).collect())) == expected


def test_dropping_copies_keeps_one_row_of_each_text(odd_docs):
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4, 6, 8, 9]
    assert exact_dedup.drop_copies(odd_docs.limit(0)).count() == 0


def test_many_copies_of_one_text_and_few_of_others_agree_with_sql(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "hot text").otherwise(
        F.concat(F.lit("text "), F.floor(F.col("id") / 6))).alias("text"))
    documents = docs.toPandas()  # read by the SQL below
    expected = duckdb.sql(exact_dedup.EXACT_COPIES_SQL).fetchall()
    assert len(documents) == 6000 and sorted(map(tuple, exact_dedup.copy_groups(docs).collect())) == sorted(expected)


def brute_alignment(texts):
    """Groups of every text by comparing byte ends one by one, then counts over all texts."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(tokenizer_file()), SentencePieceProcessor(model_file=piece_model_file())
    first.encode_special_tokens = True
    rows = []
    for text in texts:
        whole = f" {text}".encode()
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts_a = [bytes(_byte(c) for c in first.id_to_token(k)) for k in a]
        parts_b = [bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode()
                   for k in b for p in [second.id_to_piece(k)]]
        if not text or b"".join(parts_a) != whole or b"".join(parts_b) != whole:
            rows.append(([], [], [], []))
            continue
        ends_a, ends_b = [{len(b"".join(p[:k + 1])): k for k in range(len(p))} for p in (parts_a, parts_b)]
        groups, links, x, y = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            i, j = ends_a[end], ends_b[end]
            groups.append(",".join(map(str, a[x:i + 1])) + "|" + ",".join(map(str, b[y:j + 1])))
            links.append((a[i], b[j]))
            x, y = i + 1, j + 1
        rows.append((a, b, groups, links))
    counts = Counter(link for *_, links in rows for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(len(a), len(b), len(groups), ";".join(groups), len(links), sum(counts[p] == best[p[1]] for p in links),
             sum(counts[p] for p in links)) for a, b, groups, links in rows]


def _byte(char: str) -> int:
    """The byte that a byte-level vocabulary prints as ``char``."""
    hidden = [b for b in range(256) if not (0x21 <= b < 0x7F or 0xA1 <= b < 0xAD or 0xAE <= b)]
    return hidden[ord(char) - 256] if ord(char) >= 256 else ord(char)


def test_alignment_equals_comparing_every_end(spark):
    rnd = random.Random(3)
    parts = [*WORDS, " ", "  ", "\n", "'s", "é", "日本", "😀", "Ж", "<|endoftext|>", "<s>", "<0x0A>", "12", "!", "\t", "\xa0", "un"]
    texts = ["".join(rnd.choice(parts) + " " * rnd.randint(0, 1) for _ in range(rnd.randint(1, 25))) for _ in range(400)]
    texts += [None, "", " ", "a ▁ sign", "x" * 3000, " ".join(WORDS * 500), texts[0], texts[0]]
    docs = spark.createDataFrame([(k, t, "n") for k, t in enumerate(texts)], "doc_id long, text string, pair string").repartition(3)
    aligned = token_alignment.align_documents(docs, tokenizer_file(), piece_model_file())
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum)
           for r in token_alignment.link_support(aligned).collect()}
    assert [got[k] for k in range(len(texts))] == brute_alignment(texts)
    nothing = token_alignment.align_documents(docs.limit(0), tokenizer_file(), piece_model_file())
    assert token_alignment.link_support(nothing).count() == 0


def test_known_words_are_aligned_without_reading_their_tokens_again():
    with open(tokenizer_file(), encoding="utf-8") as first, open(piece_model_file(), "rb") as second:
        aligner = token_alignment.Aligner(first.read(), second.read())
    (n_a, n_b, groups, pairs), = aligner.align(["the river and the stone"])
    aligner.bytes_a = [None] * len(aligner.bytes_a)
    (again_a, again_b, again, same), = aligner.align(["the river and the stone"])
    assert (again_a, again_b, again, same.tolist()) == (n_a, n_b, groups, pairs.tolist())
    assert groups.count(";") + 1 == len(pairs) > 0


def test_rare_pairs_are_counted_like_frequent_ones(spark, monkeypatch):
    docs = spark.createDataFrame([(k, " ".join(WORDS[k % 7:])) for k in range(40)], "doc_id long, text string")
    aligned = token_alignment.align_documents(docs, tokenizer_file(), piece_model_file()).cache()
    expected = sorted(map(tuple, token_alignment.link_support(aligned.drop("groups")).collect()))
    monkeypatch.setattr(token_alignment, "MOST_FREQUENT_PAIRS", 9)
    assert sorted(map(tuple, token_alignment.link_support(aligned.drop("groups")).collect())) == expected


def brute_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        k = 0
        while k + q < len(words):
            end = k
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            size = end + q - k
            if end > k and size >= max(6, 4 * q) and not any(
                    words[k:end + q - r] == words[k + r:end + q] for r in range(1, q)):
                found.append((k, size, q))
            k = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_trying_every_period():
    rnd = random.Random(1)
    for _ in range(400):
        texts = []
        for _ in range(rnd.randint(1, 5)):
            base = [rnd.choice("abcd"[:rnd.randint(1, 4)]) for _ in range(rnd.randint(1, 12))]
            texts.append([w for _ in range(rnd.randint(0, 4)) for w in rnd.choice([base, base[:3], base[2:4]]) * rnd.randint(0, 6)])
        for words, (n, runs, collapsed) in zip(texts, periodic_runs.repeated_phrases([" ".join(t) for t in texts])):
            expected = brute_runs(words)
            assert n == len(words) and [tuple(r) for r in runs.tolist()] == expected
            kept = [w for k, w in enumerate(words) if not any(s + q <= k < s + size for s, size, q in expected)]
            assert collapsed == " ".join(kept)


def test_repeats_are_reported_for_every_document(spark):
    rows = [(1, "say it " * 5 + "now"), (2, None), (3, ""), (4, "no repeats here"), (4, "no repeats here"), (None, "x\xa0y\n" * 7),
            (5, "a a a a a a b c b c b c b c b c b c"), (6, " ".join(WORDS) * 3000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, runs int")
    got = Counter(map(tuple, phrase_repeats(docs).collect()))
    nothing = (0, None, None, None, None, sha(""))
    assert got[(1, 1, 0, 10, 2, 5000, sha("0,10,2\n"), sha("say it now"))] == 1
    assert got[(2, *nothing, sha(""))] == got[(3, *nothing, sha(""))] == 1 and got[(4, *nothing, sha("no repeats here"))] == 2
    assert got[(None, 1, 0, 7, 1, 7000, sha("0,7,1\n"), sha("x\xa0y"))] == 1
    assert got[(5, 2, 0, 6, 1, 6000, sha("0,6,1\n6,12,2\n"), sha("a b c"))] == 1
    assert sum(got.values()) == len(rows) and phrase_repeats(docs.limit(0)).count() == 0
