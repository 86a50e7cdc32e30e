"""Finding secrets in texts, with a random forest that removes false positives.

Passwords, keys and tokens look much like check sums, order numbers and file names.
Whatever is assigned to a password, secret, token or key is a candidate, of any length
and with any characters, and so is every run of letters, digits and ``+/_-`` with
``MIN_CHARS`` characters or more.  The forest tells them apart by length, by how characters follow
each other, by how much of the candidate a dictionary covers, by whether it is part
of a path, and by the words beside it.  It is trained on labelled findings.

Findings give positions (characters from 0, end excluded) and a digest, so that a
report does not spread the secrets.  Null and empty texts have no findings.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.storage import stored

MIN_CHARS = 12
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_\-]{{{MIN_CHARS},}}+={{0,2}}")
NAMES = re.compile(r"passw|passphrase|pwd|secret|token|key", re.IGNORECASE)
# What stands between such a name and its value, the rest of a longer name included.
GIVES = re.compile(r"""[\w\-]{0,64}+["']?\s*+(?::=|=>|=|:)\s*+""")
# The value: all between quotes, or all up to white space.
VALUE = re.compile(r""""((?:[^"\\\n]|\\.)++)"|'((?:[^'\\\n]|\\.)++)'|([^\s"'][^\s]*+)""")
WORD = re.compile(r"[^\W\d_]+")
NEIGHBOUR_SLOTS = 48
CONTEXT_CHARS = 40
FINDINGS = "array<struct<start: int, end: int, sha256: string, features: array<double>>>"


def _kind(char: str) -> int:
    return 0 if char.isdigit() else 1 if char.islower() else 2 if char.isupper() else 3


class Describer:
    """Turns a candidate and its surroundings into numbers."""

    def __init__(self, dictionary: list[str]):
        self.dictionary = set(dictionary)
        pairs = Counter(pair for word in dictionary for pair in zip(word, word[1:]))
        first = Counter(word[k] for word in dictionary for k in range(len(word) - 1))
        self.surprise = {p: -math.log2(n / first[p[0]]) for p, n in pairs.items()}

    def covered(self, letters: str) -> int:
        """Letters that dictionary words cover, taking the longest word at each place."""
        at = total = 0
        while at < len(letters):
            size = next((n for n in range(min(16, len(letters) - at), 3, -1) if letters[at:at + n] in self.dictionary), 0)
            total += size
            at += size or 1
        return total

    def features(self, text: str, start: int, end: int) -> list[float]:
        value, size = text[start:end], end - start
        kinds = [_kind(c) for c in value]
        shares = [kinds.count(k) / size for k in range(4)]
        changes = sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, size - 1)
        low = value.lower()
        pairs = [self.surprise.get(p, 10.0) for p in zip(low, low[1:]) if p[0].isalpha() and p[1].isalpha()]
        spread = -sum(n / size * math.log2(n / size) for n in Counter(value).values())
        words = sum(self.covered(run) for run in WORD.findall(low)) / size
        before, after = text[max(0, start - CONTEXT_CHARS):start], text[end:end + CONTEXT_CHARS]
        path = [float("/" in value), float(before[-1:] in ("/", "\\", ".")), float(bool(re.match(r"\.[a-z]{1,5}\b", after)))]
        beside = [0.0] * NEIGHBOUR_SLOTS
        for word in WORD.findall(before.lower())[-2:]:
            beside[crc32(word.encode()) % NEIGHBOUR_SLOTS] = 1.0
        given = [float(bool(re.search(r"[=:]\s*[\"']?$", before))), float(before[-1:] in ("'", '"'))]
        return [float(size), *shares, changes, float(np.mean(pairs)) if pairs else 0.0, spread, words, *path, *given, *beside]

    def findings(self, text: str | None) -> list[tuple]:
        text, spans = text or "", []
        for name in NAMES.finditer(text):
            gives = GIVES.match(text, name.end())
            # Names within a value say nothing, unless what they are given lies behind it.
            match = VALUE.match(text, gives.end()) if gives and (not spans or gives.end() >= spans[-1][1]) else None
            if match:
                start, end = match.span(match.lastindex)
                if match.lastindex == 3:
                    # Marks that end a clause or a call belong to the text around the value.
                    end = start + len(text[start:end].rstrip(",;.)\"'")) or end
                if end > start:
                    spans.append((start, end))
        assigned, at = len(spans), 0
        for match in CANDIDATE.finditer(text):
            while at < assigned and spans[at][1] <= match.start():
                at += 1
            if at == assigned or spans[at][0] >= match.end():
                spans.append(match.span())
        return [(start, end, hashlib.sha256(text[start:end].encode("utf-8", "replace")).hexdigest(),
                 self.features(text, start, end)) for start, end in sorted(spans)]


def common_words(docs: DataFrame, text: str = "text", words: int = 5_000) -> list[str]:
    """The most frequent words of 4 to 20 letters over all texts; of equally frequent ones, the first in order."""
    every = docs.select(F.explode(F.split(F.lower(text), " ")).alias("word")).where(F.length("word").between(4, 20))
    counts = every.groupBy("word").count().where(~F.col("word").rlike(r"[^\p{L}]"))
    return [row["word"] for row in counts.orderBy(F.desc("count"), "word").limit(words).collect()]


class SecretScanner:
    """Finds candidates in texts and judges them with a trained forest."""

    def __init__(self, spark: SparkSession, dictionary: list[str]):
        describer = spark.sparkContext.broadcast(Describer(dictionary))

        @F.pandas_udf(FINDINGS)
        def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([describer.value.findings(t) for t in texts], dtype=object)

        self._search = search
        self.forest: RandomForestClassificationModel | None = None

    def candidates(self, docs: DataFrame, text: str, *keep: str) -> DataFrame:
        """One row per candidate: the ``keep`` columns, ``start``, ``end``, ``sha256`` and ``features``."""
        found = docs.select(*keep, F.explode(self._search(F.col(text))).alias("_found"))
        return found.select(*keep, "_found.start", "_found.end", "_found.sha256",
                            array_to_vector("_found.features").alias("features"))

    def train(self, labelled: DataFrame, text: str = "text", label: str = "is_secret", max_findings: int = 50_000,
              trees: int = 60, seed: int = 17) -> SecretScanner:
        """Fit on the candidates in texts whose findings are labelled, ``max_findings`` of them at most."""
        found = labelled.select(F.col(label).cast("double").alias("_label"), F.explode(self._search(F.col(text))).alias("_found"))
        few = stored(found.where("_label is not null").select("_label", "_found.features").limit(max_findings), "findings")
        rows = few.select("_label", array_to_vector("features").alias("features"))
        forest = RandomForestClassifier(labelCol="_label", numTrees=trees, maxDepth=10, featureSubsetStrategy="0.3", seed=seed)
        self.forest = forest.fit(rows)
        return self

    def scan(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """All candidates with the forest's ``probability`` and verdict ``is_secret``."""
        judged = self.forest.transform(self.candidates(docs, text, doc_id))
        likely = vector_to_array("probability")[1]
        return judged.select(doc_id, "start", "end", "sha256", likely.alias("probability"), (likely >= 0.5).alias("is_secret"))
