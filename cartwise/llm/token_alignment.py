"""Aligning the tokens of two tokenizers, and counting which tokens stand for each other.

Both tokenizers read each whole text.  Neither joins a word to the blank after it, so the
text is cut before such blanks, and tokens of both end at every cut.  The same part always
has the same tokens, so each one is tokenized and aligned once and remembered.  Inside a
part the tokens fall into the smallest groups that cover the same bytes, and the two tokens
that end a group are linked.

The first tokenizer is a byte-level one of the ``tokenizers`` library and reads the text
after a blank, the second a ``sentencepiece`` model that adds this blank itself.  Special
tokens are plain text to both.  Null and empty texts, and texts that either tokenizer does
not give back byte by byte, have no tokens.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwise.llm.batches import text_chunks
from cartwise.llm.bpe import ForcedBoundaryCodec
from cartwise.llm.storage import stored

# Words remembered per Python worker, and characters aligned at once; they bound memory only.
REMEMBERED = 600_000
CHUNK_CHARS = 500_000
# At most this many pairs can each make up more than one part in as many of all links.
MOST_FREQUENT_PAIRS = 500_000

# Blanks begin a new word for both tokenizers, unless other white space precedes them or the text ends.
CUT = re.compile(r"(?<=\S)(?= +[^ ])")


class Aligner:
    """Tokenizes and aligns texts with one byte-level vocabulary and one sentencepiece model."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor

        parsed = json.loads(definition)
        self.codec = ForcedBoundaryCodec(json.dumps(parsed | {"added_tokens": []}))
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.bytes_a = self.codec.token_bytes
        self.bytes_b = [self._piece_bytes(k) for k in range(self.pieces.vocab_size())]
        # What a token adds: its bytes' number and its id in print.
        self.tokens_a, self.tokens_b = ([(len(t), str(k)) for k, t in enumerate(tokens)] for tokens in (self.bytes_a, self.bytes_b))
        self.known: dict[str, tuple[int, int, str, bytes] | None] = {}

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.pieces.id_to_piece(number)
        return bytes.fromhex(piece[3:5]) if self.pieces.is_byte(number) else piece.replace("▁", " ").encode()

    def _learn(self, parts: set[str]) -> None:
        """Tokenize and align parts not met before.  Neither tokenizer joins what lies on both sides of a cut."""
        new = list(parts.difference(self.known))
        second = self.pieces.encode([part[1:] for part in new], num_threads=1)
        for part, first, ids_b in zip(new, self.codec.tokenizer.encode_batch_fast(new, add_special_tokens=False), second):
            self.known[part] = self._align(part.encode("utf-8", "replace"), first.ids, ids_b)

    def _align(self, whole: bytes, ids_a: list[int], ids_b: list[int]) -> tuple[int, int, str, bytes] | None:
        """The numbers of tokens, the groups as ``a,a|b;a|b,b``, and a number for each pair of linked tokens.

        None unless both tokenizers give back the bytes of the part.
        """
        if b"".join([self.bytes_a[a] for a in ids_a]) != whole or b"".join([self.bytes_b[b] for b in ids_b]) != whole:
            return None
        tokens_a, tokens_b, size_b = self.tokens_a, self.tokens_b, len(self.bytes_b)
        groups, links, rest_b = [], [], iter(ids_b)
        end_a, end_b, text_a, text_b = 0, 0, "", ""
        for a in ids_a:
            size, name = tokens_a[a]
            end_a += size
            text_a = f"{text_a},{name}" if text_a else name
            while end_b < end_a:
                b = next(rest_b)
                size, name = tokens_b[b]
                end_b += size
                text_b = f"{text_b},{name}" if text_b else name
            if end_a == end_b:
                groups.append(f"{text_a}|{text_b}")
                links.append(a * size_b + b)
                text_a = text_b = ""
        return len(ids_a), len(ids_b), ";".join(groups), array("q", links).tobytes()

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, str, np.ndarray]]:
        """For each text the numbers of tokens, the groups, and the pairs of its links."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        split = [CUT.split(f" {text}") if text else [] for text in texts]
        self._learn(set().union(*split))
        for parts in split:
            found = [self.known[part] for part in parts]
            if not found or None in found:
                yield 0, 0, "", np.zeros(0, np.int64)
                continue
            sizes_a, sizes_b, groups, links = zip(*found)
            yield sum(sizes_a), sum(sizes_b), ";".join(groups), np.frombuffer(b"".join(links), np.int64)


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


SCHEMA = "n_a long, n_b long, n_groups long, groups string, links array<struct<pair: long, b: int, n: int>>"


def _columns(rows: list[tuple[int, int, str, np.ndarray]], size_b: int) -> list[pa.Array]:
    counted = [np.unique(pairs, return_counts=True) for *_, pairs in rows]
    pairs = np.concatenate([p for p, _ in counted])
    numbers = np.concatenate([n for _, n in counted])
    links = pa.StructArray.from_arrays([pa.array(pairs), pa.array((pairs % size_b).astype(np.int32)),
                                        pa.array(numbers.astype(np.int32))], ["pair", "b", "n"])
    offsets = np.cumsum([0, *[len(p) for p, _ in counted]]).astype(np.int32)
    return [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
            pa.array([len(r[3]) for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.string()),
            pa.ListArray.from_arrays(pa.array(offsets), links)]


def _alignment(definition, model, schema: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition.value, model.value)
        for batch in batches:
            done = 0
            for chunk in text_chunks(map(pa.StringScalar.as_py, batch.column(1)), CHUNK_CHARS):
                rows = list(aligner.align(chunk))
                ids = batch.column(0).slice(done, len(chunk))
                yield pa.RecordBatch.from_arrays([ids, *_columns(rows, len(aligner.bytes_b))], schema)
                done += len(chunk)
    return align


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_model: str, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Per document its id, ``n_a``, ``n_b``, ``n_groups``, ``groups`` and counted ``links``.

    ``groups`` lists the ids of both tokenizers, group by group: ``a1,a2|b1;a3|b2,b3``.
    The tokenizers' files are read here and sent to the executors (a few megabytes).
    """
    context = docs.sparkSession.sparkContext
    with open(byte_tokenizer, encoding="utf-8") as file:
        definition = context.broadcast(file.read())
    with open(piece_model, "rb") as file:
        model = context.broadcast(file.read())
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = StructType(rows.schema.fields[:1] + StructType.fromDDL(SCHEMA).fields)
    return rows.mapInArrow(_alignment(definition, model, schema.names), schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, how many links hold it, and whether no other pair with the same second token has more."""
    counts = aligned.select(F.inline("links")).groupBy("pair", "b").agg(F.sum("n").alias("links"))
    most = F.max("links").over(Window.partitionBy("b"))
    return counts.select("pair", "links", (F.col("links") == most).alias("best"))


def link_support(aligned: DataFrame) -> DataFrame:
    """``aligned`` without its links, and how well all documents support them.

    ``n_links`` counts them, ``n_best`` those whose pair is the most frequent of its second token,
    and ``count_sum`` adds up the frequencies.  Pairs found in a large share of all links, whose
    number is bounded, are broadcast; the rows of the others are shuffled to meet their counts.
    """
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "alignments")
    counts = stored(pair_counts(aligned), "token-pairs")
    everything = counts.agg(F.sum("links")).first()[0] or 0
    is_frequent = F.col("links") > everything / MOST_FREQUENT_PAIRS
    frequent = F.broadcast(counts.where(is_frequent))
    links = aligned.select("row", F.inline("links"))
    met = links.join(frequent, "pair").unionByName(
        links.join(frequent, "pair", "left_anti").join(counts.where(~is_frequent), "pair"))
    support = met.groupBy("row").agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"),
                                     F.sum(F.col("n") * F.col("links")).alias("count_sum"))
    return aligned.drop("links").join(support, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])
