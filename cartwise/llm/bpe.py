"""Byte-pair encoding and decoding with forced boundaries.

A merge only ever produces tokens of the vocabulary.  Two neighbouring bytes
that stand next to each other in no token can therefore never be merged, and the
text may be cut between them before any merging is done.  Most texts fall into
short fragments that way, nearly all of which were met before, so encoding is
mostly looking up fragments and concatenating their packed ids.

Results equal those of the ``tokenizers`` library with the same byte-level file
and ``add_special_tokens=False``, truncation and padding switched off.  Nulls are
read as empty texts, and an empty text has no tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.batches import text_chunks

# Fragments remembered per Python worker; bounds memory only.
REMEMBERED = 200_000


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies print each byte as one visible character."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ForcedBoundaryCodec:
    """Encoder and decoder for one byte-level vocabulary file."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        parsed = json.loads(definition)
        added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        byte_of = _byte_of_character()
        vocabulary = parsed["model"]["vocab"]
        self.token_bytes = [b""] * (1 + max([*vocabulary.values(), *added.values()]))
        for token, number in vocabulary.items():
            if token not in added:
                self.token_bytes[number] = bytes(byte_of[c] for c in token)
        self.joined = np.zeros((256, 256), bool)
        for token in self.token_bytes:
            self.joined[list(token[:-1]), list(token[1:])] = True
        for content, number in added.items():
            self.token_bytes[number] = content.encode()
        self.added = {content: np.array([number], "<u4").tobytes() for content, number in added.items()}
        longest_first = sorted(added, key=len, reverse=True)
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, bytes] = {}

    def fragments(self, text: str) -> list[bytes]:
        """Cut ``text`` wherever a merge is impossible and splitting into words is unaffected.

        The character before a cut is never white space, because white space is
        divided by looking at what follows it.  An apostrophe stays with preceding
        punctuation, since it could otherwise begin a contraction.
        """
        raw = text.encode("utf-8", "replace")
        b = np.frombuffer(raw, np.uint8)
        if len(b) < 2:
            return [raw] if raw else []
        left, right = b[:-1], b[1:]
        letter = ((left | 32) >= 97) & ((left | 32) <= 122) | (left >= 48) & (left <= 57)
        visible = (left > 32) & (left < 127)
        # The last byte of a two-byte letter; none of those from 0xC3 on is white space.
        visible[1:] |= (left[1:] >= 128) & (b[:-2] >= 0xC3) & (b[:-2] < 0xE0)
        # The last byte of a three-byte character above the white space of 0xE3 0x80 0x80.
        visible[2:] |= (left[2:] >= 128) & (b[:-3] >= 0xE4)
        cut = ~self.joined[left, right] & visible & ((right & 0xC0) != 0x80) & ((right != 39) | letter)
        ends = (np.flatnonzero(cut) + 1).tolist()
        return [raw[s:e] for s, e in zip([0, *ends], [*ends, len(raw)])]

    def _learn(self, fragments: set[bytes]) -> None:
        """Encode fragments not met before; each is independent of the text around it."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(fragments.difference(self.known))
        if new:
            found = self.tokenizer.encode_batch_fast([f.decode() for f in new], add_special_tokens=False)
            self.known.update(zip(new, (np.array(e.ids, "<u4").tobytes() for e in found)))

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        pieces = [self.fragments(t) for t in texts]
        wanted = set().union(*pieces)
        self._learn(wanted)
        if not wanted <= self.known.keys():
            self._learn(wanted)
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, packed as little-endian unsigned 32-bit integers."""
        plain: list[str] = []
        layout: list[list[bytes | int]] = []
        for text in texts:
            parts = self.added_pattern.split(text) if text and self.added_pattern else [text or ""]
            layout.append([])
            for k, part in enumerate(parts):
                layout[-1].append(self.added[part] if k % 2 else len(plain))
                if not k % 2:
                    plain.append(part)
        packed = self._encode_plain(plain)
        return [b"".join(x if isinstance(x, bytes) else packed[x] for x in row) for row in layout]

    def decode(self, packed: bytes | None) -> str:
        """The text of packed ids, special tokens included."""
        numbers = np.frombuffer(packed or b"", "<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, numbers)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(definition: str) -> ForcedBoundaryCodec:
    return ForcedBoundaryCodec(definition)


class Codec:
    """Column functions that encode and decode with the vocabulary in ``tokenizer_file``.

    The file is read on the driver and sent to the executors (a few megabytes), so
    it need not exist on them.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            definition = spark.sparkContext.broadcast(file.read())

        @F.pandas_udf("binary")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = _codec(definition.value)
            for texts in batches:
                yield pd.Series([p for chunk in text_chunks(texts) for p in codec.encode(chunk)], dtype=object)

        @F.pandas_udf("string")
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = _codec(definition.value)
            for packed in batches:
                yield pd.Series([codec.decode(p) for p in packed], dtype=object)

        @F.pandas_udf("token_ids binary, decoded string")
        def encode_and_decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            codec = _codec(definition.value)
            for texts in batches:
                ids = [p for chunk in text_chunks(texts) for p in codec.encode(chunk)]
                yield pd.DataFrame({"token_ids": pd.Series(ids, dtype=object),
                                    "decoded": pd.Series([codec.decode(p) for p in ids], dtype=object)})

        self._encode, self._decode, self._both = encode, decode, encode_and_decode

    def encode(self, text: Column) -> Column:
        """Token ids packed as little-endian unsigned 32-bit integers."""
        return self._encode(text)

    def decode(self, packed_ids: Column) -> Column:
        """The text of packed token ids."""
        return self._decode(packed_ids)

    def encode_and_decode(self, text: Column) -> Column:
        """Both in one pass, so that each task needs one Python worker: packed ``token_ids`` and their text ``decoded``."""
        return self._both(text)


def token_count(packed_ids: Column) -> Column:
    return (F.octet_length(packed_ids) / 4).cast("long")


def encode_documents(docs: DataFrame, codec: Codec, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the packed token ids of each text in column ``ids``."""
    return docs.withColumn(ids, codec.encode(F.col(text)))
