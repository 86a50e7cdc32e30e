"""Dividing Arrow batches of texts into pieces that fit in a worker's memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

CHUNK_CHARS = 2_000_000


def text_chunks(texts: Iterable[str | None], chars: int = CHUNK_CHARS) -> Iterator[list[str | None]]:
    """Consecutive texts of ``chars`` characters together at most, or one longer text alone."""
    chunk, size = [], 0
    for text in texts:
        length = len(text) if isinstance(text, str) else 0
        if chunk and size + length > chars:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += length
    if chunk:
        yield chunk
