"""Finding phrases that a text repeats over and over, and cutting them down to one.

A run is a stretch of words with a smallest period: words that far apart are equal.  It
counts if it holds four periods and six words, and no word beside it would continue it.

A run with period ``q`` covers four neighbouring multiples of ``q``, whose words are
equal.  Such places are quickly found for every period.  How far the equality reaches on
both sides is then read off a grammar, made by recompression: in turn, blocks of one
symbol and pairs of neighbouring symbols become new symbols.  Equal stretches are
compressed alike but for their edges, so comparing two places takes a few steps along
large symbols instead of one for each word.

Words are separated by ASCII white space.  Null, empty and blank texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwise.llm.batches import text_chunks

PERIODS, WORDS = 4, 6    # what a run holds at least
MOST_LEVELS = 64


class RunLengthGrammar:
    """Levels of ever larger symbols over one sequence, to compare what follows or precedes two places."""

    def __init__(self, sequence: np.ndarray):
        rng = np.random.default_rng(7)
        self.size = len(sequence)
        # The highest level on which a symbol begins at each place.
        self.top = np.zeros(self.size + 1, np.int8)
        self.levels: list[tuple[np.ndarray, ...]] = []
        symbols, starts = sequence, np.arange(self.size + 1)
        while True:
            edges = np.concatenate([[0], np.flatnonzero(symbols[1:] != symbols[:-1]) + 1, [len(symbols)]])
            block = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
            place = np.arange(len(symbols))
            self.top[starts] = len(self.levels)
            self.levels.append((starts, symbols, edges[1:][block] - place, place - edges[:-1][block] + 1))
            if len(edges) <= 2 or len(self.levels) == MOST_LEVELS:
                return
            symbols = self._named(symbols[edges[:-1]], np.diff(edges))
            starts = starts[edges]
            side = rng.integers(0, 2, symbols.max() + 1).astype(np.int8)[symbols]
            turn = np.diff(side)
            first = np.flatnonzero(turn == (1 if (turn == 1).sum() >= (turn == -1).sum() else -1))
            second = np.full(len(symbols), -1)
            second[first] = symbols[first + 1]
            stays = np.ones(len(symbols) + 1, bool)
            stays[first + 1] = False
            symbols, starts = self._named(symbols, second)[stays[:-1]], starts[stays]

    @staticmethod
    def _named(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """One number for each different pair of values."""
        a = np.unique(a, return_inverse=True)[1]
        return np.unique(a * (int(b.max()) + 2) + b + 1, return_inverse=True)[1]

    def common(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many equal elements follow places ``a`` and ``b``, or precede them; ``a`` is below ``b``."""
        length = np.zeros(len(a), np.int64)
        active = np.arange(len(a))
        while True:
            active = active[(a[active] - length[active] > 0) if back else (b[active] + length[active] < self.size)]
            if not len(active):
                return length
            shift = -length[active] if back else length[active]
            left, right = a[active] + shift, b[active] + shift
            level = np.minimum(self.top[left], self.top[right])
            moved = np.zeros(len(active), bool)
            for k in range(int(level.max()), -1, -1):
                open_ = np.flatnonzero(~moved & (level >= k))
                starts, symbols, ahead, behind = self.levels[k]
                x, y = np.searchsorted(starts, left[open_]) - back, np.searchsorted(starts, right[open_]) - back
                same = symbols[x] == symbols[y]
                open_, x, y = open_[same], x[same], y[same]
                repeats = behind if back else ahead
                length[active[open_]] += np.minimum(repeats[x], repeats[y]) * (starts[x + 1] - starts[x])
                moved[open_] = True
            active = active[moved]


def candidates(sequence: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods where the words at four neighbouring multiples of the period are equal."""
    places, periods = [np.zeros(0, np.int64)], [0]
    for q in range(1, longest // PERIODS + 1):
        grid = sequence[::q]
        equal = grid[1:] == grid[:-1]
        hits = np.flatnonzero(equal[2:] & equal[1:-1] & equal[:-2])
        if len(hits):
            places.append(hits * q)
            periods.append(q)
    return np.concatenate(places), np.repeat(periods, [len(p) for p in places])


def find_runs(sequence: np.ndarray, longest: int) -> np.ndarray:
    """Start, end and period of every run, by start and then period.

    Runs are sought among the whole sequence, where no stretch with a run exceeds ``longest``.
    """
    place, period = candidates(sequence, longest)
    if not len(place):
        return np.zeros((0, 3), np.int64)
    grammar = RunLengthGrammar(sequence)
    start = place - grammar.common(place, place + period, back=True)
    end = place + period + grammar.common(place, place + period)
    enough = end - start >= np.maximum(WORDS, PERIODS * period)
    runs = np.unique(np.column_stack([start, end, period])[enough], axis=0)
    # A stretch is also found with the multiples of its smallest period.
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def repeated_phrases(texts: list[str | None]) -> list[tuple[int, np.ndarray, str]]:
    """For each text its number of words, its runs (start, length, period), and the text without repeats."""
    words = [(text or "").encode("utf-8", "replace").split() for text in texts]
    numbers: dict[bytes, int] = {}
    begins = np.cumsum([0, *[len(own) + 1 for own in words]])
    sequence = np.zeros(begins[-1], np.int64)
    for k, own in enumerate(words):
        sequence[begins[k]:begins[k + 1] - 1] = [numbers.setdefault(word, len(numbers)) for word in own]
        sequence[begins[k + 1] - 1] = -1 - k  # parts the texts
    periodic = np.unique(np.searchsorted(begins, candidates(sequence, max(map(len, words)))[0], "right") - 1)
    found = {}
    if len(periodic):
        parts = [sequence[begins[k]:begins[k + 1]] for k in periodic]
        runs = find_runs(np.concatenate(parts), max(map(len, parts)))
        own_begins = np.cumsum([0, *map(len, parts)])
        limits = np.searchsorted(runs[:, 0], own_begins)
        for k, begin, low, high in zip(periodic.tolist(), own_begins, limits, limits[1:]):
            found[k] = runs[low:high] - [begin, begin, 0]
    rows = []
    for k, own in enumerate(words):
        runs = found.get(k, np.zeros((0, 3), np.int64))
        if len(runs):
            change = np.zeros(len(own) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 1], -1)
            own = compress(own, (np.cumsum(change) == 0).tolist())
        rows.append((len(words[k]), runs - np.outer(runs[:, 0], [0, 1, 0]), b" ".join(own).decode()))
    return rows


SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id, number of words, ``runs``, and the text ``collapsed`` to single phrases.

    Words are dropped that lie in any run after its first period; one blank joins the others.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    schema = StructType(rows.schema.fields[:1] + StructType.fromDDL(SCHEMA).fields)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for chunk in text_chunks(map(pa.StringScalar.as_py, batch.column(1))):
                found = repeated_phrases(chunk)
                runs = np.concatenate([own for _, own, _ in found])
                offsets = pa.array(np.cumsum([0, *[len(own) for _, own, _ in found]]).astype(np.int32))
                fields = pa.StructArray.from_arrays([pa.array(column) for column in np.ascontiguousarray(runs.T)],
                                                    ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(chunk)), pa.array([n for n, _, _ in found], pa.int64()),
                     pa.ListArray.from_arrays(offsets, fields), pa.array([t for _, _, t in found], pa.string())],
                    schema.names)
                done += len(chunk)

    return rows.mapInArrow(collapse, schema)
