"""Finding benchmark passages in documents, edited copies included.

Comparing by edit distance everywhere is far too slow, so random walks come first.  A
walk reads a text from some character on, writes down where it stands, and then steps
ahead or stays, as a random bit for that character and that moment says.  Two walks
that an edit has parted soon fall into step again, so what they write differs in few
places: edits become differing positions.  Some positions of each walk, taken
together, are its key.  Walks start at every character of the items and of the
documents.  Equal keys vote for the window where a copy of the item would begin, and a
window with votes from enough parts of the item is verified by true edit distance.
How many are enough is found for every item by editing copies of it up to the limit,
also in the least favourable way, evenly.  Documents only meet items that share keys.

Items are measured in characters, so scripts without blanks are searched alike.  Case
(A-Z) and the kind and length of white space do not count.  Items too short for the
walks are searched for by parts: with fewer edits than parts, one part is intact.
Every item that is not blank can be found, so a very short one is found in many texts.
Null and blank items match nothing, and neither does a null or empty document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.batches import text_chunks

WALKS = 2                # walks from each character, with random bits of their own
STEPS = 14               # steps of a walk; every other one enters the key
KEY_BITS = 20
WEIGHT_BITS = 5
HEAVIEST = (1 << WEIGHT_BITS) - 1
WINDOW_BITS = 26
COMMON = 6_000           # keys that make up more than one in so many are left out
PART = 8                 # characters of an item that have one vote together
WINDOW = 32              # beginnings of copies that are counted together
CHARS_AT_ONCE = 1 << 17
WALKS_AT_ONCE = 1 << 14  # few enough for the processor's cache
TRIALS = 60              # edited copies of each kind that tell how many votes are enough
FEWEST = 1               # votes that an item must be able to count on
LONGEST_ROW = 1_024      # stretches up to this length are verified side by side
ROWS_AT_ONCE = 1_024
ITEMS_AT_ONCE = 1_000


def fewest_edits(item: str, text: str) -> int:
    """Edit distance between ``item`` and the part of ``text`` most like it, by bit-parallel columns."""
    at: dict[str, int] = {}
    for k, char in enumerate(item):
        at[char] = at.get(char, 0) | 1 << k
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = every, 0, len(item)
    best = edits
    for char in text:
        equal = at.get(char, 0)
        diagonal = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (every & ~(diagonal | up)), up & diagonal
        edits += bool(rise & last) - bool(fall & last)
        best = min(best, edits)
        rise, fall = rise << 1, fall << 1
        stay = equal | down
        up, down = (fall | ~(stay | rise)) & every, rise & stay & every
    return best


def letter_places(item: str) -> tuple[np.ndarray, np.ndarray]:
    """The characters of ``item`` and the places of each as bits of 64-bit words; the last row is for all others.

    Items end at the highest bit.  The bits below them match everything, which costs no edits.
    """
    words = -(-len(item) // 64)
    free = 64 * words - len(item)
    chars, place = np.unique(_codes(item), return_inverse=True)
    bits = np.zeros((len(chars) + 1, 64 * words), np.uint8)
    bits[:, :free] = 1
    bits[place, free + np.arange(len(item))] = 1
    return chars, np.packbits(bits, axis=1, bitorder="little").view("<u8")


def fewest_edits_each(items: list[str], texts: list[str],
                      letters: list[tuple[np.ndarray, np.ndarray]] | None = None) -> np.ndarray:
    """``fewest_edits`` of each item and the text beside it, all pairs side by side.

    ``letters`` holds the ``letter_places`` of each item, if they are known already.
    """
    letters = letters or [letter_places(item) for item in items]
    words = max(masks.shape[1] for _, masks in letters)
    equal = np.full((max(map(len, texts)), words, len(items)), np.iinfo(np.uint64).max, np.uint64)
    up = np.zeros((words, len(items)), np.uint64)
    for k, (text, (chars, masks)) in enumerate(zip(texts, letters)):
        own, first = _codes(text), words - masks.shape[1]
        at = np.minimum(chars.searchsorted(own), len(chars) - 1)
        equal[:len(own), first:, k] = masks[np.where(chars[at] == own, at, len(chars))]
        equal[len(own):, first:, k] = masks[-1]
        up[first:, k] = ~masks[-1]
    down, one, top = np.zeros_like(up), np.uint64(1), np.uint64(63)
    edits = np.array([len(item) for item in items])
    best = edits.copy()

    def shifted(bits: np.ndarray) -> np.ndarray:
        moved = bits << one
        moved[1:] |= bits[:-1] >> top
        return moved

    for column in equal:
        total = (column & up) + up
        carry = (total < up).astype(np.uint64)
        for k in range(1, words):
            total[k] += carry[k - 1]
            carry[k] |= total[k] < carry[k - 1]
        diagonal = (total ^ up) | column
        rise, fall = down | ~(diagonal | up), up & diagonal
        edits += (rise[-1] >> top).astype(np.int64) - (fall[-1] >> top).astype(np.int64)
        np.minimum(best, edits, out=best)
        rise, fall, stay = shifted(rise), shifted(fall), column | down
        up, down = fall | ~(stay | rise), rise & stay
    return best


def _plain(text: str | None) -> str:
    return b" ".join((text or "").encode("utf-8", "replace").lower().split()).decode()


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _walk_keys(codes: np.ndarray) -> np.ndarray:
    """The keys of the walks that start at each character, for one set of random bits after the other."""
    return np.concatenate([_keys_of_walk(codes, walk) + np.uint32(walk << KEY_BITS) for walk in range(WALKS)])


def _keys_of_walk(codes: np.ndarray, walk: int) -> np.ndarray:
    padded = np.concatenate([codes, np.zeros(STEPS, np.uint32)])
    found = [np.zeros(0, np.uint32)]
    for begin in range(0, len(codes), WALKS_AT_ONCE):
        # Bit t of a character's number tells whether a walk that stands on it goes ahead at step t.
        chars = (padded[begin:begin + WALKS_AT_ONCE + STEPS] + np.uint32(walk << 24)) * np.uint32(0x9E3779B1)
        for shift, factor in ((15, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
            chars = (chars ^ chars >> np.uint32(shift)) * np.uint32(factor)
        # From the last step to the first: what is written from here on, for walks at every place.
        written = np.zeros(len(chars) + 1, np.uint32)
        here, next_one = written[:-1], written[1:]
        for step in reversed(range(STEPS)):
            ahead = ((chars << np.uint32(31 - step)).view(np.int32) >> 31).view(np.uint32)
            here ^= (here ^ next_one) & ahead
            if step % 2 == 0:
                here ^= chars
                here *= np.uint32(0x01000193)
                here ^= here >> np.uint32(15)
        found.append((here * np.uint32(0x85EBCA6B) >> np.uint32(32 - KEY_BITS))[:len(codes) - begin][:WALKS_AT_ONCE])
    return np.concatenate(found)


def _edited(codes: np.ndarray, edits: int) -> Iterator[np.ndarray]:
    """Copies with ``edits`` characters replaced, left out or doubled, spread evenly or at random."""
    rng = np.random.default_rng(len(codes))
    for trial in range(TRIALS):
        even = (np.arange(edits) * len(codes) // max(1, edits) + trial) % len(codes)
        for times in (0, 1, 2):
            copy, repeats = codes.copy(), np.ones(len(codes), np.int64)
            copy[even] = rng.choice(codes, edits) if times == 1 else copy[even]
            repeats[even] = times
            yield np.repeat(copy, repeats)
        copy, repeats, places = codes.copy(), np.ones(len(codes), np.int64), rng.permutation(len(codes))[:edits]
        copy[places] = rng.choice(codes, edits)
        repeats[places] = rng.integers(0, 3, edits)
        yield np.repeat(copy, repeats)


class ItemIndex:
    """The walks of a block of benchmark items, and how many votes a copy of each gets."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float, recall: float):
        plain = [(number, text) for number, body in items if (text := _plain(body))]
        self.ids, self.texts = [number for number, _ in plain], [text for _, text in plain]
        self.most = [int(max_edits * len(text) + 1e-9) for text in self.texts]
        self.letters = [letter_places(text) if len(text) <= LONGEST_ROW else None for text in self.texts]
        codes = [_codes(text) for text in self.texts]
        self.longest = max(map(len, codes), default=0)
        keys = np.concatenate([np.zeros(0, np.uint32), *map(_walk_keys, codes)])
        places = np.concatenate([np.zeros(0, np.int64), *[np.tile(np.arange(len(own)), WALKS) for own in codes]])
        owners = np.repeat(np.arange(len(codes)), [WALKS * len(own) for own in codes])
        every = np.bincount(keys, minlength=WALKS << KEY_BITS)
        order = np.argsort(keys, kind="stable")
        order = order[every[keys[order]] <= max(4, len(keys) // WALKS // COMMON)]
        # What follows an item in a document is unknown, so walks that may leave the item say nothing.
        order = order[places[order] + STEPS <= np.array([len(own) for own in codes], np.int64)[owners[order]]]
        # How often a window of text holds the key by chance, going by the other items.
        chance = (every[keys[order]] - 0.5) / max(1, len(keys)) * WALKS * 2 * WINDOW
        weights = np.clip(np.round(2 * np.log2(1 / chance)), 1, HEAVIEST).astype(np.int64)
        # A vote is one number: item, window, part and walk, weight.  Only the window depends on the text.
        parts = places[order] // PART * WALKS + (keys[order] >> KEY_BITS)
        self.window_at = WEIGHT_BITS + int(self.longest // PART * WALKS + WALKS).bit_length()
        self.votes = owners[order] << (self.window_at + WINDOW_BITS) | parts << WEIGHT_BITS | weights
        self.places = places[order]
        self.count = np.bincount(keys[order], minlength=WALKS << KEY_BITS).astype(np.int32)
        self.known = self.count > 0
        self.first = np.cumsum(self.count, dtype=np.int64) - self.count
        self.needed = np.array([self._votes_of_copies(k, own, recall) for k, own in enumerate(codes)], np.int64)
        self.by_parts = np.flatnonzero(self.needed < FEWEST).tolist()
        self.needed[self.by_parts] = np.iinfo(np.int64).max

    def _votes_of_copies(self, item: int, codes: np.ndarray, recall: float) -> int:
        """The votes that a share ``recall`` of copies with the most edits get, whatever kind of edits they have."""
        slot = 3 * len(codes) + WINDOW
        text = np.zeros(slot * 4 * TRIALS, np.uint32)
        for k, copy in enumerate(_edited(codes, self.most[item])):
            # Copies begin anywhere in a window.
            begin = slot * k + len(codes) + k // 4 * WINDOW // TRIALS
            text[begin:begin + len(copy)] = copy
        owners, windows, votes = self._votes(text)
        own, most = owners == item, np.zeros(4 * TRIALS, np.int64)
        trial = np.clip((windows[own] * WINDOW - self.longest) // slot, 0, 4 * TRIALS - 1)
        np.maximum.at(most, trial, votes[own])
        # Trials vary, so only three quarters of the misses allowed are planned for.
        return int(np.quantile(most.reshape(TRIALS, 4), 0.75 * (1 - recall), axis=0, method="lower").min())

    def _votes(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items, windows where copies would begin (counted from one longest item before the text) and their votes."""
        keys = _walk_keys(codes)
        at = np.flatnonzero(self.known[keys])
        keys = keys[at]
        times = self.count[keys]
        ends = np.cumsum(times, dtype=np.int64)
        entry = np.repeat(self.first[keys] - ends + times, times) + np.arange(len(times) and ends[-1])
        window = (np.repeat(at % max(1, len(codes)) + self.longest, times) - self.places[entry]) // WINDOW
        votes = np.sort(self.votes[entry] | window << self.window_at)
        # Of the votes of a part and walk for a window, the heaviest counts.
        votes = votes[np.diff(votes >> WEIGHT_BITS, append=-1) != 0]
        found = votes >> self.window_at
        begins = np.flatnonzero(np.diff(found, prepend=-1))
        sums = np.append(0, np.cumsum(votes & HEAVIEST))
        total, found = np.diff(sums[np.append(begins, len(votes))]), found[begins]
        # A copy may begin near the end of a window, so the next one counts too.
        both = total.copy()
        both[:-1] += np.where(np.diff(found) == 1, total[1:], 0)
        return found >> WINDOW_BITS, found & ((1 << WINDOW_BITS) - 1), both

    def _stretches(self, codes: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items and the stretches of ``codes`` that may hold copies of them: item, first and last character."""
        if len(self.by_parts) == len(self.texts):
            return
        overlap = 2 * self.longest + 2 * WINDOW
        step = max(CHARS_AT_ONCE, overlap)
        for begin in range(0, len(codes), step):
            items, windows, votes = self._votes(codes[begin:begin + step + overlap])
            enough = votes >= self.needed[items]
            items, windows = items[enough], windows[enough]
            cuts = np.flatnonzero((np.diff(items, prepend=-1) != 0) | (np.diff(windows, prepend=-1) > 1))
            for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(items)]):
                item = int(items[a])
                # Edits shift the places of later characters, and with them the window they vote for.  From any
                # voter on, too, a copy is longer by its edits at most.
                spare, copy = self.most[item], len(self.texts[item]) + self.most[item]
                start = begin - self.longest + int(windows[a]) * WINDOW - spare
                end = begin - self.longest + (int(windows[b - 1]) + 2) * WINDOW + copy
                # Long stretches are cut into parts that overlap by the longest copy.
                while end - start > 4 * copy:
                    yield item, start, start + 3 * copy
                    start += 2 * copy
                yield item, start, end

    def matches(self, texts: list[str | None]) -> list[list[dict]]:
        """The items found in each text."""
        plain = [_plain(text) for text in texts]
        begins = np.cumsum([0, *[len(text) + 1 for text in plain]])
        found: list[dict[int, int]] = [{} for _ in texts]

        def note(doc: int, item: int, edits: int) -> None:
            if edits <= self.most[item]:
                found[doc][item] = min(edits, found[doc].get(item, edits))

        short = []
        for item, first, last in self._stretches(_codes("\n".join(plain))):
            doc = max(0, int(np.searchsorted(begins, first, "right")) - 1)
            while doc < len(plain) and begins[doc] < last:
                begin = int(begins[doc])
                stretch = plain[doc][max(0, first - begin):last - begin]
                if len(stretch) < len(self.texts[item]) - self.most[item]:
                    pass
                elif max(len(stretch), len(self.texts[item])) > LONGEST_ROW:
                    note(doc, item, fewest_edits(self.texts[item], stretch))
                else:
                    short.append((doc, item, stretch))
                doc += 1
        # Rows that are searched together should need the same number of words and steps.
        short.sort(key=lambda row: (-(-len(self.texts[row[1]]) // 64), len(row[2])))
        for k in range(0, len(short), ROWS_AT_ONCE):
            rows = short[k:k + ROWS_AT_ONCE]
            for (doc, item, _), edits in zip(rows, fewest_edits_each([self.texts[i] for _, i, _ in rows], [text for _, _, text in rows],
                                                                     [self.letters[i] for _, i, _ in rows]).tolist()):
                note(doc, item, edits)
        for item in self.by_parts:
            whole, parts = self.texts[item], self.most[item] + 1
            cuts = [len(whole) * k // parts for k in range(parts + 1)]
            pieces = {whole[a:b] for a, b in zip(cuts, cuts[1:])}
            for doc, text in enumerate(plain):
                if whole in text:
                    note(doc, item, 0)
                elif parts > 1 and any(piece in text for piece in pieces):
                    note(doc, item, fewest_edits(whole, text))
        return [[{"item_id": self.ids[i], "edits": e, "similarity": 1 - e / len(self.texts[i])}
                 for i, e in sorted(row.items())] for row in found]


def _block_search(spark: SparkSession, index: ItemIndex) -> Callable[[Column], Column]:
    known = spark.sparkContext.broadcast(index)

    @F.pandas_udf("array<struct<item_id: long, edits: int, similarity: double>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([m for chunk in text_chunks(texts) for m in known.value.matches(chunk)], dtype=object)

    return search


def leak_finder(benchmark: DataFrame, item_id: str = "item_id", item_text: str = "text", max_edits: float = 0.2,
                recall: float = 0.9) -> Callable[[Column], Column]:
    """A column function from a text to the benchmark items in it, up to ``max_edits`` of an item's characters.

    The items are taken in blocks of bounded size, each searched for in all texts.
    """
    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item_id).cast("long"), item_text).distinct() \
        .orderBy(item_id, item_text).toLocalIterator()
    searches = []
    while block := [tuple(row) for row in islice(items, ITEMS_AT_ONCE)]:
        searches.append(_block_search(benchmark.sparkSession, ItemIndex(block, max_edits, recall)))
    nothing = F.expr("cast(array() as array<struct<item_id: long, edits: int, similarity: double>>)")
    return lambda text: F.concat(nothing, *[search(text) for search in searches])
