"""Benchmark items in documents, also where a few of their words were changed.

The walk is the random-walk embedding of Chakraborty, Goldenberg and Koucký (2016): texts at a small
edit distance become sequences that agree in most places, so that samples of places find them.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilwatch.llm.common import kept, word_hashes

#: Windows begin at every STRIDE-th word of the documents; items are entered once for each way to lie
#: between those, less the words before the first such place.
STRIDE = 4
#: Independent walks, samples of places taken from each, and places in a sample. With one word in ten
#: replaced, dropped or added, 98 % of items meet in at least one sample; with one in seven, 89 %.
WALKS, SAMPLES, PLACES = 4, 8, 4
#: Samples find fewer of the longer items, so items of more than LONG words are entered as windows of WINDOW
#: words. One window that is found leads to the whole item.
LONG, WINDOW = 60, 40
#: Items that travel to the executors at once, long ones counted by their length; more take further columns, not more memory.
ITEMS_AT_ONCE = 20_000
#: Windows that walk side by side.
TOGETHER = 1 << 15
#: Leak reports of a text.
LEAKS = "array<struct<item:long,edits:int,first_word:int,words:int>>"


class ItemIndex:
    """Finds items in texts. Its size depends on the items alone."""

    def __init__(self, items: list[tuple[int | None, np.ndarray]], most_edits: float):
        self.items, self.most_edits = items, most_edits
        self.different = [set(words.tolist()) for _, words in items]
        windows = [(number, *window) for number, (_, words) in enumerate(items) for window in self._windows(len(words))]
        lengths = [max(length - STRIDE + 1, 1) for _, _, length in windows]
        self.sizes = sorted({self._size(n) for n in lengths})
        draw = np.random.default_rng(5)
        steps = self._steps(max(self.sizes, default=1))
        self.turns = draw.integers(0, 2**32, (WALKS, steps), dtype=np.uint32) | np.uint32(1)
        self.places = {
            (walk, size): np.array([np.sort(draw.choice(self._steps(size), PLACES, replace=False)) for _ in range(SAMPLES)])
            for walk in range(WALKS)
            for size in self.sizes
        }
        entries: dict[tuple[int, int, int], list[tuple[int, int, int]]] = {}
        for (number, start, _), length in zip(windows, lengths, strict=True):
            padded = np.concatenate([short(items[number][1][start:]), np.zeros(steps + STRIDE, np.uint32)])
            for sample, hashes in self._samples(padded, np.arange(STRIDE), [self._size(length)]):
                for offset, value in enumerate(hashes.tolist()):
                    entries.setdefault((*sample, value), []).append((number, start, offset))
        self.entries = entries
        self.seen: dict[tuple[int, int, int], np.ndarray] = {}
        for *sample, value in entries:
            self.seen.setdefault(tuple(sample), np.zeros(1 << 18, bool))[value >> 14] = True

    @staticmethod
    def _windows(words: int) -> list[tuple[int, int]]:
        """(start, length) of the windows by which an item of so many words is found."""
        if words <= LONG:
            return [(0, words)]
        return [(int(start), WINDOW) for start in np.linspace(0, words - WINDOW, -(-words // WINDOW))]

    @staticmethod
    def _size(words: int) -> int:
        """Items are grouped by the power of 1.5 that their length reaches."""
        return max(int(1.5 ** int(math.log(words, 1.5) + 1e-9)), PLACES)

    @staticmethod
    def _steps(size: int) -> int:
        return size * 3 // 2

    def _samples(self, words: np.ndarray, begins: np.ndarray, sizes: list[int]) -> Iterator[tuple[tuple[int, int, int], np.ndarray]]:
        """Walks on from each begin and gives, for each (walk, size, sample), a hash of what the walk
        met at the sampled places. A walk stays on a word or goes on, as the word and the step say."""
        for walk in range(WALKS):
            wanted: dict[int, list[tuple[int, int]]] = {}
            for size in sizes:
                for sample, places in enumerate(self.places[walk, size]):
                    for place in places.tolist():
                        wanted.setdefault(place, []).append((size, sample))
            hashes = {(size, sample): np.zeros(len(begins), np.uint32) for size in sizes for sample in range(SAMPLES)}
            at = begins.copy()
            for step in range(max(wanted) + 1):
                met = words[at]
                for key in wanted.get(step, ()):
                    hashes[key] ^= met
                    hashes[key] *= np.uint32(0x9E3779B1)
                at += (met * self.turns[walk, step]) >> np.uint32(31)
            for (size, sample), values in hashes.items():
                yield (walk, size, sample), values ^ (values >> np.uint32(15))

    def find(self, texts: list[str | None]) -> list[list[tuple[int | None, int, int, int]]]:
        """For each text its leaks: (item id, edits, first word, words), the best place of each item."""
        words = [word_hashes(text) if text else np.empty(0, np.uint64) for text in texts]
        bounds = np.cumsum([0, *map(len, words)])
        leaks: list[list[tuple[int | None, int, int, int]]] = [[] for _ in texts]
        if not self.entries or not bounds[-1]:
            return leaks
        line = np.concatenate([*(short(x) for x in words), np.zeros(self.turns.shape[1], np.uint32)])
        candidates = set()
        for begin in range(0, int(bounds[-1]), STRIDE * TOGETHER):
            begins = np.arange(begin, min(begin + STRIDE * TOGETHER, int(bounds[-1])), STRIDE)
            for sample, hashes in self._samples(line, begins, self.sizes):
                for k in np.flatnonzero(self.seen[sample][hashes >> np.uint32(14)]).tolist():
                    for number, start, offset in self.entries.get((*sample, int(hashes[k])), ()):
                        candidates.add((number, start, int(begins[k]) - offset))
        places: dict[tuple[int, int], set[int]] = {}
        for number, start, place in candidates:
            text = int(np.searchsorted(bounds, place + min(STRIDE, len(self.items[number][1])) - 1, side="right")) - 1
            if text < len(texts):
                places.setdefault((text, number), set()).add(place - start - int(bounds[text]))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for (text, number), begins in places.items():
            item = self.items[number][1]
            most = int(self.most_edits * len(item))
            for low, high in joined(sorted(begins), most + STRIDE):
                first = max(low - most - STRIDE, 0)
                near = words[text][first : high + len(item) + most + STRIDE]
                if len(self.different[number].difference(near.tolist())) > most:
                    continue  # each word that is missing takes an edit
                edits, start, end = best_place(item, near)
                if edits <= most:
                    found = (edits, first + start, end - start)
                    best[text, number] = min(best.get((text, number), found), found)
        for (text, number), (edits, start, length) in sorted(best.items()):
            leaks[text].append((self.items[number][0], edits, start, length))
        return leaks


def short(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(32)).astype(np.uint32)


def joined(places: list[int], gap: int) -> list[tuple[int, int]]:
    """The first and last of each run of ascending places that are at most `gap` apart."""
    cuts = [k for k in range(1, len(places)) if places[k] - places[k - 1] > gap]
    return [(places[a], places[b - 1]) for a, b in zip([0, *cuts], [*cuts, len(places)], strict=True)]


def best_place(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """(edits, start, end) of the stretch of `words` that takes the fewest word edits to become the item."""
    unit = 1 << 32  # a cell holds its edits in the upper half and where its stretch starts in the lower
    along = np.arange(len(words) + 1, dtype=np.int64)
    row = along.copy()
    for word in item:
        down = row + unit
        down[1:] = np.minimum(down[1:], row[:-1] + unit * (words != word))
        row = np.minimum.accumulate(down - along * unit) + along * unit
    end = int(row.argmin())
    return int(row[end] // unit), int(row[end] % unit), end


def leaks_in(text: Column, benchmark: DataFrame, min_words: int = 8, most_edits: float = 0.2) -> Column:
    """The benchmark items (item_id, text) that a text holds, as an array of (item, edits, first_word,
    words): the place that takes the fewest edits to become the item, counted in lower-cased words.

    An item is found if at most `most_edits` times its number of words were replaced, dropped or added.
    Items of fewer than `min_words` words are common phrases and match nothing, like null ones. Items
    that repeat are reported as often. A null or empty text holds nothing.
    """
    share = F.greatest(F.lit(1), F.ceil(F.size(F.split("text", r"\s+")) / LONG))
    rounds = -(-(benchmark.agg(F.sum(share)).first()[0] or 0) // ITEMS_AT_ONCE) or 1
    found = []
    for k in range(rounds):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == k).select("item_id", "text")
        items = [(row[0], word_hashes(row[1])) for row in part.collect() if row[1]]
        long = [x for x in items if len(x[1]) >= min_words]
        found.append(_finder(benchmark.sparkSession.sparkContext.broadcast(long), most_edits)(text))
    return F.concat(*found)


def _finder(items: Broadcast, most_edits: float) -> Callable[[Column], Column]:
    name = uuid.uuid4().hex

    @F.pandas_udf(LEAKS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = kept(("benchmark items", name), lambda: ItemIndex(items.value, most_edits))
        for texts in batches:
            leaks = index.find(texts.tolist())
            yield pd.Series([[dict(zip(("item", "edits", "first_word", "words"), x, strict=True)) for x in one] for one in leaks])

    return find


def without_leaks(documents: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark item; their columns stay as they are."""
    return documents.where(F.size(leaks_in(F.col(text_column), benchmark)) == 0)
