"""Stretches of text that repeat themselves: periodic runs of words.

Words are appended to a catcher that watches for squares, two equal stretches
side by side. For each power of two ``length`` it keeps the blocks of so many
words that have been completed. The first half of a square with a period of
2 * ``length`` or more holds a whole block, which returns one period later. So
of the suffixes that an appended word completes, the one of ``length`` words
need only be compared with the two blocks that lie that far back. Where they
are equal, the equal stretch is followed in both directions; one as long as its
period is a square, and squares of one period that overlap merge into a run.
A stretch that reaches the last word is followed on when words are appended.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^ \t-\r]+")
MIX = np.uint64(0x9E3779B97F4A7C15)


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many items two arrays of one length have in common at their start."""
    at, width = 0, 16
    while at < len(a):
        differ = a[at:at + width] != b[at:at + width]
        if differ.any():
            return at + int(differ.argmax())
        at, width = at + width, 4 * width
    return len(a)


class SquareCatcher:
    """The periodic runs in a growing sequence of words, given as integers.

    Runs are at least ``min_length`` words long and hold their period twice.
    How the words are cut into calls of ``append`` makes no difference.
    """

    def __init__(self, min_length: int = 12):
        self.min_length = min_length
        self.words = np.empty(0, np.int64)
        #: Per block length hashes of the latest suffixes, and the place of the first of them.
        self.suffixes: dict[int, tuple[int, np.ndarray]] = {}
        #: Per period the latest stretch of words that are equal to those one period later.
        self.stretches: dict[int, tuple[int, int]] = {}
        self.growing: set[int] = set()
        #: The end of each run, by start and period.
        self.ends: dict[tuple[int, int], int] = {}
        #: Half the words of the shortest run, which a stretch needs, hold such a block at every other place.
        self.shortest = 1
        while 3 * self.shortest - 1 <= min_length // 2:
            self.shortest *= 2

    def append(self, words: np.ndarray) -> None:
        """Take in more words and follow what they complete."""
        self.words = np.concatenate([self.words, words])
        for period in list(self.growing):
            start, end = self.stretches[period]
            self._keep(period, start, end + common_length(self.words[end:-period], self.words[end + period:]))
        length = 1
        while length <= self.shortest or 4 * length <= len(self.words):
            new = self._complete_suffixes(length)
            if length == self.shortest:
                self._follow(length, *self._short_squares(length, new))
            if length >= self.shortest:
                self._follow(length, *self._squares(length, new))
            length *= 2

    def _complete_suffixes(self, length: int) -> int:
        """Hash the stretches of ``length`` words that are complete by now; the place of the first new one."""
        first, old = self.suffixes.get(length, (0, np.empty(0, np.uint64)))
        start, end = first + len(old), len(self.words) - length + 1
        if end <= start:
            return start
        if length == 1:
            new = self.words[start:].astype(np.uint64) * MIX
        else:
            below, halves = self.suffixes[length // 2]
            left, right = (halves[start + s - below:end + s - below] for s in (0, length // 2))
            new = (left ^ (left >> np.uint64(29))) * MIX + right
            past = max(0, len(halves) - 10 * (length // 2))  # too far back for later words
            self.suffixes[length // 2] = below + past, halves[past:]
        self.suffixes[length] = first, np.concatenate([old, new])
        return start

    def _short_squares(self, length: int, new: int) -> tuple[np.ndarray, np.ndarray]:
        """Blocks that return within 2 * ``length`` words, and after how many."""
        first, hashes = self.suffixes.get(length, (0, np.empty(0, np.uint64)))
        step, end = max(1, length // 2), first + len(hashes)
        blocks = np.arange(-(-max(first, new - 2 * length) // step) * step, end, step)
        periods = np.arange(1, 2 * length)[:, None]
        later = blocks + periods
        equal = hashes[blocks - first] == hashes[np.minimum(later, end - 1) - first]
        which, at = np.nonzero(equal & (later >= new) & (later < end))
        return blocks[at], which + 1

    def _squares(self, length: int, new: int) -> tuple[np.ndarray, np.ndarray]:
        """Blocks that return after 2 * ``length`` words or more, but under 4 * ``length``, and after how many."""
        first, hashes = self.suffixes.get(length, (0, np.empty(0, np.uint64)))
        found = []
        for back in (2, 3):
            later = np.arange(max(new, back * length), first + len(hashes))
            blocks = (later // length - back) * length
            equal = hashes[blocks - first] == hashes[later - first]
            found.append((blocks[equal], (later - blocks)[equal]))
        return tuple(map(np.concatenate, zip(*found)))

    def _follow(self, length: int, blocks: np.ndarray, periods: np.ndarray) -> None:
        """Find how far the words around returning blocks are equal."""
        if not len(blocks):
            return
        for (start, period), end in self.ends.items():
            if end - start >= 3 * length:  # in a run, its period's multiples tell nothing new
                known = ((periods % period == 0) & (periods != period) & (blocks >= start)
                         & (blocks + periods + length <= end) & (periods + period <= end - start))
                blocks, periods = blocks[~known], periods[~known]
        words = self.words
        for block, period in zip(blocks.tolist(), periods.tolist()):
            start, end = self.stretches.get(period, (0, 0))
            if start <= block and block + length <= end:
                continue
            before = common_length(words[:block][::-1], words[period:block + period][::-1])
            after = common_length(words[block:-period], words[block + period:])
            self._keep(period, block - before, block + after)

    def _keep(self, period: int, start: int, end: int) -> None:
        self.stretches[period] = start, end
        (self.growing.add if end + period == len(self.words) else self.growing.discard)(period)
        if end - start >= max(period, self.min_length - period):
            self.ends[start, period] = end + period

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and smallest period of the runs so far, in order of start and period."""
        found, seen = [], set()
        for (start, period), end in sorted(self.ends.items(), key=lambda run: run[0]):
            if (start, end) not in seen:  # the same stretch with a multiple of its period
                seen.add((start, end))
                found.append((start, end - start, period))
        return found


def word_numbers(words: list[str]) -> np.ndarray:
    """The words as integers, equal for equal words."""
    numbers = {w: i for i, w in enumerate(set(words))}
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces; of each run only the first period is left."""
    if not runs:
        return " ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return " ".join([words[i] for i in np.flatnonzero(kept)])


def periodic_runs(docs: DataFrame, min_length: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``runs`` (``start``, ``length``, ``period``) and the ``collapsed`` text of each row.

    Words are what lies between ASCII white space, numbered from 0. A run is
    a stretch of at least ``min_length`` words in which words one period
    apart are the same, at least two periods long, and which no neighbouring
    word extends; its period is the smallest. ``collapsed`` holds the words,
    joined by spaces, but of each run only the first period. Texts that are
    null, empty or without words have no runs and an empty ``collapsed``.
    Repeated rows and null ids give a row each.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs, collapsed = [], []
            for text in batch.pop("text"):
                words = WORD.findall(text or "")
                catcher = SquareCatcher(min_length)
                if len(words) >= min_length:
                    catcher.append(word_numbers(words))
                runs.append([dict(zip(("start", "length", "period"), r)) for r in catcher.runs()])
                collapsed.append(without_repeats(words, catcher.runs()))
            yield batch.assign(runs=runs, collapsed=collapsed)

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInPandas(find, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
                              ).withColumnRenamed("id", id_col)
