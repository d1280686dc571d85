"""Benchmark passages in documents, found by edit distance.

An item of which at most k words are edited, cut into k + 1 parts, keeps one of
its parts unchanged. So each place where a document holds the words of a part
is a candidate, and no match is missed; the exact edit distance over words
then confirms each match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Of a longer part only so many words are looked up.
LONGEST_RUN = 8
ITEMS_PER_PASS = 20_000
MARKS = ".,;:!?\"'()[]{}<>*%&$#|`-_"
MAX_WORDS = 600_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def plain_words(text: str | None) -> list[str]:
    """Lower-case words without the punctuation around them."""
    return [w for w in (x.strip(MARKS) for x in (text or "").lower().split()) if w]


class Numbers(dict):
    """Numbers of the benchmark's words, 0 for other words and -1 for bare
    punctuation; remembers a bounded number of other spellings."""

    def __init__(self, words: list[str]):
        super().__init__({w: i for i, w in enumerate(words, 1)})
        self.own = dict(self)

    def __missing__(self, word: str) -> int:
        if len(self) > MAX_WORDS:
            self.clear()
            self.update(self.own)
        bare = word.strip(MARKS)
        self[word] = number = self.own.get(bare, 0) if bare else -1
        return number


def run_keys(ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each size up to the longest a key of the run of so many words from each place on."""
    keys = np.zeros(len(ids), np.uint64)
    for size in range(1, min(LONGEST_RUN, len(ids)) + 1):
        keys = (keys[:len(ids) - size + 1] ^ ids[size - 1:]) * MIX
        keys ^= keys >> np.uint64(31)
        yield size, keys


def most_edits(words: int, share: float) -> int:
    """How many words of an item of so many may be edited."""
    return int(share * words)


def closest(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits between ``item`` and any stretch of ``words``, and that stretch."""
    cost, begin = np.zeros(len(words) + 1, np.int64), np.arange(len(words) + 1)
    places = np.arange(len(words) + 1)
    for i, word in enumerate(item, 1):
        skip, change = cost + 1, cost[:-1] + (words != word)
        best = np.append(i, np.minimum(skip[1:], change))
        source = np.append(begin[0], np.where(change <= skip[1:], begin[:-1], begin[1:]))
        lead = np.minimum.accumulate((best - places) * (len(words) + 1) + places)
        first = lead % (len(words) + 1)
        cost, begin = best[first] + places - first, source[first]
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


class Benchmark:
    """Items, with the keys of the parts of which a match keeps at least one."""

    def __init__(self, items: list[tuple[int, list[str]]], share: float):
        self.words = sorted({w for _, words in items for w in words})
        place = {w: i for i, w in enumerate(self.words, 1)}
        self.items = [(item_id, np.array([place[w] for w in words])) for item_id, words in items]
        self.distinct = [set(words.tolist()) for _, words in self.items]
        by_size, first = defaultdict(list), 0
        for number, (_, words) in enumerate(self.items):
            parts = most_edits(len(words), share) + 1
            cuts = [len(words) * i // parts for i in range(parts + 1)]
            for offset, end in zip(cuts, cuts[1:]):
                by_size[min(end - offset, LONGEST_RUN)].append((number, offset, first + offset))
            first += len(words)
        self.tables = {}
        for size, keys in run_keys(np.concatenate([np.zeros(0, int), *(w for _, w in self.items)]).astype(np.uint64)):
            if size in by_size:
                numbers, offsets, places = np.array(by_size[size]).T
                order = np.argsort(keys[places], kind="stable")
                likely = np.zeros(1 << 20, bool)
                likely[keys[places] >> np.uint64(44)] = True
                self.tables[size] = keys[places][order], numbers[order], offsets[order], likely

    def candidates(self, ids: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items, documents and where the item would begin, for each part found, each once and in order."""
        found = [np.zeros((3, 0), np.int64)]
        for size, keys in run_keys(ids):
            if size in self.tables:
                known, numbers, offsets, likely = self.tables[size]
                hit = np.flatnonzero(likely[keys >> np.uint64(44)])
                low, high = (np.searchsorted(known, keys[hit], side) for side in ("left", "right"))
                same = high - low
                entries = np.repeat(high - np.cumsum(same), same) + np.arange(same.sum())
                places = np.repeat(hit, same)
                found.append(np.stack([numbers[entries], np.searchsorted(ends, places, side="right"), places - offsets[entries]]))
        rows = np.concatenate(found, 1)
        rows = rows[:, np.lexsort(rows[::-1])]
        new = np.append(True, (np.diff(rows) != 0).any(0))[:rows.shape[1]]
        return zip(*rows[:, new].tolist())


def find_leaks(docs: DataFrame, items: DataFrame, share: float = 0.2, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document row and benchmark item it contains: the words it
    spans (``first_word``, ``end_word``) and the word edits between the two.

    An item is contained if at most ``share`` of its words must be inserted,
    removed or replaced; case and punctuation do not count. Items without
    words and null or empty texts match nothing; repeated rows each report
    their matches. The benchmark goes to the tasks in passes of about 20,000
    items, so its size does not matter to their memory; documents are never
    shuffled.
    """
    known = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    passes = max(1, -(-known.count() // ITEMS_PER_PASS))
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (f"id {narrow.schema['id'].dataType.simpleString()}, item {known.schema['item'].dataType.simpleString()}, "
              "first_word long, end_word long, edits long, item_words long")

    def one_pass(number: int) -> DataFrame:
        rows = known.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).orderBy("text", "item").collect()
        listed = [(r["item"], words) for r in rows if (words := plain_words(r["text"]))]

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            benchmark = Benchmark(listed, share)
            numbers = Numbers(benchmark.words)
            for batch in batches:
                out = []
                for i in range(0, len(batch), 500):
                    part = batch.iloc[i:i + 500]
                    out += matches(benchmark, numbers, part["id"].tolist(), part["text"].tolist(), share)
                yield pd.DataFrame(out, columns=["id", "item", "first_word", "end_word", "edits", "item_words"])

        return narrow.mapInPandas(search, schema)

    found = reduce(DataFrame.unionByName, map(one_pass, range(passes)))
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def matches(benchmark: Benchmark, numbers: Numbers, names: list, texts: list[str | None], share: float) -> list[tuple]:
    """The confirmed matches of some documents."""
    words = [np.fromiter(map(numbers.__getitem__, t), np.int64, len(t)) for t in ((x or "").lower().split() for x in texts)]
    words = [np.append(w[w >= 0], 0) for w in words]
    ids = np.concatenate(words)
    ends = np.cumsum([len(w) for w in words])
    best = {}
    for item, doc, start in benchmark.candidates(ids.astype(np.uint64), ends):
        wanted = benchmark.items[item][1]
        most = most_edits(len(wanted), share)
        if best.get((doc, item), (most + 1,))[0] == 0:
            continue
        begin = int(ends[doc]) - len(words[doc])
        low, high = max(begin, start - most), min(int(ends[doc]) - 1, start + len(wanted) + most)
        near = ids[low:high]
        if len(benchmark.distinct[item].difference(near.tolist())) > most:
            continue
        edits, a, b = closest(wanted, near)
        if edits <= most and edits < best.get((doc, item), (most + 1,))[0]:
            best[doc, item] = (edits, low - begin + a, low - begin + b)
    return [(names[doc], benchmark.items[item][0], a, b, edits, len(benchmark.items[item][1]))
            for (doc, item), (edits, a, b) in best.items()]
