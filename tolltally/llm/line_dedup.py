"""Removal of lines that repeat an earlier line of the corpus, or nearly do.

An exact set-similarity join over the words of lines. Words are ordered by
rarity, so a line's first few words are rare, and two lines with enough words
in common must share one of them (prefix filter). A line with too few rare words
may match one with which it shares none. Then all its rare words are among the
few that differ, so the two must share a run of two frequent words that follow
each other in that order, and lines are found by such runs besides. Thus the
lines that meet stay few however frequent words become in a large corpus. They
must also be of similar length, have few enough differing words before and after
the place where they meet (positional filter), and hold sets whose parity bits
differ in few places. The Jaccard similarity of what is left is computed from
the words, and of each match the later line goes.

Words stand as 64-bit hashes. Lines that share a word or run are held against
the earliest ones and those just before them, and meet all others only if none
of these matches. So large groups of near copies cost in proportion to their size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tolltally.llm.slot_counts import PARTS, pack_counts, total_counts
from tolltally.llm.words import MIX, hashed_words, scramble
from tolltally.session import stage

#: Words are counted in so many slots, which separate the rare ones of a large corpus.
SLOT_BITS = 22
BLOCK_CHARS = 1 << 18
#: Earliest lines and lines just before that each line is held against per shared word, and matches to follow up.
EARLIEST, BEFORE, FOLLOWED = 4, 256, 3
#: A word is rare if it is in fewer lines than 2 to this power, so that all of them can be held against each other.
RARE_LEVEL = 8
#: From this similarity on, lines that share no rare word must share a run of two frequent ones.
RUNS_PERCENT = 67
#: A word in more lines than 2 to this power is dealt to several tasks.
HOT_LEVEL = 13
MAX_SEEN = 200_000
#: So many open keys at most are sent to all tasks.
MAX_SENT = 1_000_000


@dataclass
class LineSets:
    """The sets of words of lines, one after another. ``words`` are those of line 0, then 1 and so on."""
    text: np.ndarray
    line: np.ndarray
    size: np.ndarray
    words: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.size) - self.size

    def hashes(self) -> np.ndarray:
        """A hash of each set, which stands for all lines that have it."""
        mixed = np.bitwise_xor.reduceat(scramble(self.words + MIX), self.starts) if len(self.size) else self.words
        return scramble(mixed ^ self.size.astype(np.uint64)).view(np.int64)

    def parity(self) -> np.ndarray:
        """Of each of 64 classes of words whether the set holds an odd number."""
        bits = np.uint64(1) << (self.words & np.uint64(63))
        return (np.bitwise_xor.reduceat(bits, self.starts) if len(self.size) else bits).view(np.int64)


def line_sets(texts: list[str], least_words: int) -> LineSets:
    """The lines of at least ``least_words`` words, with their distinct words."""
    data = np.frombuffer("\n".join(texts).lower().encode("utf-8", "surrogatepass"), np.uint8)
    words, at = hashed_words(data)
    line = np.searchsorted(np.flatnonzero(data == 10), at)
    long = np.bincount(line)[line] >= least_words if len(line) else line > 0
    words, line = words[long], line[long]
    order = np.lexsort((words, line))
    words, line = words[order], line[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (line[1:] != line[:-1])
    words, line = words[new], line[new]
    lines, size = np.unique(line, return_counts=True)
    before = np.cumsum([0, *[t.count("\n") + 1 for t in texts]])
    text = np.searchsorted(before, lines, "right") - 1
    return LineSets(text, lines - before[text], size, words)


def blocks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """The texts in stretches of limited length, each with the place of its first."""
    start, chars = 0, 0
    for i, text in enumerate(texts):
        chars += len(text or "")
        if chars >= BLOCK_CHARS or i == len(texts) - 1:
            yield start, [t or "" for t in texts[start:i + 1]]
            start, chars = i + 1, 0


def word_levels(docs: DataFrame, least_words: int) -> np.ndarray:
    """Per slot of word hashes the magnitude of its count over all lines, as a power of two."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << SLOT_BITS, np.uint32)
        for batch in batches:
            for _, texts in blocks(batch["text"].tolist()):
                slots = line_sets(texts, least_words).words >> np.uint64(64 - SLOT_BITS)
                slots, n = np.unique(slots, return_counts=True)
                counts[slots.astype(np.int64)] += n.astype(np.uint32)
        yield pack_counts(counts)

    parts = stage(docs.select("text").mapInPandas(count, PARTS), "word-counts")
    return np.log2(np.maximum(total_counts(parts, 1 << SLOT_BITS), 1)).astype(np.uint8)


def index_keys(sets: LineSets, levels: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """The rare words and the runs of frequent ones to find each line by: which line, the key, its place in order of
    rarity, three times the words before it that differ at least in a pair that meets here first, and its parts."""
    level = levels[(sets.words >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
    of = np.repeat(np.arange(len(sets.size)), sets.size)
    order = np.lexsort((sets.words, level, of))
    words, level = sets.words[order], level[order].astype(np.int64)
    place = np.arange(len(of)) - sets.starts[of]
    rare = level < (RARE_LEVEL if percent >= RUNS_PERCENT else 64)
    n_rare = np.bincount(of[rare], minlength=len(sets.size))
    common = -(sets.size * percent // -100)
    single = np.flatnonzero(rare & (place <= (sets.size - common)[of]) & (level > 0))  # no other line has a word that is counted once
    # each word that only one of two lines has parts at most one pair of neighbours that both have
    runs = np.where(n_rare > sets.size - common, 0, sets.size - 2 * common + common * 100 // percent - 2 * n_rare + 1)
    run = np.flatnonzero(~rare & (place < (n_rare + runs)[of]) & (place < sets.size[of] - 1))
    at = np.concatenate([single, run])
    keys = np.concatenate([words[single], scramble(words[run] * MIX + words[np.minimum(run + 1, len(of) - 1)])])
    before = np.concatenate([3 * place[single], place[run] + 2 * n_rare[of[run]]])
    parts = np.ones(len(at), np.int64)
    parts[:len(single)] <<= np.maximum(level[single] - HOT_LEVEL + 1, 0)
    return of[at], keys, place[at], before, parts


def marked_lines(docs: DataFrame, levels: np.ndarray, percent: int, least_words: int) -> DataFrame:
    """A row (``id``, ``line``, ``set``) per line with ``size`` 0, and for each set and task one per key
    with ``size``, ``bits``, ``word`` (or run), its ``place``, what differs ``before`` it and the number of ``parts``
    among which it is dealt."""
    table = docs.sparkSession.sparkContext.broadcast(levels.tobytes())

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = np.frombuffer(table.value, np.uint8), set()
        for batch in batches:
            for first, texts in blocks(batch.column("text").to_pylist()):
                sets = line_sets(texts, least_words)
                hashes, bits, every = sets.hashes(), sets.parity(), np.arange(len(sets.size))
                new = np.array([h not in seen and not seen.add(h) for h in hashes.tolist()], bool)
                if len(seen) > MAX_SEEN:  # a set may then be indexed twice
                    seen.clear()
                keys = index_keys(sets, known, percent)
                fresh = new[keys[0]] if len(keys[0]) else keys[0] > 0
                of, words, place, before, parts = (k[fresh] for k in keys)
                none = np.zeros(len(every), np.int64)
                which = np.concatenate([every, of])
                yield pa.record_batch({
                    "id": batch.column("id").take(pa.array(first + sets.text[which])), "line": pa.array(sets.line[which].astype(np.int32)),
                    "set": pa.array(hashes[which]), "size": pa.array(np.concatenate([none, sets.size[of]]).astype(np.int32)),
                    "bits": pa.array(np.concatenate([none, bits[of]])), "word": pa.array(np.concatenate([none, words.view(np.int64)])),
                    "place": pa.array(np.concatenate([none, place]).astype(np.int32)),
                    "before": pa.array(np.concatenate([none, before]).astype(np.int32)), "parts": pa.array(np.concatenate([none, parts]).astype(np.int32))})

    kind = docs.schema["id"].dataType.simpleString()
    return stage(docs.mapInArrow(mark, f"id {kind}, line int, set long, size int, bits long, word long, place int, before int, parts int"), "lines")


def may_match(rows: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which of the pairs of rows ``a`` and ``b`` pass the length, positional and parity filters; no similar pair
    fails them at the first key it shares."""
    size, other = rows["size"][a], rows["size"][b]
    both = size + other
    spare = both + 2 * (both * percent // -(100 + percent))
    left = np.flatnonzero(rows["before"][a] + rows["before"][b] <= 3 * spare)
    a, b, size, other, spare = a[left], b[left], size[left], other[left], spare[left]
    after = np.abs(size - rows["place"][a] - other + rows["place"][b])
    differ = np.bitwise_count((rows["bits"][a] ^ rows["bits"][b]).view(np.uint64))
    return left[(np.minimum(size, other) * 100 >= np.maximum(size, other) * percent) & (differ <= spare)
                & (rows["before"][a] + rows["before"][b] + 3 * after <= 3 * spare) & (rows["set"][a] != rows["set"][b])]


FIELDS = ("word", "part", "set", "size", "bits", "place", "before")


def candidate_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets (``a``, ``b``) that share a key and may match. A set for which more may
    be found at a key than it was held against is paired with itself, with the key as ``word``."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, kept_rank = {f: np.zeros(0, np.int64) for f in FIELDS}, np.zeros(0, np.int64)
        for batch in batches:
            rows = {f: np.concatenate([kept[f], batch[f].to_numpy(np.int64)]) for f in FIELDS}
            n, old = len(rows["word"]), len(kept_rank)
            head = np.ones(n, bool)
            head[1:] = (rows["word"][1:] != rows["word"][:-1]) | (rows["part"][1:] != rows["part"][:-1])
            first = np.maximum.accumulate(np.where(head, np.arange(n), 0))
            rank = np.arange(n) - first
            if old:  # the lines of the last word may go on
                going = np.flatnonzero(first == 0)
                rank[going] = np.append(kept_rank, kept_rank[-1] + 1 + np.arange(len(going) - old))
            found, pairs = np.zeros(n, np.int64), []

            def hold(at: np.ndarray, against: np.ndarray) -> None:
                hit = may_match(rows, at, against, percent)
                found[at[hit]] += 1
                pairs.append((rows["set"][at[hit]], rows["set"][against[hit]]))

            left = np.arange(old, n)
            for i in range(EARLIEST):
                at = left[left - first[left] > i]
                hold(at, first[at] + i)
            for back in range(1, BEFORE + 1):
                left = left[(left - first[left] >= back + EARLIEST) & (found[left] < FOLLOWED)]
                if not len(left):
                    break
                hold(left, left - back)
            new = np.arange(old, n)
            more = new[(found[new] >= FOLLOWED) | (rank[new] > EARLIEST + BEFORE) | (rows["part"][new] >= 0)]
            a, b = (np.concatenate([*side, rows["set"][more]]) for side in zip(*pairs))
            yield pd.DataFrame({"a": a, "b": b, "word": np.append(np.zeros(len(a) - len(more), np.int64), rows["word"][more])})
            last = first[-1] if n else 0
            stay = np.arange(last, n)
            stay = stay if len(stay) <= EARLIEST + BEFORE else np.concatenate([stay[:EARLIEST], stay[-BEFORE:]])
            kept, kept_rank = {f: v[stay] for f, v in rows.items()}, rank[stay]

    # a word in a single part has part -1
    part = F.when(F.col("parts") > 1, F.pmod("set", F.col("parts"))).otherwise(F.lit(-1)).cast("int")
    dealt = entries.withColumn("part", part).repartition("word", "part").sortWithinPartitions("word", "part", "id", "line")
    return stage(dealt.select(*FIELDS).mapInPandas(compare, "a long, b long, word long").distinct(), "line-pairs")


def matching_pairs(pairs: DataFrame, docs: DataFrame, least_words: int, percent: int) -> DataFrame:
    """Those of the pairs whose Jaccard similarity, from the words themselves, is enough."""
    sets = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    slot = F.shiftrightunsigned("set", 64 - SLOT_BITS)
    wanted = np.zeros(1 << SLOT_BITS, bool)
    wanted[sets.select(slot.cast("int").alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    table = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted).tobytes())

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        likely, seen = np.unpackbits(np.frombuffer(table.value, np.uint8)).astype(bool), set()
        for batch in batches:
            for _, texts in blocks(batch["text"].tolist()):
                found = line_sets(texts, least_words)
                hashes = found.hashes()
                chosen = np.array([i for i in np.flatnonzero(likely[(hashes.view(np.uint64) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)])
                                   if hashes[i] not in seen and not seen.add(hashes[i])], np.int64)
                if len(seen) > MAX_SEEN:
                    seen.clear()
                words = [found.words[s:s + n].view(np.int64) for s, n in zip(found.starts[chosen], found.size[chosen])]
                yield pd.DataFrame({"set": hashes[chosen], "words": pd.Series(words, dtype=object)})

    known = docs.select("text").mapInPandas(words, "set long, words array<long>").join(sets, "set", "left_semi").dropDuplicates(["set"])
    known = stage(known, "line-words")
    both = pairs.join(known.toDF("a", "a_words"), "a").join(known.toDF("b", "b_words"), "b")
    common = F.size(F.array_intersect("a_words", "b_words"))
    return stage(both.where(common * 100 >= (F.size("a_words") + F.size("b_words") - common) * percent).select("a", "b"), "line-matches")


def unseen_pairs(entries: DataFrame, open_keys: DataFrame, percent: int) -> DataFrame:
    """All pairs of a set with any other at one of its open keys (``set``, ``word``) that may match."""
    words = open_keys.select("word").distinct()
    if words.count() <= MAX_SENT:  # spares the index a shuffle
        words = F.broadcast(words)
    near = stage(entries.join(words, "word", "left_semi"), "open-entries")
    left = near.join(open_keys, ["set", "word"], "left_semi").alias("x")
    size, place, bits, before = ([F.col(f"{s}.{f}") for s in "xy"] for f in ("size", "place", "bits", "before"))
    spare = size[0] + size[1] - 2 * F.ceil((size[0] + size[1]) * percent / (100 + percent))
    after = F.abs(size[0] - place[0] - size[1] + place[1])
    fits: Column = ((F.least(*size) * 100 >= F.greatest(*size) * percent) & (before[0] + before[1] + 3 * after <= 3 * spare)
                    & (F.bit_count(bits[0].bitwiseXOR(bits[1])) <= spare))
    on = (F.col("x.word") == F.col("y.word")) & (F.col("x.set") != F.col("y.set")) & fits
    return left.join(near.alias("y"), on).select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct()


def later_sets(matches: DataFrame, firsts: DataFrame) -> DataFrame:
    """The sets (``set``) whose first line comes after that of a set they match."""
    ends = matches.join(firsts.toDF("a", "a_first"), "a").join(firsts.toDF("b", "b_first"), "b")
    return ends.select(F.when(F.col("a_first") > F.col("b_first"), F.col("a")).otherwise(F.col("b")).alias("set")).distinct()


def dedup_lines(docs: DataFrame, percent: int = 80, least_words: int = 5,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that match an earlier one, and ``removed_lines``.

    Lines match if their sets of words, in lower case, have a Jaccard
    similarity of at least ``percent`` / 100; lines of fewer than
    ``least_words`` words stay. Lines are in order of document id,
    null first, and place. Rows that share an id count as one document, whose
    lines stay where they are equal in place and words. Null texts stay null.
    A column ``removed_lines`` that ``docs`` has is replaced.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = marked_lines(texts, word_levels(texts, least_words), percent, least_words)
    lines, entries = marked.where("size = 0").select("id", "line", "set"), marked.where("size > 0")
    firsts = stage(lines.groupBy("set").agg(F.min(F.struct("id", "line")).alias("first")), "first-lines")
    candidates = candidate_pairs(entries, percent)
    pairs = candidates.where("a <> b").select("a", "b")
    later = stage(later_sets(matching_pairs(pairs, texts, least_words, percent), firsts), "later-sets")
    open_keys = stage(candidates.where("a = b").select(F.col("a").alias("set"), "word").join(later, "set", "left_anti"), "open-keys")
    if not open_keys.isEmpty():
        unseen = stage(unseen_pairs(entries, open_keys, percent).join(pairs, ["a", "b"], "left_anti"), "more-line-pairs")
        later = later.union(later_sets(matching_pairs(unseen, texts, least_words, percent), firsts)).distinct()
    near = firsts.join(later.withColumn("near", F.lit(True)), "set", "left")
    removed = (lines.join(near, "set").where(F.col("near") | (F.struct("id", "line") > F.col("first")))
               .groupBy("id").agg(F.collect_set("line").alias("removed")))
    gone = F.coalesce("removed", F.array().cast("array<int>"))
    kept = F.array_join(F.filter(F.split(F.col(f"row.{text_col}"), "\n"), lambda _, n: ~F.array_contains(gone, n)), "\n")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own"))
    return (rows.join(removed, F.col("own").eqNullSafe(F.col("id")), "left")
            .select(*[kept.alias(c) if c == text_col else F.col(f"row.{c}") for c in docs.columns if c != "removed_lines"],
                    F.size(gone).alias("removed_lines")))
