"""Documents linked by the Jaccard similarity of their word n-grams.

An exact similarity join with token-combination prefixes. N-grams are ordered
with rare ones first. A similar pair that shares a rare n-gram shares one
within the first few of both sets, so these are indexed one by one. A pair
that shares none has nearly all of its n-grams in common among frequent ones:
for such sets the prefix is extended, and runs of two frequent n-grams that
follow each other are indexed, of which the pair must share at least one.
Pairs that meet must pass filters by size and by parity bits of the sets
before their n-grams are compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tolltally.llm.components import connected_components
from tolltally.llm.words import MIX, hashed_words, scramble
from tolltally.session import stage

#: N-grams are counted in so many slots, by segments; the counts' size does not grow with the data.
SLOTS, SEGMENT = 1 << 24, 1 << 18
FREQUENT = 48
#: Parity bits in the index, and finer ones for the pairs that pass those.
PARITY, FINE_PARITY = 256, 4096
ID_SLOTS = 1 << 16


def byte_table(values: DataFrame, slots: int) -> Column:
    """A literal of one byte per slot from rows (``slot``, ``byte``: one ASCII
    character), "0" where there is none. Its size does not depend on the data."""
    filled = (values.sparkSession.range(slots).withColumnRenamed("id", "slot").join(values, "slot", "left")
              .select(F.struct("slot", F.coalesce("byte", F.lit("0")).alias("byte")).alias("s")))
    rows = F.transform(F.array_sort(F.collect_list("s")), lambda s: s["byte"])
    return F.lit(bytearray(filled.agg(F.array_join(rows, "")).first()[0].encode()))


def look_up(table: Column, slot: Column) -> Column:
    return F.substring(table, (slot + 1).cast("int"), 1)


def slot_of(value: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(slots))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word, in text order, A-Z taken as a-z."""
    return hashed_words(np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8))[0]


def ngram_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams; a shorter text is one n-gram, one without words has none."""
    codes = word_hashes(text)
    if not len(codes):
        return codes
    size = min(size, len(codes))
    grams = np.full(len(codes) - size + 1, size, np.uint64)
    for i in range(size):
        grams = scramble(grams + codes[i:len(codes) - size + 1 + i])
    return np.unique(grams)


def set_hash(grams: np.ndarray) -> int:
    """A signed 64-bit hash of a set, which stands for all documents that have it."""
    return int(scramble(np.array([np.bitwise_xor.reduce(scramble(grams + MIX)) ^ np.uint64(len(grams))])).view(np.int64)[0])


def set_hashes(sets: list[np.ndarray]) -> pd.Series:
    return pd.Series([set_hash(s) if len(s) else None for s in sets], dtype="Int64")


def index_keys(grams: np.ndarray, frequent: np.ndarray, single: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The index keys of a set and the number of its rare n-grams. N-grams that no
    other document has lead nowhere and are left out.

    With at least ``percent`` of n-grams in common, fewer than ``head`` n-grams
    of the set are not common; the first ``head`` hold a common one. If all of
    these are frequent, at most ``apart`` other n-grams of either set lie among
    the frequent ones, so of the first 2 * (apart + 1) two neighbours are
    common and neighbours in both sets.
    """
    slots = (grams >> np.uint64(40)).astype(np.int64)
    often = frequent[slots]
    rare, common = grams[~often], grams[often]
    head = len(grams) - -(-len(grams) * percent // 100) + 1
    keys = [rare[:head][~single[slots[~often][:head]]]]
    if len(rare) < head:
        apart = max(0, len(grams) * (100 - percent) // percent - len(rare))
        run = common[:2 * (apart + 1)]
        keys.append(scramble(run[:-1] * MIX + run[1:]))
    return np.unique(np.concatenate(keys)), len(rare)


def parity(grams: np.ndarray, classes: int = PARITY) -> np.ndarray:
    """Of each class of n-grams whether the set holds an odd number, 64 classes to an integer."""
    odd = np.bincount((grams & np.uint64(classes - 1)).astype(np.int64), minlength=classes) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def summaries(docs: DataFrame, size: int) -> DataFrame:
    """A row (``id``, ``node``: hash of the set, ``grams``: its size) per
    document, and per task and segment the counts of all n-grams by slot."""
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(SLOTS, np.uint16)
        for batch in batches:
            sets = [ngram_set(t, size) for t in batch["text"]]
            for i in range(0, len(sets), 500):
                slots, n = np.unique(np.concatenate(sets[i:i + 500]) >> np.uint64(40), return_counts=True)
                slots = slots.astype(np.int64)
                counts[slots] = np.minimum(counts[slots] + n, 60_000)
            yield pd.DataFrame({"id": batch["id"], "node": set_hashes(sets), "grams": [len(s) for s in sets],
                                "segment": None, "counts": None})
        parts = [zlib.compress(counts[i:i + SEGMENT].tobytes(), 1) for i in range(0, SLOTS, SEGMENT)]
        yield pd.DataFrame({"id": None, "node": None, "grams": None, "segment": range(len(parts)), "counts": parts})

    kind = docs.schema["id"].dataType.simpleString()
    return stage(docs.mapInPandas(summarise, f"id {kind}, node long, grams long, segment int, counts binary"), "ngram-sets")


def slot_bits(counted: DataFrame) -> tuple[bytes, bytes]:
    """Two bits per slot: whether its n-grams are frequent in the whole corpus, and whether they occur once."""
    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = reduce(np.add, (np.frombuffer(zlib.decompress(c), np.uint16).astype(np.int64) for c in part["counts"]))
        often = total > FREQUENT + 2 * total.mean()
        return pd.DataFrame({"segment": part["segment"][:1], "often": [np.packbits(often).tobytes()],
                             "once": [np.packbits(total == 1).tobytes()]})

    rows = counted.where("segment is not null").groupBy("segment").applyInPandas(add, "segment int, often binary, once binary").collect()
    found = {r["segment"]: (bytes(r["often"]), bytes(r["once"])) for r in rows}
    often, once = zip(*(found.get(i, (bytes(SEGMENT // 8),) * 2) for i in range(SLOTS // SEGMENT)))
    return b"".join(often), b"".join(once)


def index_entries(docs: DataFrame, bits: tuple[bytes, bytes], size: int, percent: int) -> DataFrame:
    """The index: ``key``, ``node``, ``grams``, ``rare`` and parity bits, once per set and task."""
    table = docs.sparkSession.sparkContext.broadcast(bits)

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        frequent, single = (np.unpackbits(np.frombuffer(b, np.uint8)).astype(bool) for b in table.value)
        for batch in batches:
            for i in range(0, len(batch), 1000):
                rows = []
                for text in batch["text"].iloc[i:i + 1000]:
                    grams = ngram_set(text, size)
                    if len(grams) and (node := set_hash(grams)) not in seen:
                        seen.add(node)
                        keys, rare = index_keys(grams, frequent, single, percent)
                        rows.append((keys, node, len(grams), rare, *parity(grams)))
                if rows:
                    keys, *others = zip(*rows)
                    n = [len(k) for k in keys]
                    yield pd.DataFrame({"key": np.concatenate(keys).view(np.int64)} | {
                        c: np.repeat(np.array(v, np.int64), n) for c, v in zip(ENTRY[1:], others)})

    return docs.select("text").mapInPandas(entries, ", ".join(f"{c} long" for c in ENTRY))


ENTRY = ("key", "node", "grams", "rare", "p0", "p1", "p2", "p3")


def may_link(a: dict[str, Column], b: dict[str, Column], percent: int) -> Column:
    """The filters by size and parity; no similar pair fails them."""
    both = a["grams"] + b["grams"]
    common = F.ceil(both * percent / (100 + percent))
    differ = reduce(Column.__add__, (F.bit_count(a[p].bitwiseXOR(b[p])) for p in ENTRY[4:]))
    return (F.least(a["grams"], b["grams"]) * 100 >= F.greatest(a["grams"], b["grams"]) * percent) & (differ <= both - 2 * common)


def node_ngrams(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, whole: bool) -> DataFrame:
    """``node``, ``grams`` and ``set`` of the nodes of pairs: their n-grams if ``whole``, else finer parity bits."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    first = stage(sets.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("id").alias("id")), "compared-sets")
    slots = first.select(slot_of(F.col("id"), ID_SLOTS).alias("slot"), F.lit("1").alias("byte")).distinct()
    likely = docs.where(look_up(byte_table(slots, ID_SLOTS), slot_of(F.col("id"), ID_SLOTS)) == F.lit(bytearray(b"1")))

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [ngram_set(t, size) for t in batch["text"]]
            yield pd.DataFrame({"node": set_hashes(found), "grams": [len(g) for g in found],
                                "set": [g.view(np.int64) if whole else parity(g, FINE_PARITY) for g in found]})

    texts = likely.join(first.select("id"), "id", "left_semi").select("text").mapInPandas(grams, "node long, grams long, set array<long>")
    return stage(texts.join(nodes, "node", "left_semi").dropDuplicates(["node"]), "compared-ngrams")


def verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes whose n-grams are similar enough."""
    for whole in (False, True):
        known = node_ngrams(pairs, sets, docs, size, whole)
        a, b = (known.select(F.col("node").alias(n), F.struct("grams", "set").alias(f"{n}_set")) for n in "ab")
        both = F.col("a_set.grams") + F.col("b_set.grams")
        if whole:
            common = F.size(F.array_intersect("a_set.set", "b_set.set"))
            similar = common * 100 >= (both - common) * percent
        else:
            similar = odd_classes("a_set.set", "b_set.set") <= both - 2 * F.ceil(both * percent / (100 + percent))
        pairs = stage(pairs.join(a, "a").join(b, "b").where(similar).select("a", "b"), "links" if whole else "close-pairs")
    return pairs


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Per row of two arrays of 64-bit integers the bits that differ; signed ones would count by absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64)).sum(1).astype(np.int64)


@F.pandas_udf(LongType())
def odd_classes(a: pd.Series, b: pd.Series) -> pd.Series:
    """In how many places the parity bits of two sets differ."""
    return pd.Series(differing_bits(np.stack(a), np.stack(b)) if len(a) else [], dtype="int64")


def ngram_components(docs: DataFrame, size: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_shingles`` of each row and ``component_id``, the smallest id it is linked to.

    Rows are linked if their distinct word n-grams have a Jaccard similarity
    of at least ``percent`` / 100, from 80 on; ids are integers. Words are what lies
    between ASCII white space, A-Z in lower case; a text of fewer than
    ``size`` words is one n-gram. Null texts and those without words are
    linked with nothing. Repeated rows are linked; a row without an id has
    the component of its text, null if it is alone.

    Equal sets are one node. Sets that meet in the index are first compared
    with one set of their key, the one with the fewest rare n-grams. What
    that links need not be compared again: only sets of different components
    then meet each other, so groups of copies cost in proportion to their size.
    """
    if not 80 <= percent <= 100:
        raise ValueError("the index finds all pairs from a similarity of 80 percent on")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = summaries(docs, size)
    sets = counted.where("segment is null").select("id", "node", "grams")
    bits = slot_bits(counted)
    by_key = Window.partitionBy("key").orderBy("rare", "node")
    fields = ENTRY[1:]
    met = (index_entries(docs, bits, size, percent)
           .withColumns({"first": F.first(F.struct(*fields)).over(by_key.rowsBetween(Window.unboundedPreceding, 0)),
                         "before": F.lag("node").over(by_key), "after": F.lead("node").over(by_key)})
           .where("before <> node or after <> node").drop("before", "after"))
    met = stage(met, "met-sets")
    ends = {f: F.col(f"first.{f}") for f in fields}
    pairs = stage(met.where((F.col("node") != ends["node"]) & may_link({f: F.col(f) for f in fields}, ends, percent))
                  .select(F.least("node", "first.node").alias("a"), F.greatest("node", "first.node").alias("b")).distinct(), "first-pairs")
    links = verified(pairs, sets, docs, size, percent)
    labels = connected_components(links)
    labelled = stage(met.drop("first").distinct().join(labels, "node", "left")
                     .withColumn("component", F.coalesce("component", "node")), "labelled-sets")
    mixed = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    open_sets = stage(labelled.join(mixed, "key", "left_semi"), "open-sets")
    sides = [{f: F.col(f"{s}.{f}") for f in fields} for s in "xy"]
    apart = (F.col("x.key") == F.col("y.key")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component"))
    rest = (open_sets.alias("x").join(open_sets.alias("y"), apart & may_link(*sides, percent))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti"))
    more = verified(stage(rest, "other-pairs"), sets, docs, size, percent)
    labels = connected_components(links.union(more)) if not more.isEmpty() else labels
    members = sets.join(labels, "node", "left").select("id", "grams", F.coalesce("component", "node").alias("component"))
    members = stage(members, "members")
    smallest = stage(members.where("component is not null").groupBy("component").agg(F.min("id").alias("smallest"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"), "smallest-ids")
    return members.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), F.col("grams").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id"))
