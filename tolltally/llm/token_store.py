"""Token ids of a corpus in binary shards with constant-time access by key.

A shard is two files. ``.ids`` holds the raw ids of its documents in key
order, as little-endian unsigned integers of 16 bits, or 32 where the
vocabulary needs them. ``.idx`` holds a minimal perfect hash of the keys with
a fingerprint, first id and length for each. A lookup hashes the key to its
slot, compares the fingerprint and reads that slice of ``.ids``.
"""

from __future__ import annotations

import io
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tolltally.llm.files import file_system, new_file
from tolltally.llm.tokens import text_encoder
from tolltally.session import new_workspace, stage

SLOTS_PER_KEY = 2


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hashes of 64-bit keys."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys.

    Keys that are alone in their slot of a level's bit table stay there, the
    others go on to the next, smaller level; a key's number is the count of
    set bits before its own. About three bits a key, built in linear time.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = [np.cumsum(bits) for bits in levels]
        self.before = np.cumsum([0, *(int(r[-1]) for r in self.ranks)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, rest = [], keys
        while len(rest):
            size = max(8, SLOTS_PER_KEY * len(rest))
            slots = (mix(rest, len(levels)) % np.uint64(size)).astype(np.int64)
            bits = np.bincount(slots, minlength=size) == 1
            levels.append(bits)
            rest = rest[~bits[slots]]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number, or -1; keys not built in may get any number."""
        found = np.full(len(keys), -1, np.int64)
        for level, bits in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            slots = (mix(keys[open_], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[slots]
            found[open_[hit]] = self.before[level] + self.ranks[level][slots[hit]] - 1
        return found


def index_bytes(keys: np.ndarray, firsts: np.ndarray, lengths: np.ndarray) -> bytes:
    hashing = PerfectHash.build(keys)
    slots = hashing.numbers(keys)
    table = {name: np.zeros(len(keys), kind) for name, kind in
             (("prints", np.uint32), ("firsts", np.int64), ("lengths", np.int64))}
    for name, values in (("prints", mix(keys, 255) >> np.uint64(32)), ("firsts", firsts), ("lengths", lengths)):
        table[name][slots] = values
    levels = {f"level{i}": np.packbits(b) for i, b in enumerate(hashing.levels)}
    out = io.BytesIO()
    np.savez(out, sizes=np.array([len(b) for b in hashing.levels], np.int64), **levels, **table)
    return out.getvalue()


class Shard:
    """One shard opened for keyed reads."""

    def __init__(self, ids_path: str, index_path: str, id_bytes: int):
        files, path = file_system(index_path)
        with files.open_input_file(path) as f:
            self.table = dict(np.load(io.BytesIO(f.read())))
        self.hashing = PerfectHash([np.unpackbits(self.table[f"level{i}"], count=n).astype(bool)
                                    for i, n in enumerate(self.table["sizes"])])
        files, path = file_system(ids_path)
        self.ids, self.kind = files.open_input_file(path), np.dtype(f"<u{id_bytes}")

    def read(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray] | None]:
        """For each key, its first id's place in the shard and its ids; None if absent."""
        slots = self.hashing.numbers(keys)
        prints = mix(keys, 255) >> np.uint64(32)
        for slot, print_ in zip(slots, prints):
            if slot < 0 or self.table["prints"][slot] != print_:
                yield None
                continue
            first, length = int(self.table["firsts"][slot]), int(self.table["lengths"][slot])
            self.ids.seek(first * self.kind.itemsize)
            yield first, np.frombuffer(self.ids.read(length * self.kind.itemsize), self.kind)


def write_token_store(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None,
                      key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write every text's ids, each followed by ``end_id``, in ascending key order.

    Keys are integers. Null texts count as empty. Rows without a key come
    first: their ids are stored, but no key leads to them. Of rows that repeat
    a key all are stored and the first found is the one that the key returns.
    Returns the table of shards: shard, files, first and last key, number of
    documents and ids, and ``start``, the ids of all shards before it.
    """
    spark = docs.sparkSession
    folder = folder or new_workspace(spark, "token-store")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer_path)
        kind = np.dtype("<u2" if encoder.tokenizer.get_vocab_size() <= 2**16 else "<u4")
        shard = TaskContext.get().partitionId()
        ids_path, index_path = new_file(folder, f"{shard:06d}", ".ids"), new_file(folder, f"{shard:06d}", ".idx")
        files, path = file_system(ids_path)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        keys, lengths = [], []
        with files.open_output_stream(path) as out:
            for batch in batches:
                for text in batch["text"]:
                    ids = np.frombuffer(encoder.ids(text), "<u4")
                    out.write(np.append(ids, end_id).astype(kind).tobytes())
                    lengths.append(len(ids) + 1)
                keys.append(batch["key"])
        if not lengths:
            files.delete_file(path)
            return
        keys, lengths = pd.concat(keys, ignore_index=True), np.array(lengths, np.int64)
        first = np.flatnonzero(keys.notna() & ~keys.duplicated())
        known = keys[first].astype("int64").to_numpy()
        files, path = file_system(index_path)
        with files.open_output_stream(path) as out:
            out.write(index_bytes(known, (np.cumsum(lengths) - lengths)[first], lengths[first]))
        low, high = (known[0], known[-1]) if len(known) else (None, None)
        yield pd.DataFrame([[shard, ids_path, index_path, kind.itemsize, low, high, len(keys), lengths.sum()]])

    narrow = docs.select(F.col(key_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    shards = stage(narrow.repartitionByRange("key").sortWithinPartitions("key").mapInPandas(
        write, "shard int, ids_path string, index_path string, id_bytes int, first_key long, "
               "last_key long, n_docs long, n_ids long"), "token-shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_tokens(keys: DataFrame, shards: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Look every key up in the shards: key, ``start`` (ids before it in the
    whole store), ``n_tokens`` and ``ids_crc32`` of its ids as unsigned 32-bit
    integers. Keys that the store lacks, null included, return nulls; repeated
    keys return repeated rows.

    The table of shards, a row for each file of many documents, goes to every
    task; keys go to the tasks by shard, each opened once a task.
    """
    table = [r for r in shards.orderBy("shard").collect() if r["last_key"] is not None]
    ends = [r["last_key"] for r in table]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, shard = None, None
        for batch in batches:
            parts = []
            for at, part in batch.groupby("shard", sort=False):
                if at < 0 or at >= len(table):
                    parts.append(part[["key"]].assign(start=None, n_tokens=None, ids_crc32=None))
                    continue
                if at != number:
                    row = table[at]
                    number, shard = at, Shard(row["ids_path"], row["index_path"], row["id_bytes"])
                found = [(None,) * 3 if hit is None else
                         (row["start"] + hit[0], len(hit[1]), zlib.crc32(hit[1].astype("<u4").tobytes()))
                         for hit in shard.read(part["key"].to_numpy(np.int64))]
                parts.append(pd.DataFrame(found, part.index, ["start", "n_tokens", "ids_crc32"], dtype="Int64")
                             .assign(key=part["key"]))
            yield pd.concat(parts)[["key", "start", "n_tokens", "ids_crc32"]]

    @F.pandas_udf("int")
    def shard_of(key: pd.Series) -> pd.Series:
        return key.map(lambda k: -1 if pd.isna(k) else bisect_left(ends, k)).astype("int32")

    return (keys.select(F.col(key_col).cast("long").alias("key")).withColumn("shard", shard_of("key"))
            .repartition(max(1, len(table)), "shard").sortWithinPartitions("shard", "key")
            .mapInPandas(read, "key long, start long, n_tokens long, ids_crc32 long")
            .withColumnRenamed("key", key_col))
