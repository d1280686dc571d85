"""Draw the documents of a corpus that look most like a target corpus.

Words fall into buckets by their hash. An array holds per bucket how much more
frequent it is in the target than in the corpus, as a logarithm, and the sum
over its words is a document's weight. With random noise added from a Gumbel
distribution, taking the highest scores draws documents in proportion to their
weights, without replacement.

The lowest score still drawn comes from a distributed quickselect: random keys
of the scored table serve as pivots, exact counts below, at and above each say
between which two the wanted key lies, and only rows between them go on to the
next round. Only the documents drawn are sorted.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tolltally.operators.numbering import number_rows
from tolltally.session import stage

#: Digits, lower-case letters and all bytes of characters beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
PIVOTS = 16
MAX_CACHED_BYTES = 48


class FeatureBuckets(dict):
    """Buckets of words by their crc32, remembered up to ``max_words`` of them."""

    def __init__(self, buckets: int, max_words: int = 500_000):
        super().__init__()
        self.buckets, self.max_words = buckets, max_words

    def __missing__(self, word: bytes) -> int:
        bucket = zlib.crc32(word) % self.buckets
        if len(word) <= MAX_CACHED_BYTES:
            if len(self) >= self.max_words:
                self.clear()
            self[word] = bucket
        return bucket

    def of_text(self, text: str | None, run: int) -> tuple[int, np.ndarray]:
        """The number of words, and the bucket of each run of 1 to ``run`` words."""
        words = WORD.findall((text or "").encode().lower())
        features = list(words)
        for size in range(2, run + 1):
            features += [b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)]
        return len(words), np.fromiter(map(self.__getitem__, features), np.int64, len(features))


def bucket_counts(texts: DataFrame, buckets: int, run: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, counts = FeatureBuckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += np.bincount(known.of_text(text, run)[1], minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pd.DataFrame({"bucket": filled, "n": counts[filled]})

    total = np.zeros(buckets, np.int64)
    for row in texts.mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the logarithm of its frequency in the target over that in the source, rounded down.

    Every bucket counts one feature more than it holds, so none is infinite.
    """
    buckets = len(source)
    all_source, all_target = int(source.sum()) + buckets, int(target.sum()) + buckets
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def gumbel_noise(id_col: Column, seed: int) -> Column:
    """Noise of a row by its id, times 1000 and rounded down; the same in each run with a ``seed``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(share)))


def total(conditions: list[Column]) -> Column:
    return reduce(Column.__add__, [c.cast("int") for c in conditions])


def select_key(rows: DataFrame, k: int) -> Row:
    """The ``k``-th smallest ``key`` (a struct), from 1 on, of at least ``k`` rows; equal keys count one by one."""
    kind = rows.schema["key"].dataType
    turn = 0
    while True:
        chance = F.xxhash64("key", F.lit(turn))
        pivots = (rows.groupBy(F.pmod(chance, F.lit(PIVOTS)).alias("slot")).agg(F.min_by("key", chance).alias("key"))
                  .agg(F.sort_array(F.collect_list("key"))).first()[0])
        literals = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(p, kind)]) for p in pivots]
        # even places lie between two pivots, odd places are a pivot itself
        place = total([F.col("key") > p for p in literals]) + total([F.col("key") >= p for p in literals])
        for at, n in sorted(map(tuple, rows.groupBy(place.alias("place")).count().collect())):
            if k <= n:
                break
            k -= n
        if at % 2:
            return pivots[at // 2]
        if at > 0:
            rows = rows.where(F.col("key") > literals[at // 2 - 1])
        if at // 2 < len(pivots):
            rows = rows.where(F.col("key") < literals[at // 2])
        turn += 1


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000,
             run: int = 1, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_features``, ``weight``, ``score`` and ``rank`` of each row of ``docs``.

    Of the rows with ``least_words`` words or more, ``percent`` percent are
    drawn and ranked from 1 on, by score and then id, null first; the others'
    rank is null. Words are runs of ASCII digits and letters, A-Z taken as
    a-z, and characters beyond ASCII; features are all runs of 1 to ``run``
    words. Null and empty texts have no features and weight 0. Repeated rows
    have the same score, and count one by one. ``target`` needs ``text_col``.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(texts.select("text"), buckets, run),
                         bucket_counts(target.select(F.col(text_col).alias("text")), buckets, run))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = FeatureBuckets(buckets)
        for batch in batches:
            found = [known.of_text(text, run) for text in batch.pop("text")]
            yield batch.assign(words=[n for n, _ in found], n_features=[len(f) for _, f in found],
                               weight=[int(gains[f].sum()) for _, f in found])

    kind = texts.schema["id"].dataType.simpleString()
    score = F.col("weight") + gumbel_noise(F.col("id"), seed)
    scored = stage(texts.mapInPandas(weigh, f"id {kind}, words long, n_features long, weight long").withColumn("score", score)
                   .withColumn("key", F.struct((-F.col("score")).alias("low"), "id", "n_features")), "scores")
    fit = F.col("words") >= least_words
    drawn = scored.where(fit).count() * percent // 100
    out = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    unranked = F.lit(None).cast("long").alias("rank")
    if drawn == 0:
        return scored.select(*out, unranked)
    last = select_key(scored.where(fit).select("key"), drawn)
    last = F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(last, scored.schema["key"].dataType)])
    winners = number_rows(scored.where(fit & (F.col("key") <= last)), ["key"], "before")
    rank = F.when(F.col("before") < drawn, F.col("before") + 1)  # rows equal to the last one may be too many
    return winners.select(*out, rank.alias("rank")).union(scored.where(~fit | (F.col("key") > last)).select(*out, unranked))
