"""Importance resampling against a sort of all scores, on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tolltally.llm.importance_resampling import resample, select_key

BUCKETS = 50


def features(text, run):
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % BUCKETS for n in range(1, run + 1) for i in range(len(words) - n + 1)]


def ranked(rows, target, percent, least, run):
    """Weight, score and rank by counting and sorting everything."""
    found = [(i, *features(t, run)) for i, t in rows]
    source, wanted = Counter(b for _, _, f in found for b in f), Counter(b for t in target for b in features(t, run)[1])
    sums = sum(source.values()) + BUCKETS, sum(wanted.values()) + BUCKETS
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * sums[0] / ((source[b] + 1) * sums[1]))) for b in range(BUCKETS)]
    scored = []
    for i, words, f in found:
        share = (int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        weight = sum(gain[b] for b in f)
        scored.append((words >= least, i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log(share)))))
    fit = sorted((s for s in scored if s[0]), key=lambda s: (-s[4], s[1] is not None, s[1]))
    drawn = len(fit) * percent // 100
    return [(*s[1:], n + 1 if n < drawn else None) for n, s in enumerate(fit)] + [(*s[1:], None) for s in scored if not s[0]]


@pytest.mark.parametrize("percent, run", [(10, 1), (35, 2), (100, 1), (0, 1)])
def test_the_highest_scores_are_drawn_and_ranked(spark, percent, run):
    rng = random.Random(12)
    words = ["Ab", "c", "d9", "É", "über", "x", "YES", "no", "漢字"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 12)))) for i in range(-50, 250)]
    rows += [(7, "c c-c c d9")] * 5 + [(None, "x;x;x;x;x"), (900, None), (901, ""), (902, "x " * 30_000)]
    target = ["YES no yes", "über x", None]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, score int, key int")
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, least_words=5, buckets=BUCKETS, run=run)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, ranked(rows, target, percent, 5, run)))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert resample(docs.limit(0), docs).count() == 0
    assert [r.rank for r in resample(docs, docs.limit(0), percent=100).collect()] == [1]


def test_each_key_is_found_by_its_place(spark):
    values = [5, 5, 5, None, 1, 9, 9, 2, *range(100, 140)]
    rows = spark.createDataFrame([(v,) for v in values], "v int").select(F.struct("v").alias("key"))
    ordered = sorted(values, key=lambda v: (v is not None, v))
    for k in (1, 2, 4, 6, 7, 8, 30, len(values)):
        assert select_key(rows, k).v == ordered[k - 1]
