"""Counts of hashed items over a whole corpus, in a fixed number of slots."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

SEGMENTS = 16
#: How many parts of a segment one task adds up, about.
FAN_IN = 64
PARTS = "segment int, part long, counts binary"


def pack_counts(counts: np.ndarray) -> pd.DataFrame:
    """The counts of a task as rows of ``PARTS``, one per segment."""
    parts = [zlib.compress(s.astype("<u4").tobytes(), 1) for s in np.split(counts, SEGMENTS)]
    return pd.DataFrame({"segment": np.arange(SEGMENTS, dtype=np.int32), "part": TaskContext.get().partitionId(), "counts": parts})


def total_counts(parts: DataFrame, slots: int) -> np.ndarray:
    """The sum over all tasks, added up in steps, so that none takes in more than a few parts."""
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = reduce(np.add, (np.frombuffer(zlib.decompress(c), "<u4").astype(np.int64) for c in rows["counts"]))
        packed = zlib.compress(np.minimum(total, 2 ** 32 - 1).astype("<u4").tobytes(), 1)
        return pd.DataFrame({"segment": rows["segment"][:1], "part": rows["part"][:1] // FAN_IN, "counts": [packed]})

    tasks = 1 + (parts.agg({"part": "max"}).first()[0] or 0)
    while tasks > 1:
        parts = parts.groupBy("segment", (parts["part"] / FAN_IN).cast("long").alias("step")).applyInPandas(add, PARTS)
        tasks = -(-tasks // FAN_IN)
    rows = sorted(parts.select("segment", "counts").collect())
    if not rows:
        return np.zeros(slots, np.uint32)
    return np.concatenate([np.frombuffer(zlib.decompress(r.counts), "<u4") for r in rows])
