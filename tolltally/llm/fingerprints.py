"""Document fingerprints that follow edit distance.

Order MinHash: every k-mer of a text is numbered by its occurrence, so
repeats count; of each of 64 ranges of hash values the smallest few numbered
k-mers are selected, put back in text order and hashed together. Two texts
agree on a range only if they hold the same rare picks in the same order, so
moved text lowers the likeness as changed text does.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

RANGES = 64
PICKS = 2
KMER = 8
EMPTY = 0
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * MULTIPLIER
    return x ^ (x >> np.uint64(32))


def order_minhash(text: str | None, kmer: int = KMER, picks: int = PICKS) -> str:
    """The fingerprint of a whole text: one byte per range, as hexadecimal digits.

    A text shorter than a k-mer is one k-mer; null and empty texts have none,
    and a range without k-mers is 00.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(codes):
        return "00" * RANGES
    size, count = min(kmer, len(codes)), max(1, len(codes) - kmer + 1)
    hashes = np.zeros(count, np.uint64)
    for i in range(size):
        hashes = hashes * MULTIPLIER + codes[i:i + count] + np.uint64(1)
    low = np.uint64(32)
    place = np.arange(count, dtype=np.uint64)
    ordered = np.sort((scramble(hashes) & ~np.uint64(2**32 - 1)) | place)
    hashes, place = ordered >> low, ordered & np.uint64(2**32 - 1)
    new = np.flatnonzero(np.diff(hashes, prepend=hashes[0] + np.uint64(1)))
    number = np.arange(count) - np.repeat(new, np.diff(new, append=count))
    numbered = scramble((hashes << low) + number.astype(np.uint64))
    ordered = np.sort((numbered & ~np.uint64(2**32 - 1)) | place)
    starts = np.searchsorted(ordered, np.arange(RANGES, dtype=np.uint64) << np.uint64(58))
    ends = np.append(starts[1:], count)
    chosen = starts[:, None] + np.arange(picks)
    held = chosen < ends[:, None]
    chosen = ordered[np.minimum(chosen, count - 1)]
    at = np.where(held, chosen & np.uint64(2**32 - 1), np.uint64(2**32))
    values = np.take_along_axis(np.where(held, chosen >> low, np.uint64(0)), np.argsort(at, axis=1, kind="stable"), 1)
    signature = np.zeros(RANGES, np.uint64)
    for i in range(picks):
        signature = scramble((signature + values[:, i] + np.uint64(i + 1)) * MULTIPLIER)
    return np.where(held[:, 0], signature % np.uint64(255) + np.uint64(1), EMPTY).astype(np.uint8).tobytes().hex()


@F.pandas_udf(StringType())
def fingerprint(text: pd.Series) -> pd.Series:
    """Column of fingerprints of a text column."""
    return text.map(order_minhash)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of the ranges that either text fills on which both agree, 0 to 1.
    Two empty texts are alike; a null fingerprint gives null."""
    known = a.notna() & b.notna()
    x, y = (np.frombuffer(bytes.fromhex("".join(s[known])), np.uint8).reshape(-1, RANGES) for s in (a, b))
    filled = (x != EMPTY) | (y != EMPTY)
    alike = ((x == y) & filled).sum(1)
    out = pd.Series(np.nan, a.index)
    out[known] = np.where(filled.any(1), alike / np.maximum(filled.sum(1), 1), 1.0)
    return out
