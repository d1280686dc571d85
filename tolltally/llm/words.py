"""Hashes of the words of texts, computed for all words at once."""

from __future__ import annotations

from functools import cache

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD6E8FEB86659FD93


@cache
def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n`` - 1, modulo 2 ** 64."""
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


#: Which bytes are white space between words, and a number for each byte.
BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
BYTE_CODES = scramble(np.arange(1, 257, dtype=np.uint64) * MIX)


def hashed_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word in UTF-8 bytes, and where it begins, from one running sum over the bytes."""
    edges = np.flatnonzero(np.diff(BLANK[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    n = 1 << len(data).bit_length()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, n)[:len(data)], out=sums[1:])
    return scramble((sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), n)[starts]), starts
