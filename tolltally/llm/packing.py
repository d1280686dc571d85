"""Packing of documents into training sequences of several context sizes.

Every window of the longest size that a document fills is a sequence of its
own. What is left of each document is routed to the smallest context size
that holds it. Tiers are packed from the longest: a sequence starts with a
document of its tier, and its gap is filled by the largest leftovers of the
same or shorter tiers that fit, at last by a part of one. When a block of
documents runs out, the last, unfilled sequence is split into sequences whose
lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tolltally.llm.tokens import text_encoder

TIERS = (128, 256, 512, 1024)
PIECE = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
         "offset long, context_size int, step_group long")


def pack_lengths(lengths: list[int], tiers: tuple[int, ...]) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Sequences (context size, [(document, start, length)]) that hold every
    token of documents of these lengths once."""
    longest = tiers[-1]
    sequences = [(longest, [(d, s, longest)]) for d, n in enumerate(lengths) for s in range(0, n - longest + 1, longest)]
    rest = sorted((n % longest, d, n - n % longest) for d, n in enumerate(lengths) if n % longest)
    while rest:
        size, d, start = rest.pop()
        context = next(t for t in tiers if t >= size)
        pieces, room = [(d, start, size)], context - size
        while room and rest:
            at = bisect_right(rest, (room, float("inf"))) - 1
            size, d, start = rest.pop(max(at, 0))
            if size > room:
                rest.insert(bisect_right(rest, cut := (size - room, d, start + room)), cut)
                size = room
            pieces.append((d, start, size))
            room -= size
        sequences += [(context, pieces)] if not room else split_by_powers(pieces, context - room)
    return sequences


def split_by_powers(pieces: list[tuple[int, int, int]], filled: int) -> list[tuple[int, list]]:
    """The pieces, cut into sequences whose lengths are the powers of two in ``filled``."""
    out, queue = [], pieces[::-1]
    for power in (1 << i for i in reversed(range(filled.bit_length())) if filled >> i & 1):
        part, room = [], power
        while room:
            d, start, size = queue.pop()
            if size > room:
                queue.append((d, start + room, size - room))
                size = room
            part.append((d, start, size))
            room -= size
        out.append((power, part))
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 0, tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = 65_536, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence of at most ``tiers[-1]`` tokens.

    A document is its text's ids and ``end_id``; null texts count as empty, so
    every row of ``docs`` has at least one piece, repeated rows and null ids
    included. ``start`` is the place in the document, ``offset`` that in the
    sequence. Sequences of one ``step_group`` share a context size and hold
    ``step_tokens`` tokens together, the last of a block fewer, so the steps
    of a run cost the same. Each Arrow batch is packed by itself in its task:
    nothing is shuffled and memory stays bounded. ``tiers`` are ascending
    powers of two.
    """
    if any(t & (t - 1) for t in tiers) or list(tiers) != sorted(tiers):
        raise ValueError("context sizes must be ascending powers of two")

    names = [column.split()[0] for column in PIECE.split(", ")]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        sequence = step = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = [encoder.ids(text) + end for text in batch["text"]]
            rows, filled = [], {}
            for context, pieces in pack_lengths([len(x) // 4 for x in ids], tiers):
                group, tokens = filled.get(context, (step, step_tokens))
                if tokens + context > step_tokens:
                    group, tokens, step = step, 0, step + 1
                filled[context] = (group, tokens + context)
                offset = 0
                for d, start, length in pieces:
                    part = memoryview(ids[d])[4 * start:4 * (start + length)]
                    rows.append((d, start, length, zlib.crc32(part), len(ids[d]) // 4, sequence, offset, context, group))
                    offset += length
                sequence += 1
            pieces = pd.DataFrame(rows, columns=["document", *names])
            pieces.insert(0, "id", batch["id"].to_numpy()[pieces.pop("document")])
            yield pieces

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInPandas(pack, f"id {kind}, {PIECE}").withColumnRenamed("id", id_col)
