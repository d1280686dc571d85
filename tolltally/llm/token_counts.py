"""Token counts of whole texts, with huge documents encoded in chunks.

A tokenizer needs memory in proportion to its input, so a document longer
than one chunk is encoded as overlapping chunks. Two neighbouring chunks are
spliced at a boundary that is proven to be stable: a place in their overlap
where a word ends before white space, which no token crosses, and before
which both encodings hold the same tokens at the same places. When an overlap
has no such boundary it is widened and encoded again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tolltally.llm.tokens import SPACE, text_encoder

WORD_END = re.compile(f"[^{SPACE}](?=[{SPACE}])")


def encode_chunk(tokenizer, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and absolute first characters of the tokens of ``text[start:end]``."""
    encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
    firsts = np.fromiter((a for a, _ in encoding.offsets), np.int64, len(encoding.ids))
    return np.array(encoding.ids, dtype=np.int64), firsts + start


def stable_boundary(text: str, left, right, start: int, end: int) -> int | None:
    """The last word end in ``text[start:end]`` up to which, from the word end
    before it, both encodings agree; None if there is none."""
    ends = [m.end() for m in WORD_END.finditer(text, start + 1, end)]
    for a, b in zip(ends[-2::-1], ends[:0:-1]):
        cut = [(ids[(at >= a) & (at < b)], at[(at >= a) & (at < b)]) for ids, at in (left, right)]
        if all(np.array_equal(x, y) for x, y in zip(*cut)):
            return b
    return None


def chunked_ids(tokenizer, text: str, chunk: int, overlap: int) -> Iterator[np.ndarray]:
    """The ids of ``text`` in order, as runs, holding two chunks at a time."""
    if not 0 < overlap < chunk:
        raise ValueError("overlap must be positive and less than chunk")
    done, start, end = 0, 0, min(chunk, len(text))
    left = encode_chunk(tokenizer, text, start, end)
    while end < len(text):
        width, cut = overlap, None
        next_end = min(end + chunk, len(text))
        while cut is None and width < end - done:
            right = encode_chunk(tokenizer, text, end - width, next_end)
            cut = stable_boundary(text, left, right, end - width, end)
            width *= 2
        if cut is None:  # one unbroken stretch: take it into a longer chunk
            chunk *= 2
            start, end = done, next_end
            left = encode_chunk(tokenizer, text, start, end)
            continue
        ids, at = left
        yield ids[(at >= done) & (at < cut)]
        done, end, left = cut, next_end, right
    ids, at = left
    yield ids[at >= done]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048, chunk: int = 32_768,
                 overlap: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of each text, and whether it exceeds ``limit`` tokens.

    One output row per input row, repeated rows and null ids included; a null
    text counts as empty. ``chunks`` is the number of spliced parts.
    """
    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                if text is None or len(text) <= chunk:
                    rows.append((len((text or "").encode()), len(encoder.ids(text)) // 4, 1))
                else:
                    runs = [len(r) for r in chunked_ids(encoder.tokenizer, text, chunk, overlap)]
                    rows.append((len(text.encode()), sum(runs), len(runs)))
            yield batch.assign(**dict(zip(("n_bytes", "n_tokens", "chunks"),
                                          np.array(rows, np.int64).reshape(-1, 3).T)))

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return (narrow.mapInPandas(counts, f"id {kind}, n_bytes long, n_tokens long, chunks long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit"), "chunks"))
