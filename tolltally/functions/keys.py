"""Text keys made of several parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def joined_key(*parts: Column, sep: str = KEY_SEPARATOR) -> Column:
    """Join parts with ``sep``; a NULL part prints as 'null' and never
    shifts the others (unlike ``concat_ws``, which skips NULLs)."""
    return F.array_join(F.array(*[p.cast("string") for p in parts]), sep, "null")
