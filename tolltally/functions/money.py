"""Exact money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ceil_cost(c: Column, scale: int = 4) -> Column:
    """Round toward +infinity at ``scale`` decimals, keeping trailing zeros.

    Used for display only: totals are always summed exactly first.
    """
    return F.ceil(c, F.lit(scale)).cast(T.DecimalType(28, scale))
