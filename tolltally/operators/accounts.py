"""The accounts table, fed by account lines ``bank;account``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tolltally.operators.decoding import account_decode
from tolltally.operators.tables import KeyedTable, last_write_wins

ACCOUNTS_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("bank", T.StringType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("write_order", T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ])),
])


def account_writes(lines: DataFrame) -> DataFrame:
    """Decoded account lines as ordered writes (order: file, then line)."""
    return (account_decode(lines)
            .select("key", "bank", "account_name",
                    F.struct("file_name", "line_no").alias("write_order")))


def account_upsert(lines: DataFrame) -> DataFrame:
    """One row per account key: each column from its last non-NULL write."""
    return last_write_wins(account_writes(lines), ["key"], "write_order",
                           ["bank", "account_name", "write_order"])


def accounts_table(path: str) -> KeyedTable:
    """The accounts table at ``path``, keyed by the whole account line."""
    return KeyedTable(path, ACCOUNTS_SCHEMA, ("key",), "write_order")
