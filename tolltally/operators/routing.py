"""Route feed messages by their leading tag.

The tag test is exact: case-sensitive and untrimmed, so ``ticket:`` or a
tag after a blank is not a ticket. NULL and empty values are unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tolltally.schemas import CACHE_TAG, TICKET_TAG, UNKNOWN_ERROR

TICKET, CACHE, UNKNOWN = "ticket", "cache", "unknown"


def distinct_deliveries(messages: DataFrame) -> DataFrame:
    """One row per delivery (``seq``).

    A redelivered row repeats every column of its first delivery, so a
    plain ``distinct`` over the row is the same as keeping one row per
    seq. It runs as a hash aggregate on the row with a map-side partial
    step, so many copies of one delivery collapse before the shuffle.
    """
    return messages.distinct()


def message_kind(value: Column) -> Column:
    """'ticket', 'cache' or 'unknown' from the leading tag."""
    return (F.when(value.startswith(TICKET_TAG), F.lit(TICKET))
             .when(value.startswith(CACHE_TAG), F.lit(CACHE))
             .otherwise(F.lit(UNKNOWN)))


def route_messages(messages: DataFrame) -> DataFrame:
    """Every message with its ``kind``, computed in one pass."""
    return messages.withColumn("kind", message_kind(F.col("value")))


def route_tickets(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("value").startswith(TICKET_TAG))


def route_cache(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("value").startswith(CACHE_TAG))


def route_unknown(messages: DataFrame) -> DataFrame:
    """Messages with neither tag, as error rows."""
    return (messages.where(message_kind(F.col("value")) == UNKNOWN)
            .select("seq", F.col("ingest_ts").alias("error_ts"),
                    F.lit(UNKNOWN_ERROR).alias("reason"),
                    F.col("value").alias("message")))


def record_pairs(messages: DataFrame) -> DataFrame:
    """Records as (key, account): the value renamed, nothing else changed."""
    return messages.select("key", F.col("value").alias("account"))
