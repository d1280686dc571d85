"""Decode ticket messages, binary stream records and account lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tolltally.functions.text import bytes_to_text, strip_pipe_margin, ticket_parts
from tolltally.schemas import TICKET_FIELDS, TICKET_TAG


def decode_tickets(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``ok`` and the 22 positional ticket fields parsed from ``value_col``.

    Failures stay as rows: ``ok`` is false and every field is NULL. Only
    exactly 22 fields decode; NULL and empty messages never do.
    """
    fields = [F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(TICKET_FIELDS)]
    # in two steps, so that each message is split once
    return (df.withColumn("_parts", ticket_parts(F.col(value_col), TICKET_TAG))
              .withColumn("_fields", F.when(F.size("_parts") == len(TICKET_FIELDS), F.col("_parts"))).drop("_parts")
              .select("*", F.col("_fields").isNotNull().alias("ok"), *fields)
              .drop("_fields"))


def ticket_decode(messages: DataFrame) -> DataFrame:
    """Per message: seq, the raw text, ``ok`` and the 22 fields."""
    d = decode_tickets(messages.select("seq", F.col("value").alias("message")), "message")
    return d.select("seq", "message", "ok", *TICKET_FIELDS)


def payload_text(payloads: DataFrame) -> DataFrame:
    """Binary records as message text with each line's pipe margin removed."""
    return payloads.withColumn("text", strip_pipe_margin(bytes_to_text(F.col("data"))))


def account_decode(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Account lines split on ';' into bank and account name.

    Lines with fewer than two parts are dropped; extra parts are ignored and
    nothing is trimmed. The whole line is the key.
    """
    parts = F.split(F.col(line_col), ";", -1)
    return (lines.where(F.size(parts) >= 2)
                 .withColumn("key", F.col(line_col))
                 .withColumn("bank", F.get(parts, 0))
                 .withColumn("account_name", F.get(parts, 1)))
