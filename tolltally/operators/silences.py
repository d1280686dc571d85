"""Senders that fell silent for far longer than usual."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 3600


def sender_silences(messages: DataFrame, factor: Decimal | int = 5) -> DataFrame:
    """Gaps between a sender's deliveries that last more than ``factor`` times its usual gap.

    ``messages`` has ``seq``, ``key`` and ``ingest_ts``; rows that share a seq are
    one delivery. The last delivery's gap runs until the latest message of all.
    Since a sender's gaps follow one another, their mean is the time from its first
    delivery to that end, divided by their number. ``silent_to`` is null where no
    delivery followed. Messages without a key only move the end.

    The search for the next delivery is cut into hours, so one busy sender is
    spread over many tasks; hours are then joined by their first deliveries.
    """
    end = messages.agg(F.max(F.unix_micros("ingest_ts"))).first()[0]
    instants = (messages.where(F.col("key").isNotNull()).select("seq", "key", F.unix_micros("ingest_ts").alias("at")).distinct()
                .groupBy("key", "at").agg(F.count("*").alias("deliveries"))
                .withColumn("slice", F.floor(F.col("at") / (SLICE_SECONDS * 1_000_000))))
    slices = instants.groupBy("key", "slice").agg(F.min("at").alias("first"), F.sum("deliveries").alias("deliveries"))
    sender = Window.partitionBy("key")
    slices = slices.select("key", "slice", F.lead("first").over(sender.orderBy("slice")).alias("next_slice"),
                           (F.lit(end) - F.min("first").over(sender)).alias("span"), F.sum("deliveries").over(sender).alias("gaps"))
    following = F.lead("at").over(Window.partitionBy("key", "slice").orderBy("at"))
    gaps = (instants.withColumn("next_here", following).join(slices, ["key", "slice"])
            .withColumn("next", F.coalesce("next_here", "next_slice")))
    gap = (F.coalesce("next", F.lit(end)) - F.col("at")).cast("decimal(19,0)")
    long = gap * F.col("gaps").cast("decimal(12,0)") > F.col("span").cast("decimal(19,0)") * F.lit(Decimal(factor))
    return gaps.where(long).select("key", F.timestamp_micros("at").alias("silent_from"), F.timestamp_micros("next").alias("silent_to"),
                                   (F.col("span") / F.col("gaps") / 1_000_000).alias("usual_seconds"))
