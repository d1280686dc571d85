"""Clients whose calls of a month passed the limit in force at that moment.

A client's limit is the integer ``limit`` in the cache document
``client:<id>:limits``, and each later document replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1_000_000
NO_LIMIT = 2**63 - 1
LIMITS_KEY = r"^client:(0|[1-9][0-9]*):limits\z"


def client_limits(entries: DataFrame) -> DataFrame:
    """(client_id, seq, limit) of each limits document among cache entries;
    one that holds no integer lifts the limit."""
    client = F.regexp_extract("key", LIMITS_KEY, 1).try_cast("int")
    limit = F.from_json("json", "limit long")["limit"]
    return (entries.where(F.col("key").rlike(LIMITS_KEY))
            .select(client.alias("client_id"), "seq", F.coalesce(limit, F.lit(NO_LIMIT)).alias("limit")))


def limit_alerts(calls: DataFrame, limits: DataFrame, block: int = BLOCK) -> DataFrame:
    """The first call of each client and month at which the month's total
    duration exceeds the client's limit, all in the order of ``seq``.

    ``calls`` has client_id, call_date, duration and seq, one row per call;
    ``limits`` comes from :func:`client_limits`. Running totals and limits are worked
    out within blocks of ``block`` seqs, and what earlier blocks hand on is added
    from one row per block, so a large client is spread over many tasks.
    """
    number = F.floor(F.col("seq") / block).alias("block")
    timed = calls.select("client_id", F.trunc("call_date", "month").alias("month"), "seq", number,
                         F.col("duration").cast("long").alias("duration"), F.lit(None).cast("long").alias("limit"))
    events = timed.unionByName(limits.select("client_id", "seq", number, "limit"), allowMissingColumns=True)

    def before(*group: str):
        return Window.partitionBy(*group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def so_far(*group: str):
        return Window.partitionBy(*group, "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)

    handed_on = (events.groupBy("client_id", "block")
                 .agg(F.max_by("limit", F.when(F.col("limit").isNotNull(), F.col("seq"))).alias("last_limit"))
                 .select("client_id", "block", F.last("last_limit", ignorenulls=True).over(before("client_id")).alias("earlier_limit")))
    earlier = (timed.groupBy("client_id", "month", "block").agg(F.sum("duration").alias("duration"))
               .select("client_id", "month", "block", F.coalesce(F.sum("duration").over(before("client_id", "month")), F.lit(0)).alias("earlier")))
    at_call = (events.withColumn("here", F.last("limit", ignorenulls=True).over(so_far("client_id"))).where("month IS NOT NULL")
               .withColumn("total", F.sum("duration").over(so_far("client_id", "month")))
               .join(handed_on, ["client_id", "block"]).join(earlier, ["client_id", "month", "block"])
               .select("client_id", "month", "seq", (F.col("total") + F.col("earlier")).alias("total_duration"),
                       F.coalesce("here", "earlier_limit").alias("limit_seconds")))
    first = F.min_by(F.struct("seq", "total_duration", "limit_seconds"), "seq").alias("first")
    return at_call.where("total_duration > limit_seconds").groupBy("client_id", "month").agg(first).select("client_id", "month", "first.*")
