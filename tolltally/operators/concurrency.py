"""How many calls run at once.

A call counts +1 where it starts and -1 where it ends; the running sum of
these steps is the number of calls in progress. Steps of one second are summed
before they are put in order, so a route's day has 86,401 rows at most,
however many calls it carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def peak_load(calls: DataFrame, *line: str) -> DataFrame:
    """Per ``line`` (the columns that name it) and UTC day with a call in
    progress: the most calls at once, when that was first so, and the seconds
    with at least one call.

    ``calls`` holds ``start_ts`` and ``duration`` in seconds. A call is in
    progress up to, not including, its end, so one of 0 seconds never is. One
    that runs past midnight counts on each day for its part of that day.
    """
    start = F.unix_seconds("start_ts")
    day_number = F.expr("sequence(start div 86400, (end - 1) div 86400)")
    parts = (calls.where("duration > 0").select(*line, start.alias("start"), (start + F.col("duration")).alias("end"))
             .withColumn("day", F.explode(day_number)))
    steps = F.array(F.struct(F.greatest("start", F.col("day") * DAY_SECONDS).alias("at"), F.lit(1).alias("step")),
                    F.struct(F.least("end", (F.col("day") + 1) * DAY_SECONDS).alias("at"), F.lit(-1).alias("step")))
    summed = parts.select(*line, "day", F.inline(steps)).groupBy(*line, "day", "at").agg(F.sum("step").alias("step"))
    in_order = Window.partitionBy(*line, "day").orderBy("at")
    running = summed.select(*line, "day", "at", F.sum("step").over(in_order).alias("calls"), F.lead("at").over(in_order).alias("next"))
    return running.groupBy(*line, "day").agg(
        F.max("calls").alias("peak_calls"), F.max_by("at", F.struct("calls", -F.col("at"))).alias("peak"),
        F.coalesce(F.sum(F.when(F.col("calls") > 0, F.col("next") - F.col("at"))), F.lit(0)).alias("busy_seconds")).select(
        *line, F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "peak_calls", F.timestamp_seconds("peak").alias("peak_ts"), "busy_seconds")
