"""The stored calls table and what is read from it.

Stored calls hold one row per call identity, taken from the lowest seq that
carried it, with the raw ticket. They are built with a grouped ``min_by``,
which aggregates partially on the map side: resends and redeliveries of one
call collapse before the shuffle however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tolltally.functions.dates import iso_utc, yyyymmdd
from tolltally.schemas import CALL_COLUMNS, STATUS_UNREADABLE

PASSWORD, EXTENSION = "PASSWORD", "EXTENSION"


def store_calls(rated: DataFrame, extra: tuple[str, ...] = ("ingest_ts",)) -> DataFrame:
    """One row per call_key from the lowest seq: call_key, seq, message,
    the call columns and ``extra`` columns."""
    calls = rated.where(F.col("call_key").isNotNull())
    payload = ["seq", "message", *CALL_COLUMNS, *[c for c in extra if c in rated.columns]]
    agg = calls.groupBy("call_key").agg(F.min_by(F.struct(*payload), F.col("seq")).alias("_c"))
    return agg.select("call_key", *[F.col("_c." + c).alias(c) for c in payload])


def first_calls(rated: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per call_key from the lowest seq, with the named columns only.

    Spares the shuffle of raw tickets where a job does not store the calls.
    Two tickets can share a key though their fields differ, as a separator
    inside a field may stand for one between fields; they are one call.
    """
    first = (rated.where(F.col("call_key").isNotNull()).groupBy("call_key")
             .agg(F.min_by(F.struct(*columns), F.col("seq")).alias("first")))
    return first.select("call_key", "first.*")


def call_text(calls: DataFrame) -> DataFrame:
    """Add ``call_text``: a compact JSON rendering of the call columns."""
    fields = [F.col(c) for c in CALL_COLUMNS if c not in ("call_date", "start_ts")]
    rendered = F.to_json(F.struct(
        F.col("call_key").alias("callKey"),
        yyyymmdd(F.col("call_date")).alias("date"),
        iso_utc(F.col("start_ts")).alias("start"),
        *fields), {"ignoreNullFields": "false"})
    return calls.withColumn("call_text", rendered)


def billable_filter(calls: DataFrame) -> DataFrame:
    """Calls with status 1. Status 2, 3 and NULL drop."""
    return calls.where(F.col("status_id") == 1)


def unreadable_status_errors(calls: DataFrame) -> DataFrame:
    """Error rows for stored calls whose status is NULL."""
    return (calls.where(F.col("status_id").isNull())
                 .select("seq", F.col("ingest_ts").alias("error_ts"),
                         F.lit(STATUS_UNREADABLE).alias("reason"), "message"))


def caller_identity(calls: DataFrame) -> DataFrame:
    """Add ``identifier_type`` and ``identifier``: the password when it is
    neither NULL nor empty (a blank counts as given), else the extension."""
    given = F.col("password").isNotNull() & (F.length(F.col("password")) > 0)
    return (calls.withColumn("identifier_type", F.when(given, F.lit(PASSWORD)).otherwise(F.lit(EXTENSION)))
                 .withColumn("identifier", F.when(given, F.col("password")).otherwise(F.col("extension"))))
