"""Price decoded tickets against the centers and tariffs tables.

A ticket names its collect center in its last field. The center gives the
client and the three other center roles; the first two characters of the
dialed number give the tariff prefix. A client's own tariff row for the
prefix wins; otherwise the prefix's default row (NULL client) applies and the
call is marked ``default_contract``. Every tariff column comes from the one
chosen row. A prefix with no row at all leaves the call unpriced with
status 2 (stored, not billed).

Both reference tables are small and of fixed size, so they are broadcast
after a bounded row count proves it; a table above the bound falls back to a
shuffled join. Repeated keys would multiply calls, so rating refuses them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tolltally.functions.dates import hhmmss, parse_clock_seconds, parse_day_first_date, yyyymmdd
from tolltally.functions.keys import joined_key
from tolltally.schemas import (
    CALL_COLUMNS, CALL_DECODING_FAIL, COST_TYPE, NULL_CALL, TICKET_DECODING_FAIL,
)

BROADCAST_ROW_LIMIT = 200_000
LISTED_KEYS = 20
_DIGITS = r"^[0-9]+\z"


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it provably holds at most ``max_rows`` rows.

    The proof is a count capped at ``max_rows + 1``; above the bound the
    frame is returned unchanged and Spark plans a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def reference_key_check(centers: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Keys that repeat in the reference tables, one row per repeated key.

    centers: collect_center_id; tariffs: (client_id, prefix) with a NULL
    client rendered as 'default'. Columns: table_name, key_text, copies.
    """
    c = (centers.groupBy("collect_center_id").agg(F.count(F.lit(1)).alias("copies"))
         .where(F.col("copies") >= 2)
         .select(F.lit("centers").alias("table_name"),
                 F.col("collect_center_id").cast("string").alias("key_text"), "copies"))
    t = (tariffs.groupBy("client_id", "prefix").agg(F.count(F.lit(1)).alias("copies"))
         .where(F.col("copies") >= 2)
         .select(F.lit("tariffs").alias("table_name"),
                 F.concat(F.coalesce(F.col("client_id").cast("string"), F.lit("default")),
                          F.lit("|"), F.coalesce(F.col("prefix"), F.lit("null"))).alias("key_text"),
                 "copies"))
    return c.unionByName(t)


class ReferenceDataError(ValueError):
    """Raised when a reference table repeats a key."""


def reference_profile(centers: DataFrame, tariffs: DataFrame) -> dict[str, tuple[int, int]]:
    """Rows and most copies of one key, per reference part, in one job.

    Parts: 'centers', 'tariffs_own' (client rows), 'tariffs_default'
    (NULL-client rows). Returns {part: (rows, max_copies)}.
    """
    keys = centers.select(F.lit("centers").alias("part"),
                          F.col("collect_center_id").cast("string").alias("k"))
    keys = keys.unionByName(tariffs.select(
        F.when(F.col("client_id").isNull(), F.lit("tariffs_default")).otherwise(F.lit("tariffs_own")).alias("part"),
        F.concat(F.coalesce(F.col("client_id").cast("string"), F.lit("default")), F.lit("|"),
                 F.coalesce(F.col("prefix"), F.lit("null"))).alias("k")))
    per_key = keys.groupBy("part", "k").agg(F.count(F.lit(1)).alias("n"))
    rows = per_key.groupBy("part").agg(F.sum("n").alias("rows"), F.max("n").alias("most")).collect()
    prof = {"centers": (0, 0), "tariffs_own": (0, 0), "tariffs_default": (0, 0)}
    prof.update({r.part: (int(r.rows), int(r.most)) for r in rows})
    return prof


def require_unique_reference(centers: DataFrame, tariffs: DataFrame,
                             profile: dict[str, tuple[int, int]] | None = None) -> None:
    """Stop before rating when a reference key repeats."""
    profile = profile or reference_profile(centers, tariffs)
    if all(most <= 1 for _, most in profile.values()):
        return
    repeated = reference_key_check(centers, tariffs)
    listed = ", ".join(f"{r.table_name}:{r.key_text} x{r.copies}" for r in repeated.limit(LISTED_KEYS).collect())
    raise ReferenceDataError(f"{repeated.count()} repeated reference keys would multiply calls, such as {listed}")


def _maybe_broadcast(df: DataFrame, rows: int, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    return F.broadcast(df) if rows <= max_rows else df


def _renamed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def client_prices(price_list: DataFrame, revised: bool = False) -> DataFrame:
    """A price list by client and prefix, in the form in which rating takes
    tariffs. With ``revised``, a row's revised rate applies where it has one."""
    rate = F.coalesce("revised_rate", "rate_per_second") if revised else F.col("rate_per_second")
    return price_list.select(F.col("client_id").cast("int").alias("client_id"), "prefix", "supplier_id", "service_plan_id",
                             "status_id", "cobilling", "default_contract", rate.alias("rate_per_second"))


def rate_tickets(decoded: DataFrame, centers: DataFrame, tariffs: DataFrame,
                 check_reference: bool = True,
                 profile: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Add ``reason`` and the call columns to decoded tickets.

    ``reason`` is 'Ticket decoding fail' for rows that did not decode,
    'Call decoding fail' when the date, start time, duration or center field
    is malformed, 'Null Call' when no center matches, else NULL. Call
    columns are NULL on failed rows. Other input columns pass through.
    ``tariffs`` may be a price list from :func:`client_prices`, whose rows say
    themselves whether the default contract sets the price.
    ``profile`` (from :func:`reference_profile`) may be passed in by a
    caller that rates many batches against the same reference tables.
    """
    profile = profile or reference_profile(centers, tariffs)
    if check_reference:
        require_unique_reference(centers, tariffs, profile)
    c = _renamed(centers.select("collect_center_id", "client_id", "company_id",
                                "origin_center_id", "center_id"), "_c_")
    tcols = ["client_id", "prefix", "supplier_id", "service_plan_id", "status_id", "cobilling", "default_contract",
             "rate_per_second"]
    if "default_contract" not in tariffs.columns:
        tariffs = tariffs.withColumn("default_contract", F.col("client_id").isNull())
    own = _renamed(tariffs.where(F.col("client_id").isNotNull()).select(*tcols), "_t1_")
    dflt = _renamed(tariffs.where(F.col("client_id").isNull()).select(*tcols), "_t2_")

    call_date = parse_day_first_date(F.col("date"))
    secs = parse_clock_seconds(F.col("start_time"))
    duration = F.when(F.col("duration").rlike(_DIGITS), F.col("duration").try_cast("int"))
    center = F.when(F.col("ticket_center").rlike(_DIGITS), F.col("ticket_center").try_cast("bigint"))
    parsed = (decoded
              .withColumn("_date", call_date)
              .withColumn("_secs", secs)
              .withColumn("_dur", duration)
              .withColumn("_cc", center)
              .withColumn("_parsed", F.col("ok") & F.col("_date").isNotNull() & F.col("_secs").isNotNull()
                          & F.col("_dur").isNotNull() & F.col("_cc").isNotNull())
              .withColumn("_center_key", F.when(F.col("_parsed"), F.col("_cc")))
              .withColumn("_prefix", F.substring(F.col("dialed_number"), 1, 2)))

    j = parsed.join(_maybe_broadcast(c, profile["centers"][0]),
                    F.col("_center_key") == F.col("_c_collect_center_id"), "left")
    j = j.join(_maybe_broadcast(own, profile["tariffs_own"][0]),
               (F.col("_c_client_id") == F.col("_t1_client_id")) & (F.col("_prefix") == F.col("_t1_prefix")),
               "left")
    j = j.join(_maybe_broadcast(dflt, profile["tariffs_default"][0]),
               F.col("_c_collect_center_id").isNotNull() & (F.col("_prefix") == F.col("_t2_prefix")),
               "left")

    reason = (F.when(~F.col("ok"), F.lit(TICKET_DECODING_FAIL))
               .when(~F.col("_parsed"), F.lit(CALL_DECODING_FAIL))
               .when(F.col("_c_collect_center_id").isNull(), F.lit(NULL_CALL)))
    has_own = F.col("_t1_prefix").isNotNull()
    has_dflt = F.col("_t2_prefix").isNotNull()

    def tariff(col: str) -> Column:
        return F.when(has_own, F.col("_t1_" + col)).when(has_dflt, F.col("_t2_" + col))

    start_ts = F.timestamp_seconds(F.unix_date(F.col("_date")).cast("long") * 86400 + F.col("_secs"))
    exprs = {
        "client_id": F.col("_c_client_id"),
        "call_date": F.col("_date"),
        "start_ts": start_ts,
        "origin_center_id": F.col("_c_origin_center_id"),
        "company_id": F.col("_c_company_id"),
        "collect_center_id": F.col("_c_collect_center_id"),
        "center_id": F.col("_c_center_id"),
        "extension": F.col("extension"),
        "password": F.col("password"),
        "dialed_number": F.col("dialed_number"),
        "route_in": F.col("route_in"),
        "route_out": F.col("route_out"),
        "trunk_in": F.col("trunk_in"),
        "trunk_out": F.col("trunk_out"),
        "duration": F.col("_dur"),
        "status_id": F.when(has_own, F.col("_t1_status_id")).when(has_dflt, F.col("_t2_status_id"))
                       .otherwise(F.lit(2)),
        "supplier_id": tariff("supplier_id"),
        "service_plan_id": tariff("service_plan_id"),
        "cobilling": tariff("cobilling"),
        "default_contract": tariff("default_contract"),
        "cost": (F.col("_dur").cast(T.DecimalType(10, 0)) * tariff("rate_per_second")).cast(COST_TYPE),
    }
    keep = [c for c in decoded.columns if c not in CALL_COLUMNS]
    # Without a center, all that comes from reference rows is NULL by itself. Testing it
    # again would make the generated code too long to be compiled.
    looked_up = {"client_id", "origin_center_id", "company_id", "collect_center_id", "center_id", "supplier_id", "service_plan_id",
                 "cobilling", "default_contract", "cost"}
    rated = F.col("_c_collect_center_id").isNotNull()
    return j.select(*keep, reason.alias("reason"),
                    *[(e if name in looked_up else F.when(rated, e)).alias(name) for name, e in exprs.items()])


def call_key(df: DataFrame) -> Column:
    """The 14-part identity of a rated call.

    client | yyyyMMdd | origin center | extension | password | company |
    collect center | HHmmss | dialed number | route in | route out |
    trunk in | trunk out | duration. Cost and status are not part of it.
    """
    return joined_key(
        F.col("client_id"), yyyymmdd(F.col("call_date")), F.col("origin_center_id"),
        F.col("extension"), F.col("password"), F.col("company_id"),
        F.col("collect_center_id"), hhmmss(F.col("start_ts")), F.col("dialed_number"),
        F.col("route_in"), F.col("route_out"), F.col("trunk_in"), F.col("trunk_out"),
        F.col("duration"))


def with_call_key(rated: DataFrame) -> DataFrame:
    """Add ``call_key`` to rated rows (NULL where rating failed)."""
    return rated.withColumn("call_key", F.when(F.col("reason").isNull(), call_key(rated)))


def rate_messages(messages: DataFrame, centers: DataFrame, tariffs: DataFrame,
                  value_col: str = "value", check_reference: bool = True,
                  profile: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Decode, rate and key messages in one narrow pass (no shuffle).

    Output: the input columns, ``message`` (the raw value), ``reason``, the
    call columns and ``call_key``.
    """
    from tolltally.operators.decoding import decode_tickets
    from tolltally.schemas import TICKET_FIELDS
    base = messages.withColumn("message", F.col(value_col))
    decoded = decode_tickets(base, "message")
    rated = rate_tickets(decoded, centers, tariffs, check_reference, profile)
    return with_call_key(rated.drop("ok", *[f for f in TICKET_FIELDS if f not in CALL_COLUMNS]))
