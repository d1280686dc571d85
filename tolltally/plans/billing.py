"""Billing jobs: route, decode, rate, deduplicate, store calls and errors.

The feed is decoded and rated in one narrow pass (broadcast joins against
the small reference tables, no shuffle). Deduplication of calls then needs
one small aggregate (lowest seq per call key) and one join; everything the
jobs store is derived from a per-delivery ledger written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolltally.operators import calls as C
from tolltally.operators import dedup, reports, routing
from tolltally.operators.decoding import ticket_decode as decode_op
from tolltally.operators.rating import rate_messages
from tolltally.schemas import CALL_COLUMNS, STORED_CALL_COLUMNS
from tolltally.plans.concurrent import run_all
from tolltally.session import new_workspace, staged
from tolltally.sources.sinks import write_by_day
from tolltally.sources.tables import read_table

RATE_COLUMNS = ["seq", "reason", *CALL_COLUMNS]
ERROR_COLUMNS = ["seq", "error_ts", "reason", "message"]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def _reference(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "centers"), read_table(spark, data_dir, "tariffs")


def rated_feed(spark: SparkSession, data_dir: str, with_sender: bool = False, copies: bool = False,
               prices: DataFrame | None = None) -> DataFrame:
    """Every delivery with a value, decoded, rated and keyed: one row per seq.

    ``with_sender`` keeps the message's sender ``key`` column. ``copies``
    keeps redelivered rows too, which spares a shuffle of the message texts
    where the next step keeps one row per call anyway. ``prices`` replace the
    tariffs table.
    """
    centers, tariffs = _reference(spark, data_dir)
    cols = ["seq", "value", "ingest_ts"] + (["key"] if with_sender else [])
    msgs = _feed(spark, data_dir).where(F.col("value").isNotNull()).select(*cols)
    return rate_messages(msgs if copies else routing.distinct_deliveries(msgs), centers, tariffs if prices is None else prices)


def rated_columns(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """(seq, call_key, reason) of every rated delivery plus ``extra``
    columns, staged once so the classification branches read it
    instead of decoding and rating the feed again for each branch."""
    return rated_feed(spark, data_dir).select("seq", "call_key", "reason", *extra).transform(staged)


def ledger(rated: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row per delivery: outcome, final reason, key and call columns.

    ``rated`` must hold one row per seq (as :func:`rated_feed` does).
    """
    c = dedup.classify(rated, history=history, carry=("ingest_ts", "message", *CALL_COLUMNS), unique=True)
    return dedup.billing_reason(c)


def write_errors(errors: DataFrame, path: str) -> None:
    """Append error rows; rows at the same instant are all kept."""
    errors.select(*ERROR_COLUMNS).write.mode("append").option("compression", "zstd").parquet(path)


def write_calls(calls: DataFrame, path: str) -> None:
    """Write stored calls partitioned by call day, with their text form."""
    write_by_day(calls, path, finish=C.call_text)


# ---------------------------------------------------------------- routing

def message_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each distinct delivery to ticket, cache or unknown in one pass;
    unknown messages are appended to the errors table."""
    ws = new_workspace(spark, "message_routing")
    d = routing.distinct_deliveries(_feed(spark, data_dir))
    write_errors(routing.route_unknown(d), f"{ws}/errors")
    return routing.route_messages(d).select("seq", "kind")


def route_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose value starts with the exact ticket tag."""
    return routing.route_tickets(routing.distinct_deliveries(_feed(spark, data_dir)))


def route_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose value starts with the exact cache tag."""
    return routing.route_cache(routing.distinct_deliveries(_feed(spark, data_dir)))


def route_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries with neither tag, appended to the errors table as
    'Unknown error' and returned as error rows."""
    ws = new_workspace(spark, "route_unknown")
    errors = routing.route_unknown(routing.distinct_deliveries(_feed(spark, data_dir)))
    write_errors(errors, f"{ws}/errors")
    return spark.read.parquet(f"{ws}/errors")


def record_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records as (key, account), repeats and NULLs kept."""
    return routing.record_pairs(_feed(spark, data_dir))


# ---------------------------------------------------------------- decoding and rating

def ticket_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 ticket fields of each distinct delivery, failures kept."""
    return decode_op(routing.distinct_deliveries(_feed(spark, data_dir)))


def rate_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating of each decoded ticket: the call columns, or why not."""
    centers, tariffs = _reference(spark, data_dir)
    msgs = routing.distinct_deliveries(_feed(spark, data_dir)).select("seq", "value")
    rated = rate_messages(msgs, centers, tariffs)
    return rated.where(F.col("reason").isNull() | (F.col("reason") != "Ticket decoding fail")) \
        .select(*RATE_COLUMNS)


def call_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, call_key) of every rated call delivery."""
    r = rated_feed(spark, data_dir)
    return r.where(F.col("call_key").isNotNull()).select("seq", "call_key")


def history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rated call delivery labelled new (lowest seq of its key) or not."""
    r = rated_columns(spark, data_dir).where(F.col("call_key").isNotNull()).select("seq", "call_key")
    return dedup.history_dedup(r).select("seq", "call_key", "is_new", "first_seq")


def classify_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery labelled 'new' or with the first error that applies."""
    c = dedup.classify(rated_columns(spark, data_dir), unique=True)
    key = F.when(F.col("outcome").isin(dedup.NEW, "Call already exists"), F.col("call_key"))
    return c.select("seq", "outcome", key.alias("call_key"))


def classify_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery labelled 'call' or a decoding error, repeats not checked."""
    c = dedup.classify(rated_columns(spark, data_dir), check_history=False, unique=True)
    return c.select("seq", "outcome", "call_key")


# ---------------------------------------------------------------- stored calls and errors

def stored_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per call identity from its lowest seq (not written)."""
    return C.store_calls(rated_feed(spark, data_dir, copies=True))


def call_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the calls table (partitioned by call day, with a text form of
    each call) and read it back."""
    ws = new_workspace(spark, "call_table_build")
    write_calls(stored_calls(spark, data_dir), f"{ws}/calls")
    return spark.read.parquet(f"{ws}/calls").select(*STORED_CALL_COLUMNS)


def call_text_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored calls with their JSON text rendering beside the typed columns."""
    ws = new_workspace(spark, "call_text_form")
    write_calls(stored_calls(spark, data_dir), f"{ws}/calls")
    return spark.read.parquet(f"{ws}/calls").select("call_key", "seq", "call_date", "call_text")


def error_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every failed delivery and every unreadable-status call to the
    errors table and read it back."""
    ws = new_workspace(spark, "error_table_build")
    led = ledger(rated_feed(spark, data_dir).transform(staged))
    errors = led.where(F.col("reason").isNotNull()).select(
        "seq", F.col("ingest_ts").alias("error_ts"), "reason", "message")
    write_errors(errors, f"{ws}/errors")
    return spark.read.parquet(f"{ws}/errors")


def billable_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored calls with status 1; NULL-status calls go to the errors table."""
    ws = new_workspace(spark, "billable_filter")
    calls = stored_calls(spark, data_dir).transform(staged)
    write_errors(C.unreadable_status_errors(calls), f"{ws}/errors")
    return C.billable_filter(calls).select(*STORED_CALL_COLUMNS)


def caller_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored call's caller: password when given, else extension."""
    return C.caller_identity(stored_calls(spark, data_dir)).select(
        "call_key", "identifier_type", "identifier")


def rollup_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable calls lacking a rollup's dimension, one error row per
    (call, rollup), appended to the errors table."""
    from tolltally.plans.rollup_jobs import rejected_calls
    ws = new_workspace(spark, "rollup_rejects")
    rej = rejected_calls(spark, data_dir).transform(staged)
    write_errors(rej, f"{ws}/errors")
    return rej.select("call_key", "rollup", "reason", "message")


def batch_call_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill the whole feed in one batch: archive raw messages, write calls
    and errors, and return (seq, call_key, reason) per delivery.

    Deliveries are decoded and rated once into a ledger table; calls,
    errors and the result are derived from the written ledger, reading only
    the columns each needs. The output folders are overwritten, so running
    the job again on the same input changes no table.
    """
    from tolltally.operators.archive import archive_rows
    ws = new_workspace(spark, "batch_call_billing")
    feed = _feed(spark, data_dir)
    rated_path = f"{ws}/ledger"
    run_all([
        lambda: archive_rows(feed, skip_empty=False).write.mode("overwrite").option("compression", "zstd").parquet(f"{ws}/raw_messages"),
        lambda: rated_feed(spark, data_dir).drop("value").write.mode("overwrite").option("compression", "zstd").parquet(rated_path),
    ])
    led = ledger(spark.read.parquet(rated_path))
    new_calls = led.where(F.col("outcome") == dedup.NEW).select(*STORED_CALL_COLUMNS, "ingest_ts")
    errors = (led.where(F.col("reason").isNotNull())
              .select("seq", F.col("ingest_ts").alias("error_ts"), "reason", "message"))
    run_all([lambda: write_calls(new_calls, f"{ws}/calls"),
             lambda: errors.write.mode("overwrite").option("compression", "zstd").parquet(f"{ws}/errors")])
    return led.select("seq", "call_key", "reason")


# ---------------------------------------------------------------- reports

def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct deliveries per UTC arrival day and billing outcome."""
    c = dedup.classify(rated_columns(spark, data_dir, "ingest_ts"), carry=("ingest_ts",), unique=True)
    return reports.outcome_counts(c)


def collector_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries, tickets, new calls, repeats and failures per sender key
    and UTC arrival day (deliveries with a value)."""
    r = rated_feed(spark, data_dir, with_sender=True).select(
        "seq", "call_key", "reason", "key", "ingest_ts", "message").transform(staged)
    c = dedup.classify(r, carry=("key", "ingest_ts", "message"), unique=True)
    return reports.collector_volume(c)


def error_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors per day and reason, as the errors table would hold them after
    billing the feed and building the rollups: failed and repeated
    deliveries, unreadable statuses and rollup rejects."""
    from tolltally.plans.rollup_jobs import rejected_calls
    cols = ("ingest_ts", "message", "status_id")
    led = dedup.billing_reason(dedup.classify(rated_columns(spark, data_dir, *cols), carry=cols, unique=True))
    errors = led.where(F.col("reason").isNotNull()).select(
        "seq", F.col("ingest_ts").alias("error_ts"), "reason", "message")
    rejects = rejected_calls(spark, data_dir).select(*ERROR_COLUMNS)
    return reports.error_trend(errors.unionByName(rejects))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored calls by arrival day and days late (one or more)."""
    return reports.late_arrivals(stored_calls(spark, data_dir))


def repeat_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call identities delivered more than once, first and last seq."""
    return reports.repeat_calls(rated_feed(spark, data_dir).select("seq", "call_key"))


def tariff_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored calls that no tariff row prices, by client and dialed prefix."""
    return reports.tariff_gaps(stored_calls(spark, data_dir))


def unbilled_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored calls that are not billable, by client, prefix and status."""
    return reports.unbilled_calls(stored_calls(spark, data_dir))


