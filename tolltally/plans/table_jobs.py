"""Jobs on keyed tables: archive, cache, accounts, range scans and deletes,
re-rating, publishing lines and simple feed queries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tolltally.operators import accounts as A
from tolltally.operators import calls as C
from tolltally.operators import cache as K
from tolltally.operators import ranges
from tolltally.operators import rollups as R
from tolltally.operators.archive import archive_delta, archive_rows, read_archive
from tolltally.operators.decoding import account_decode as account_decode_op
from tolltally.operators.decoding import payload_text
from tolltally.operators.numbering import number_rows
from tolltally.operators.tables import KeyedTable, delete_ranges
from tolltally.plans.billing import stored_calls, write_calls
from tolltally.plans.rollup_jobs import write_rollup
from tolltally.session import new_workspace, note_made, staged
from tolltally.sources.connectors import round_robin_keys
from tolltally.sources.tables import read_table

log = logging.getLogger(__name__)

# ---------------------------------------------------------------- archive

def _archive(spark: SparkSession, data_dir: str, skip_empty: bool, job: str) -> DataFrame:
    ws = new_workspace(spark, job)
    path = f"{ws}/raw_messages"
    rows = archive_rows(read_table(spark, data_dir, "messages"), skip_empty=skip_empty)
    archive_delta(rows, None).write.mode("append").parquet(path)
    return read_archive(spark.read.parquet(path))


def raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct message text once (empty kept, NULL skipped), with the
    lowest seq carrying it; only new texts are appended."""
    return _archive(spark, data_dir, False, "raw_archive")


def bulk_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the raw archive, skipping empty messages; whole partitions are
    written at once by the Parquet writer."""
    return _archive(spark, data_dir, True, "bulk_archive")


# ---------------------------------------------------------------- cache

def cache_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest cache document per key from the feed."""
    ws = new_workspace(spark, "cache_upsert")
    entries = K.cache_upsert(K.cache_entries(read_table(spark, data_dir, "messages")))
    return K.cache_table(f"{ws}/cache").upsert(spark, entries)


def cache_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored (key, json) pair of the cache built from the feed."""
    return cache_upsert(spark, data_dir).select("key", "json")


def keyed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cached document of each collect center, with a found flag."""
    centers = read_table(spark, data_dir, "centers")
    cache = K.cache_upsert(K.cache_entries(read_table(spark, data_dir, "messages")))
    return K.center_lookup(centers, cache)


# ---------------------------------------------------------------- accounts

def account_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account lines split into bank and account name, keyed by the line."""
    return account_decode_op(read_table(spark, data_dir, "drop_lines")).select(
        "file_name", "line_no", "key", "bank", "account_name")


def account_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert or replace accounts by key (creating the table when missing);
    the last write of each column, in file and line order, wins."""
    ws = new_workspace(spark, "account_upsert")
    table = A.accounts_table(f"{ws}/accounts")
    writes = A.account_writes(read_table(spark, data_dir, "drop_lines"))
    return table.upsert(spark, writes).select("key", "bank", "account_name")


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generic keyed upsert on the feed's account lines: key = line,
    bank and account name, later seq wins per column."""
    ws = new_workspace(spark, "keyed_upsert")
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("bank", T.StringType()),
                           T.StructField("account_name", T.StringType()), T.StructField("seq", T.LongType())])
    table = KeyedTable(f"{ws}/accounts", schema, ("key",), "seq")
    msgs = read_table(spark, data_dir, "messages").where(F.col("key") == "acct-feed")
    writes = account_decode_op(msgs, "value").select("key", "bank", "account_name", "seq")
    return table.upsert(spark, writes)


LAST_CALL_SCHEMA = T.StructType([
    T.StructField("client_id", T.IntegerType()),
    T.StructField("identifier_type", T.StringType()),
    T.StructField("identifier", T.StringType()),
    T.StructField("call_key", T.StringType()),
    T.StructField("start_ts", T.TimestampType()),
    T.StructField("call_date", T.DateType()),
])


def custom_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A declared keyed table — each caller's latest billable call — that
    gains insert-or-replace, lookup, existence and range delete.

    Writes every billable call (latest start wins), deletes the requested
    day ranges, then looks up every caller seen in the feed and reports
    whether the table still holds it.
    """
    ws = new_workspace(spark, "custom_table")
    table = KeyedTable(f"{ws}/last_call", LAST_CALL_SCHEMA,
                       ("client_id", "identifier_type", "identifier"), "start_ts", ("call_date",))
    calls = C.caller_identity(C.billable_filter(stored_calls(spark, data_dir)))
    # of calls that start at the same time the one delivered last counts
    caller = ("client_id", "identifier_type", "identifier")
    last = calls.groupBy(*caller).agg(F.max_by(F.struct("call_key", "start_ts", "call_date"), F.struct("start_ts", "seq")).alias("last"))
    table.upsert(spark, last.select(*caller, "last.*").select(*LAST_CALL_SCHEMA.fieldNames()))
    requests = ranges.requests_for(read_table(spark, data_dir, "range_requests"), ranges.DELETE)
    table.delete_ranges(spark, requests)
    callers = calls.select("client_id", "identifier_type", "identifier").distinct()
    return table.lookup(spark, callers).select(
        "client_id", "identifier_type", "identifier", "found", "call_key", "call_date")


# ---------------------------------------------------------------- client day ranges

def ticket_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scan request's stored raw tickets for days in [begin, end)."""
    ws = new_workspace(spark, "ticket_range_scan")
    write_calls(stored_calls(spark, data_dir), f"{ws}/calls")
    req = ranges.requests_for(read_table(spark, data_dir, "range_requests"), ranges.SCAN)
    return ranges.ticket_range_scan(spark.read.parquet(f"{ws}/calls"), req)


def range_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested clients' day ranges from the stored calls
    (logging the count, dropping emptied days) and read the table back."""
    ws = new_workspace(spark, "range_delete")
    path = note_made(f"{ws}/calls")
    write_calls(stored_calls(spark, data_dir), path)
    req = ranges.requests_for(read_table(spark, data_dir, "range_requests"), ranges.DELETE)
    n = delete_ranges(spark, path, spark.read.parquet(path).schema, req)
    log.info("range_delete removed %d calls", n)
    return spark.read.parquet(path).select("call_key", "client_id", "call_date")


def rerate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feed's calls and rollups, then re-price the stored tickets
    of each rerate request's client and day range with the current tariffs,
    replacing that range in the calls table and in all five rollups.

    Returns one row per re-rated call: request_id, call_key, call_date,
    status and cost before and after.
    """
    from tolltally.operators.rerate import rerate_ranges
    ws = new_workspace(spark, "rerate_range")
    centers = read_table(spark, data_dir, "centers")
    tariffs = read_table(spark, data_dir, "tariffs")
    calls_path = f"{ws}/calls"
    write_calls(stored_calls(spark, data_dir), calls_path)
    calls = spark.read.parquet(calls_path)
    paths = {spec.name: f"{ws}/rollup_{spec.name}" for spec in R.ROLLUPS}
    for spec in R.ROLLUPS:
        write_rollup(R.compute_rollup(C.billable_filter(calls), spec), spec, paths[spec.name])
    req = ranges.requests_for(read_table(spark, data_dir, "range_requests"), ranges.RERATE)
    return rerate_ranges(spark, calls_path, paths, req, centers, tariffs)


# ---------------------------------------------------------------- feed utilities

def publish_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all dropped lines in (file, line) order and spread them over
    five partition keys in requests of one hundred lines."""
    lines = read_table(spark, data_dir, "drop_lines")
    numbered = number_rows(lines, ["file_name", "line_no"])
    return round_robin_keys(numbered, "n", keys=5, request_size=100).select(
        "n", "partition_key", "request_no", "line")


def sql_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of feed rows, counted through a SQL view."""
    read_table(spark, data_dir, "messages").createOrReplaceTempView("feed_messages")
    return spark.sql("SELECT count(*) AS n FROM feed_messages")


def payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary stream records as text with pipe margins stripped."""
    return payload_text(read_table(spark, data_dir, "payloads")).select("seq", "text")


def reference_data_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys of the centers and tariffs tables (empty when rating may
    run)."""
    from tolltally.operators.rating import reference_key_check
    return reference_key_check(read_table(spark, data_dir, "centers"), read_table(spark, data_dir, "tariffs"))


