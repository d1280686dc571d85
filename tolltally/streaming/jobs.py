"""Streaming jobs over a data folder.

Each function takes ``(spark, data_dir)``, streams an input table of the
folder through its micro-batch handler until all available data is done
(``availableNow``; in production the same handlers run with a processing
time trigger), keeps its checkpoint and tables in a fresh folder under the
session's checkpoint folder, and returns the resulting table.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tolltally.operators import rollups as R
from tolltally.operators.accounts import account_writes, accounts_table
from tolltally.operators.decoding import payload_text
from tolltally.operators.feeds import delivery_id, shared_plan_totals
from tolltally.operators.rating import client_prices, reference_profile, require_unique_reference
from tolltally.session import new_workspace
from tolltally.sources.connectors import publish_to_topic
from tolltally.schemas import MESSAGES_SCHEMA
from tolltally.sources.tables import read_table, stream_input_table, stream_table
from tolltally.streaming.billing import ArchiveBatch, BillingBatch, CacheBatch
from tolltally.streaming.corrections import correct_ranges
from tolltally.streaming.retention import RetainingStore, RetentionBatch
from tolltally.streaming.store import BillingStore
from tolltally.streaming.versions import VersionedStore

log = logging.getLogger(__name__)

BILLING_INTERVAL = "10 seconds"
RECORD_INTERVAL = "5 seconds"
ECHO_INTERVAL = "10 seconds"


def run_until_done(stream: DataFrame, handler, checkpoint: str, name: str | None = None,
                   processing_time: str | None = None, keep_running: bool = False):
    """Run ``handler`` on every micro-batch of ``stream``.

    Without ``processing_time`` the query processes everything available and
    stops (``availableNow``). With it, micro-batches start on that interval;
    the query is returned running when ``keep_running``, else it is stopped
    once everything available has been processed.
    """
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if processing_time:
        q = w.trigger(processingTime=processing_time).start()
        if keep_running:
            return q
        try:
            q.processAllAvailable()
        finally:
            q.stop()
        if q.exception() is not None:
            raise q.exception()
        return q
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _feed_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return stream_input_table(spark, data_dir, "messages", max_files)


def _records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary records as messages: value = decoded text, ingest_ts = arrival."""
    p = payload_text(stream_input_table(spark, data_dir, "payloads"))
    return p.select("seq", F.col("text").alias("value"), F.col("arrival_ts").alias("ingest_ts"))


def _billing_handler(spark: SparkSession, data_dir: str, store: BillingStore, rollups=(),
                     by_client: bool = False, **kw) -> BillingBatch:
    centers = read_table(spark, data_dir, "centers")
    tariffs = client_prices(read_table(spark, data_dir, "price_list")) if by_client else read_table(spark, data_dir, "tariffs")
    profile = reference_profile(centers, tariffs)
    require_unique_reference(centers, tariffs, profile)
    return BillingBatch(store, centers, tariffs, rollups=rollups, profile=profile, **kw)


# ---------------------------------------------------------------- archive streams

def feed_bulk_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the archive, each distinct non-empty text once."""
    ws = new_workspace(spark, "feed_bulk_archive")
    store = BillingStore(f"{ws}/store")
    run_until_done(_feed_stream(spark, data_dir), ArchiveBatch(store, skip_empty=True), f"{ws}/checkpoint")
    return store.archive(spark)


def feed_message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the archive, empty texts kept."""
    ws = new_workspace(spark, "feed_message_archive")
    store = BillingStore(f"{ws}/store")
    run_until_done(_feed_stream(spark, data_dir), ArchiveBatch(store, skip_empty=False), f"{ws}/checkpoint")
    return store.archive(spark)


def record_stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream binary records, archive each distinct decoded text once."""
    ws = new_workspace(spark, "record_stream_archive")
    store = BillingStore(f"{ws}/store")
    recs = payload_text(stream_input_table(spark, data_dir, "payloads")).select("seq", "text", "arrival_ts")
    run_until_done(recs, ArchiveBatch(store, False, "text", "arrival_ts"), f"{ws}/checkpoint")
    return store.archive(spark, "text", "arrival_ts")


# ---------------------------------------------------------------- billing streams

def feed_call_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed: archive, rate, drop known calls, store calls and
    errors. Returns (seq, call_key, reason) per delivery."""
    ws = new_workspace(spark, "feed_call_billing")
    store = BillingStore(f"{ws}/store")
    run_until_done(_feed_stream(spark, data_dir), _billing_handler(spark, data_dir, store), f"{ws}/checkpoint",
                   processing_time=BILLING_INTERVAL)
    return store.outcomes(spark, details=())


def record_stream_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream binary records as messages and bill them like the feed."""
    ws = new_workspace(spark, "record_stream_billing")
    store = BillingStore(f"{ws}/store")
    run_until_done(_records_stream(spark, data_dir), _billing_handler(spark, data_dir, store), f"{ws}/checkpoint",
                   processing_time=RECORD_INTERVAL)
    return store.outcomes(spark, details=())


def stream_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily totals of the billed stream, all five rollups kept;
    returns the service-plan totals."""
    ws = new_workspace(spark, "stream_rollups")
    store = BillingStore(f"{ws}/store")
    handler = _billing_handler(spark, data_dir, store, rollups=R.ROLLUPS)
    run_until_done(_feed_stream(spark, data_dir), handler, f"{ws}/checkpoint")
    return store.rollup(spark, R.SERVICE_PLAN)


class _FailOnce:
    """Fails the first time a chosen table has been written, in a chosen batch if one is given."""

    def __init__(self, table: str, batch_id: int | None = None):
        self.table, self.batch_id, self.fired = table, batch_id, False

    def __call__(self, table: str, batch_id: int) -> None:
        if table == self.table and self.batch_id in (None, batch_id) and not self.fired:
            self.fired = True
            raise RuntimeError(f"recovery drill: stopping after writing {table} in batch {batch_id}")


def billing_replay_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery drill: the billing stream stops after writing calls and
    before writing totals; restarted from its checkpoint it replays the
    batch and ends with the tables of a clean run. Returns the service-plan
    totals."""
    ws = new_workspace(spark, "billing_replay_recovery")
    store = BillingStore(f"{ws}/store")
    handler = _billing_handler(spark, data_dir, store, rollups=R.ROLLUPS, after_write=_FailOnce("calls"))
    try:
        run_until_done(_feed_stream(spark, data_dir), handler, f"{ws}/checkpoint")
    except Exception as exc:
        log.info("billing stream stopped: %s; restarting from checkpoint", str(exc)[:200])
    run_until_done(_feed_stream(spark, data_dir), handler, f"{ws}/checkpoint")
    return store.rollup(spark, R.SERVICE_PLAN)


def feed_in_batches(spark: SparkSession, data_dir: str, folder: str, batches: int) -> DataFrame:
    """The message table as a stream of several micro-batches, by time of arrival."""
    feed = read_table(spark, data_dir, "messages").repartitionByRange(batches, "ingest_ts")
    feed.write.mode("overwrite").option("compression", "zstd").parquet(folder)
    return stream_table(spark, folder, MESSAGES_SCHEMA, max_files_per_trigger=1)


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The billing stream stops in the middle of its second micro-batch, when
    part of the tables is written. Started again from saved progress it
    replays that batch and goes on; nothing is read twice or skipped."""
    ws = new_workspace(spark, "stream_resume")
    store = VersionedStore(f"{ws}/store", rollups=())
    feed = feed_in_batches(spark, data_dir, f"{ws}/feed", 3)
    handler = _billing_handler(spark, data_dir, store, after_write=_FailOnce("calls", batch_id=1))
    try:
        run_until_done(feed, handler, f"{ws}/checkpoint")
    except StreamingQueryException as stop:
        log.info("billing stream stopped: %s; restarting from checkpoint", str(stop)[:200])
    run_until_done(feed, handler, f"{ws}/checkpoint")
    return store.outcomes(spark, details=())


def live_store_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill the feed as a stream, then carry out the operators' range requests
    in the tables that it filled; returns all totals."""
    ws = new_workspace(spark, "live_store_corrections")
    store = VersionedStore(f"{ws}/store")
    run_until_done(_feed_stream(spark, data_dir), _billing_handler(spark, data_dir, store, R.ROLLUPS, by_client=True), f"{ws}/checkpoint")
    prices = client_prices(read_table(spark, data_dir, "price_list"), revised=True)
    correct_ranges(spark, store, read_table(spark, data_dir, "range_requests"), read_table(spark, data_dir, "centers"), prices)
    return store.totals(spark)


def stream_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill the feed in many micro-batches and fold the loads they leave, between
    batches and at the end; returns rows and cost of each table by day."""
    ws = new_workspace(spark, "stream_store_compaction")
    store = VersionedStore(f"{ws}/store")
    bill = _billing_handler(spark, data_dir, store, R.ROLLUPS, by_client=True)
    folded: list[str] = []

    def bill_and_fold(batch: DataFrame, batch_id: int) -> None:
        bill(batch, batch_id)
        store.remove(batch.sparkSession, folded)  # of the fold before, which no reader uses by now
        folded[:] = store.fold(batch.sparkSession, fewest=2)

    run_until_done(feed_in_batches(spark, data_dir, f"{ws}/feed", 4), bill_and_fold, f"{ws}/checkpoint")
    store.remove(spark, [*folded, *store.fold(spark, whole=True)])
    return store.daily_contents(spark)


def retention_expiry(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Bill the feed in several micro-batches, after each of which call details,
    messages and errors expire that are more than ``days`` older than the latest
    arrival. Totals stay whole; returns them by client and day, with the number
    of calls whose details are left."""
    ws = new_workspace(spark, "retention_expiry")
    store = RetainingStore(f"{ws}/store")
    handler = RetentionBatch(store, _billing_handler(spark, data_dir, store, R.ROLLUPS, by_client=True), days)
    run_until_done(feed_in_batches(spark, data_dir, f"{ws}/feed", 4), handler, f"{ws}/checkpoint")
    handler.clear(spark)
    return store.daily_retained(spark)


def bill_feeds_together(spark: SparkSession, data_dir: str, feeds: Sequence[DataFrame]) -> DataFrame:
    """Bill several streams of messages into one store, a call that more than
    one delivers once. Returns the daily service-plan totals and how many of
    their calls every feed delivered.

    Each feed has progress of its own. A ``seq`` found in two feeds is two
    deliveries; the order in which feeds and batches arrive does not matter.
    """
    ws = new_workspace(spark, "bill_feeds_together")
    store = BillingStore(f"{ws}/store")
    bill = _billing_handler(spark, data_dir, store, by_client=True)
    for number, feed in enumerate(feeds):
        run_until_done(feed.withColumn("seq", delivery_id(F.col("seq"), number, len(feeds))), bill, f"{ws}/checkpoint-{number}")
    calls = store.calls(spark, ("call_key", "status_id", *R.DAY, "service_plan_id", "duration", "cost"))
    return shared_plan_totals(calls, store.read(spark, "ledger"), len(feeds))


def stream_cache_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the cache table current from cache documents on the feed."""
    ws = new_workspace(spark, "stream_cache_sync")
    store = BillingStore(f"{ws}/store")
    run_until_done(_feed_stream(spark, data_dir), CacheBatch(store), f"{ws}/checkpoint")
    return store.cache(spark)


# ---------------------------------------------------------------- inbox and echo streams

def spool_account_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest dropped account lines as a stream and upsert the accounts
    table (created when missing); a file read twice changes nothing."""
    ws = new_workspace(spark, "spool_account_ingest")
    table = accounts_table(f"{ws}/accounts")
    table.create_if_missing(spark)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch.sparkSession, account_writes(batch))

    run_until_done(stream_input_table(spark, data_dir, "drop_lines"), upsert, f"{ws}/checkpoint")
    return table.read(spark).select("key", "bank", "account_name")


def spool_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every dropped line as a message (key NULL, value the line)
    to a compressed topic; files already read are never republished."""
    ws = new_workspace(spark, "spool_to_topic")
    lines = stream_input_table(spark, data_dir, "drop_lines")
    msgs = lines.select("file_name", "line_no", F.lit(None).cast("string").alias("key"),
                        F.col("line").alias("value"))
    q = publish_to_topic(msgs, f"{ws}/topic", f"{ws}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{ws}/topic").select("file_name", "line_no", "value")


def print_lines(rows: Iterable[Row]) -> None:
    for row in rows:
        print(row.value)


def socket_echo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print every line of each micro-batch of a text stream (every 10 seconds
    when run continuously) where it is read, to the executors' standard
    output, and keep the lines. A replayed batch replaces what it kept."""
    ws = new_workspace(spark, "socket_echo")
    out = f"{ws}/lines"
    lines = _feed_stream(spark, data_dir).where(F.col("value").isNotNull()).select("value")

    def echo(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
        batch.foreachPartition(print_lines)

    run_until_done(lines, echo, f"{ws}/checkpoint", processing_time=ECHO_INTERVAL)
    return spark.read.schema("value string, batch_id long").parquet(out).select("value")


