"""Micro-batch billing: archive, rate, deduplicate against all history,
store calls, errors and rollup deltas.

:class:`BillingBatch` is a ``foreachBatch`` handler. For a batch with load id
``L`` it writes, in order, the archive delta, the ledger, the calls, the
errors and the rollup deltas, each into its own ``load_id=L`` folder with
overwrite. A batch that fails after any subset of writes is replayed by the
stream with the same batch id, and rewrites the same folders; history reads
leave load ``L`` out, so the replay classifies exactly as the first attempt.

Lateness is unlimited: a call's day is part of its key and of every rollup
key, so a call arriving weeks late adds to its own day. History is read only
for the days present in the batch, which partition pruning turns into a scan
of those day folders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tolltally.operators import dedup
from tolltally.operators import rollups as R
from tolltally.operators.archive import archive_delta, archive_rows
from tolltally.operators.calls import billable_filter
from tolltally.operators.rating import call_key, rate_messages, reference_profile, require_unique_reference
from tolltally.plans.concurrent import run_all
from tolltally.schemas import CALL_ALREADY_EXISTS, CALL_COLUMNS, ERRORS_SCHEMA, STATUS_UNREADABLE
from tolltally.sources.sinks import write_by_day, write_partitioned
from tolltally.sources.tables import balanced
from tolltally.streaming.store import BillingStore

Hook = Callable[[str, int], None]
#: The calls of a batch of up to so many deliveries are gathered by day when written, so that days have few files.
MOVED_ROWS = 1_000_000


def load_id_for(batch: DataFrame, batch_id: int) -> str:
    """``<query id>-<batch id>``; the query id survives restarts from the
    same checkpoint, so a replayed batch gets the same load id."""
    qid = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
    return f"{qid}-{batch_id}"


def write_archive_delta(store: BillingStore, batch: DataFrame, load: str, skip_empty: bool,
                        value_col: str = "value", ts_col: str = "ingest_ts") -> None:
    """Append the batch's archive rows that are new (or carry a lower seq)."""
    spark = batch.sparkSession
    rows = archive_rows(batch, skip_empty=skip_empty, value_col=value_col, ts_col=ts_col)
    prior = store.read(spark, "raw_messages", exclude_load=load)
    delta = archive_delta(rows, prior.drop("load_id") if prior is not None else None, value_col)
    delta.write.mode("overwrite").option("compression", "zstd").parquet(store.load_path("raw_messages", load))


class BillingBatch:
    """``foreachBatch`` handler billing one micro-batch of messages.

    The batch needs ``seq``, ``value`` and ``ingest_ts`` columns. ``rollups``
    names the rollup specs to keep; ``archive`` turns the raw archive on;
    ``after_write`` is called with (table, batch_id) after each write,
    which lets an operator drill recovery by failing at a chosen point.
    """

    def __init__(self, store: BillingStore, centers: DataFrame, tariffs: DataFrame,
                 rollups: Sequence[R.RollupSpec] = (), archive: bool = True,
                 skip_empty_archive: bool = False, after_write: Hook | None = None,
                 profile: dict | None = None):
        self.store = store
        self.centers = centers
        self.tariffs = tariffs
        self.rollups = tuple(rollups)
        self.archive = archive
        self.skip_empty_archive = skip_empty_archive
        self.after_write = after_write
        self.profile = profile

    def _wrote(self, table: str, batch_id: int) -> None:
        if self.after_write is not None:
            self.after_write(table, batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        store = self.store
        load = store.begin_load(spark, load_id_for(batch, batch_id))
        if load is None:
            return
        deliveries = balanced(batch.where(F.col("value").isNotNull()).select("seq", "value", "ingest_ts"))

        if self.profile is None:
            self.profile = reference_profile(self.centers, self.tariffs)
        require_unique_reference(self.centers, self.tariffs, self.profile)
        rated = rate_messages(deliveries, self.centers, self.tariffs, check_reference=False, profile=self.profile)
        rated = rated.withColumnRenamed("reason", "rate_reason").drop("value")

        hist = store.read(spark, store.history_table, exclude_load=load)
        if hist is not None:
            # The batch's call days: at most one per calendar day, so a short
            # list; as literals they prune history to those day folders.
            days = [r[0] for r in rated.where(F.col("call_date").isNotNull())
                    .select("call_date").distinct().collect()]
            hist = hist.where(F.col("call_date").isin(days))

        def write_archive() -> None:
            write_archive_delta(store, deliveries, load, self.skip_empty_archive)
            self._wrote("raw_messages", batch_id)

        def write_ledger() -> None:
            labelled = dedup.label_deliveries(rated, hist)
            labelled.write.mode("overwrite").option("compression", "zstd").parquet(store.load_path("ledger", load))
            self._wrote("ledger", batch_id)

        run_all([write_archive, write_ledger] if self.archive else [write_ledger])
        led = spark.read.parquet(store.load_path("ledger", load))

        new_calls = led.where(F.col("call_key").isNotNull() & ~F.col("is_repeat"))
        stored = new_calls.select("call_key", "seq", "message", *CALL_COLUMNS, "ingest_ts")
        if led.count() > MOVED_ROWS:  # read by day, so still in few files a day
            write_partitioned(stored, store.load_path("calls", load), ["call_date"], "overwrite")
        else:
            write_by_day(stored.drop("call_key"), store.load_path("calls", load),  # whose parts are columns too
                         finish=lambda rows: rows.withColumn("call_key", call_key(rows)).select(stored.columns))
        self._wrote("calls", batch_id)
        if store.history_table != "calls":
            write_by_day(new_calls.select("call_key", "seq", "call_date"), store.load_path(store.history_table, load))
            self._wrote(store.history_table, batch_id)

        reason = (F.when(F.col("rate_reason").isNotNull(), F.col("rate_reason"))
                  .when(F.col("is_repeat"), F.lit(CALL_ALREADY_EXISTS))
                  .when(F.col("status_id").isNull(), F.lit(STATUS_UNREADABLE)))
        errors = led.select("seq", F.col("ingest_ts").alias("error_ts"), reason.alias("reason"), "message").where("reason is not null")
        billable = billable_filter(new_calls.where(~F.col("is_stored")))
        if self.rollups:
            rejects = R.rollup_rejects(billable, self.rollups).select(*ERRORS_SCHEMA.fieldNames())
            errors = errors.unionByName(rejects)
        def write_errors() -> None:
            errors.write.mode("overwrite").option("compression", "zstd").parquet(store.load_path("errors", load))
            self._wrote("errors", batch_id)

        def write_rollup(spec: R.RollupSpec) -> None:
            (R.compute_rollup(billable, spec).write.mode("overwrite").option("compression", "zstd")
                .parquet(store.load_path(f"rollup_{spec.name}", load)))
            self._wrote(f"rollup_{spec.name}", batch_id)

        run_all([write_errors, *[lambda spec=spec: write_rollup(spec) for spec in self.rollups]])
        store.end_load(spark, load)


class ArchiveBatch:
    """``foreachBatch`` handler appending a batch's new texts to the archive.

    Empty batches write nothing, so they leave no folder behind.
    """

    def __init__(self, store: BillingStore, skip_empty: bool, value_col: str = "value",
                 ts_col: str = "ingest_ts"):
        self.store, self.skip_empty = store, skip_empty
        self.value_col, self.ts_col = value_col, ts_col

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        write_archive_delta(self.store, balanced(batch), load_id_for(batch, batch_id), self.skip_empty,
                            self.value_col, self.ts_col)


class CacheBatch:
    """``foreachBatch`` handler upserting a batch's cache documents into the
    cache table (later seq wins per key, so a replay changes nothing)."""

    def __init__(self, store: BillingStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from tolltally.operators.cache import cache_entries, cache_table, cache_upsert
        entries = cache_upsert(cache_entries(balanced(batch)))
        cache_table(self.store.path("cache")).upsert(batch.sparkSession, entries)
