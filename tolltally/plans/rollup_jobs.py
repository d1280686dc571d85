"""Daily rollup jobs: compute, store, merge, render and remove totals.

Rollups are computed from the billable stored calls. Stored rollup tables
are Parquet folders partitioned by call day, so range removal rewrites only
the days it touches.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolltally.functions.money import ceil_cost
from tolltally.operators import calls as C
from tolltally.operators import ranges, reports
from tolltally.operators import rollups as R
from tolltally.operators.tables import delete_ranges
from tolltally.plans.billing import rated_feed, stored_calls, write_errors
from tolltally.plans.concurrent import run_all
from tolltally.schemas import CALL_COLUMNS
from tolltally.session import new_workspace, note_made, staged
from tolltally.sources.sinks import write_by_day
from tolltally.sources.tables import read_table

log = logging.getLogger(__name__)

ROLLUP_ALL_COLUMNS = ["rollup", "rollup_key", "duration", "cost", "quantity"]


# Call columns the rollups read.
ROLLUP_INPUT_COLUMNS = [
    "call_key", "client_id", "call_date", "status_id", "origin_center_id", "center_id",
    "supplier_id", "service_plan_id", "cobilling", "default_contract", "duration", "cost",
    "extension", "password", "route_out", "trunk_out",
]


def rated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries rated as calls of any status, redelivered rows included."""
    r = rated_feed(spark, data_dir, copies=True).where(F.col("call_key").isNotNull())
    return r.select("call_key", "seq", "message", "ingest_ts", *CALL_COLUMNS)


def unique_billable(deliveries: DataFrame) -> DataFrame:
    """The billable ones among the calls, each as its lowest seq has it."""
    return C.billable_filter(C.first_calls(deliveries, [c for c in ROLLUP_INPUT_COLUMNS if c != "call_key"]))


def billable_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable stored calls with the columns rollups read."""
    return unique_billable(rated_deliveries(spark, data_dir))


def rejects_of(deliveries: DataFrame, specs=R.ROLLUPS) -> DataFrame:
    """Error rows for billable calls lacking a rollup's required value.

    A row carries its raw ticket into the shuffle only where it lacks such a
    value, so the aggregate stays narrow.
    """
    lacking = F.lit(False)
    for spec in specs:
        for c in spec.required:
            lacking = lacking | F.col(c).isNull()
    reject = F.when((F.col("status_id") == 1) & lacking, F.struct("seq", "message", "ingest_ts", *CALL_COLUMNS))
    first = deliveries.groupBy("call_key").agg(F.min_by(reject, F.col("seq")).alias("first"))
    return R.rollup_rejects(first.where(F.col("first").isNotNull()).select("call_key", "first.*"), specs)


def rejected_calls(spark: SparkSession, data_dir: str, specs=R.ROLLUPS) -> DataFrame:
    """Rollup error rows over the feed's billable calls."""
    return rejects_of(rated_deliveries(spark, data_dir), specs)


def _columns(spec: R.RollupSpec) -> list[str]:
    return [*R.DAY, *spec.dimensions, *spec.measures]


def write_rollup(rollup: DataFrame, spec: R.RollupSpec, path: str) -> None:
    """Store a rollup partitioned by call day (replacing the days present)."""
    write_by_day(rollup.select(*_columns(spec)), path)


def read_rollup(spark: SparkSession, spec: R.RollupSpec, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*_columns(spec))


def _stored_rollup(spark: SparkSession, data_dir: str, spec: R.RollupSpec, job: str) -> DataFrame:
    ws = new_workspace(spark, job)
    deliveries = rated_deliveries(spark, data_dir).transform(staged)
    run_all([lambda: write_errors(rejects_of(deliveries, [spec]), f"{ws}/errors"),
             lambda: write_rollup(R.compute_rollup(unique_billable(deliveries), spec), spec,
                                  f"{ws}/rollup_{spec.name}")])
    return read_rollup(spark, spec, f"{ws}/rollup_{spec.name}")


def rollup_service_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily duration, exact cost and calls per client and service plan."""
    return _stored_rollup(spark, data_dir, R.SERVICE_PLAN, "rollup_service_plan")


def rollup_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily exact cost per client and supplier."""
    return _stored_rollup(spark, data_dir, R.SUPPLIER, "rollup_supplier")


def rollup_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily duration, exact cost and calls per client and center."""
    return _stored_rollup(spark, data_dir, R.CENTER, "rollup_center")


def rollup_cobilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per client and pair of co-billing/default-contract flags."""
    return _stored_rollup(spark, data_dir, R.COBILLING, "rollup_cobilling")


def rollup_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per client, origin center, caller and service plan."""
    return _stored_rollup(spark, data_dir, R.IDENTIFIER, "rollup_identifier")


def daily_client_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each client spent per day on each service plan, with the exact
    cost and a display cost rounded up to four decimals."""
    r = R.compute_rollup(billable_calls(spark, data_dir), R.SERVICE_PLAN)
    return r.select("client_id", "call_date", "service_plan_id", "duration", "cost",
                    ceil_cost(F.col("cost")).alias("cost_display"), "quantity")


def client_month_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and calendar month: billed calls, duration and exact cost,
    with the display cost rounded up once from the exact monthly sum.

    Built from the daily service-plan rollup (already one row per client,
    day and plan), so the month totals add exact daily sums.
    """
    daily = R.compute_rollup(billable_calls(spark, data_dir), R.SERVICE_PLAN)
    month = F.trunc(F.col("call_date"), "month").alias("month")
    return (daily.groupBy("client_id", month)
            .agg(F.sum("quantity").cast("long").alias("calls"),
                 F.sum("duration").cast("long").alias("duration"),
                 F.sum("cost").cast("decimal(28,6)").alias("cost"))
            .withColumn("cost_display", ceil_cost(F.col("cost"))))


def rollup_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five rollups over one input of billable calls, each stored in its
    own table, rejected calls sent to errors; returned in the shared shape.

    The deliveries are rated once and staged, and so are the calls they make;
    the six table writes then run as concurrent jobs over these.
    """
    ws = new_workspace(spark, "rollup_all")
    deliveries = rated_deliveries(spark, data_dir).transform(staged)
    billable = unique_billable(deliveries).transform(staged)
    paths = {spec.name: f"{ws}/rollup_{spec.name}" for spec in R.ROLLUPS}
    actions = [lambda: write_errors(rejects_of(deliveries), f"{ws}/errors")]
    for spec in R.ROLLUPS:
        actions.append(lambda spec=spec: write_rollup(R.compute_rollup(billable, spec), spec, paths[spec.name]))
    run_all(actions)
    out = None
    for spec in R.ROLLUPS:
        s = R.standard_form(read_rollup(spark, spec, paths[spec.name]), spec).select(*ROLLUP_ALL_COLUMNS)
        out = s if out is None else out.unionByName(s)
    return out


def rollup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text key of every rollup row."""
    billable = billable_calls(spark, data_dir).transform(staged)
    return R.all_rollups(billable).select("rollup", "rollup_key")


def rollup_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service-plan rollup row as compact JSON, cost rounded up."""
    r = R.compute_rollup(billable_calls(spark, data_dir), R.SERVICE_PLAN)
    return r.select("client_id", "call_date", "service_plan_id", R.rollup_json(R.SERVICE_PLAN).alias("json"))


def rollup_json_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the five rollups as compact JSON."""
    return R.all_rollups_json(billable_calls(spark, data_dir).transform(staged))


ROUTE_TRUNK_OUT = R.custom_rollup_spec("route_trunk_out", ("route_out", "trunk_out"))


def custom_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user-declared rollup: daily totals per outgoing route and trunk."""
    return R.compute_rollup(billable_calls(spark, data_dir), ROUTE_TRUNK_OUT)


def rollup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the feed's service-plan totals to the stored totals.

    The feed's totals are stored as one more load, written to its own
    folder with overwrite, so a replay rewrites the same delta. The merged
    totals sum every load.
    """
    ws = new_workspace(spark, "rollup_merge")
    delta = R.compute_rollup(billable_calls(spark, data_dir), R.SERVICE_PLAN)
    delta_path = f"{ws}/plan_totals_delta/load_id=feed"
    delta.write.mode("overwrite").parquet(delta_path)
    stored = read_table(spark, data_dir, "plan_totals")
    return R.merge_rollup(stored, spark.read.parquet(delta_path), R.SERVICE_PLAN)


def _delete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranges.requests_for(read_table(spark, data_dir, "range_requests"), ranges.DELETE)


def rollup_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested clients' day ranges from the stored
    service-plan rollup; emptied days are dropped. Returns what remains."""
    ws = new_workspace(spark, "rollup_remove")
    path = note_made(f"{ws}/rollup_service_plan")
    write_rollup(R.compute_rollup(billable_calls(spark, data_dir), R.SERVICE_PLAN), R.SERVICE_PLAN, path)
    schema = spark.read.parquet(path).select(*_columns(R.SERVICE_PLAN)).schema
    delete_ranges(spark, path, schema, _delete_requests(spark, data_dir))
    return read_rollup(spark, R.SERVICE_PLAN, path)


def _purge(spark: SparkSession, data_dir: str, ws: str, with_calls: bool) -> dict[str, str]:
    """Store calls and rollups, then delete every requested range from each.

    Stored calls are computed once: the rollups read them from their table, or
    from a staged one. The rollup writes, and then the deletes, run as
    concurrent jobs (each table is separate).
    """
    from tolltally.plans.billing import write_calls
    requests = _delete_requests(spark, data_dir)
    calls = stored_calls(spark, data_dir)
    paths = {spec.name: note_made(f"{ws}/rollup_{spec.name}") for spec in R.ROLLUPS}
    if with_calls:
        paths["calls"] = note_made(f"{ws}/calls")
        write_calls(calls, paths["calls"])
    billable = C.billable_filter(spark.read.parquet(paths["calls"]) if with_calls else calls.transform(staged))
    actions = [lambda spec=spec: write_rollup(R.compute_rollup(billable, spec), spec, paths[spec.name])
               for spec in R.ROLLUPS]
    run_all(actions)

    def purge(name: str, path: str) -> None:
        n = delete_ranges(spark, path, spark.read.parquet(path).schema, requests)
        log.info("purged %d rows from %s", n, name)

    run_all([lambda name=name, path=path: purge(name, path) for name, path in paths.items()])
    return paths


def rollup_remove_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested day ranges from all five rollups; returns the
    surviving rows in the shared shape."""
    ws = new_workspace(spark, "rollup_remove_all")
    paths = _purge(spark, data_dir, ws, with_calls=False)
    out = None
    for spec in R.ROLLUPS:
        s = R.standard_form(read_rollup(spark, spec, paths[spec.name]), spec).select(*ROLLUP_ALL_COLUMNS)
        out = s if out is None else out.unionByName(s)
    return out


def range_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove requested day ranges from stored calls and every rollup in one
    operation; returns remaining rows per table and call day."""
    ws = new_workspace(spark, "range_purge")
    paths = _purge(spark, data_dir, ws, with_calls=True)
    out = None
    for name, path in paths.items():
        s = (spark.read.parquet(path).groupBy("call_date").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "call_date", "row_count"))
        out = s if out is None else out.unionByName(s)
    return out


def client_range_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scan request: the client's billed duration, exact cost and calls
    over [begin, end); zeros when nothing is selected."""
    r = R.compute_rollup(billable_calls(spark, data_dir), R.SERVICE_PLAN)
    req = ranges.requests_for(read_table(spark, data_dir, "range_requests"), ranges.SCAN)
    return ranges.client_range_totals(r, req)


def totals_compaction(spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2026, 3, 1)) -> DataFrame:
    """Stored daily totals before ``cutoff`` folded into one load."""
    return reports.totals_compaction(read_table(spark, data_dir, "plan_totals"), cutoff)


SPEND_CSV_SCHEMA = ("client_id INT, call_date DATE, service_plan_id INT, duration BIGINT, "
                    "cost DECIMAL(28,6), cost_display DECIMAL(28,4), quantity BIGINT")


def spend_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily client spend as ';'-separated CSV without a header,
    dates as yyyy-MM-dd; a second export replaces the first. Returns the
    export read back."""
    from tolltally.sources.sinks import csv_sink
    ws = new_workspace(spark, "spend_csv_export")
    path = f"{ws}/daily_client_spend_csv"
    spend = daily_client_spend(spark, data_dir)
    csv_sink(spend, path)
    return spark.read.schema(SPEND_CSV_SCHEMA).option("sep", ";").option("dateFormat", "yyyy-MM-dd").csv(path)
