"""Exact per-client daily rollups of billable calls.

Each rollup is a spec: its dimensions, the columns a call must have to be
counted, and its measures. Every rollup groups by client and call day plus
its dimensions and sums exactly (cost as DECIMAL(28,6)); costs are rounded
only when rendered. A call lacking a required column is diverted to the
errors table for that rollup only. New rollups are new specs; no UDAF is
involved, so aggregation stays partial-then-final inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tolltally.functions.dates import yyyymmdd
from tolltally.functions.keys import joined_key
from tolltally.functions.money import ceil_cost
from tolltally.operators.calls import caller_identity
from tolltally.schemas import COST_TYPE, GROUPING_ERROR_PREFIX

DAY = ("client_id", "call_date")
ALL_MEASURES = ("duration", "cost", "quantity")


@dataclass(frozen=True)
class RollupSpec:
    """A daily rollup.

    name        rollup name, used in error reasons and table names
    dimensions  grouping columns after client and day
    required    columns a call needs to be counted
    measures    subset of duration, cost, quantity
    json_fields (json name, output column or Column expr) in render order
    """
    name: str
    dimensions: tuple[str, ...]
    required: tuple[str, ...]
    measures: tuple[str, ...] = ALL_MEASURES
    json_fields: tuple = field(default=())


def _ref_date():
    return yyyymmdd(F.col("call_date"))


SERVICE_PLAN = RollupSpec(
    "service_plan", ("service_plan_id",), ("service_plan_id", "cost"),
    json_fields=(("clientId", "client_id"), ("duration", "duration"), ("cost", "cost"),
                 ("quantity", "quantity"), ("servicePlan", "service_plan_id"),
                 ("referenceDate", "call_date")))
SUPPLIER = RollupSpec(
    "supplier", ("supplier_id",), ("supplier_id", "service_plan_id", "cost"), ("cost",),
    json_fields=(("clientId", "client_id"), ("cost", "cost"), ("supplier", "supplier_id"),
                 ("referenceDate", "call_date")))
CENTER = RollupSpec(
    "center", ("center_id",), ("center_id", "cost"),
    json_fields=(("clientId", "client_id"), ("duration", "duration"), ("cost", "cost"),
                 ("quantity", "quantity"), ("center", "center_id"), ("referenceDate", "call_date")))
COBILLING = RollupSpec(
    "cobilling", ("cobilling", "default_contract"), ("cobilling", "default_contract", "cost"),
    json_fields=(("clientId", "client_id"), ("duration", "duration"), ("cost", "cost"),
                 ("quantity", "quantity"), ("cobilling", "cobilling"),
                 ("defaultContract", "default_contract"), ("referenceDate", "call_date")))
IDENTIFIER = RollupSpec(
    "identifier", ("origin_center_id", "identifier_type", "identifier", "service_plan_id"),
    ("origin_center_id", "service_plan_id", "cost"),
    json_fields=(("clientId", "client_id"), ("duration", "duration"), ("cost", "cost"),
                 ("quantity", "quantity"), ("date", "call_date"), ("idCentral", "origin_center_id"),
                 ("valType", "identifier_type"), ("identifier", "identifier"),
                 ("servicePlan", "service_plan_id")))

ROLLUPS: tuple[RollupSpec, ...] = (SERVICE_PLAN, SUPPLIER, CENTER, COBILLING, IDENTIFIER)
ROLLUPS_BY_NAME = {s.name: s for s in ROLLUPS}


def custom_rollup_spec(name: str, dimensions: Sequence[str],
                       required: Sequence[str] = ("cost",),
                       measures: Sequence[str] = ALL_MEASURES) -> RollupSpec:
    """Declare another additive daily rollup by any call columns."""
    return RollupSpec(name, tuple(dimensions), tuple(required), tuple(measures))


def _prepared(calls: DataFrame, spec: RollupSpec) -> DataFrame:
    if "identifier" in spec.dimensions and "identifier" not in calls.columns:
        return caller_identity(calls)
    return calls


def _has_required(spec: RollupSpec) -> Column:
    cond = F.lit(True)
    for c in spec.required:
        cond = cond & F.col(c).isNotNull()
    return cond


def rollup_input(billable: DataFrame, spec: RollupSpec) -> DataFrame:
    """Billable calls that have every column the rollup needs."""
    return _prepared(billable, spec).where(_has_required(spec))


def rollup_rejects(billable: DataFrame, specs: Sequence[RollupSpec] = ROLLUPS) -> DataFrame:
    """One row per (call, rollup) where the call lacks a required value.

    Columns: call_key, rollup, reason, message, seq, error_ts.
    """
    parts = []
    for spec in specs:
        p = (_prepared(billable, spec).where(~_has_required(spec))
             .select("call_key", F.lit(spec.name).alias("rollup"),
                     F.lit(GROUPING_ERROR_PREFIX + spec.name).alias("reason"), "message", "seq",
                     (F.col("ingest_ts") if "ingest_ts" in billable.columns
                      else F.lit(None).cast("timestamp")).alias("error_ts")))
        parts.append(p)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def measure_sums(spec: RollupSpec) -> list[Column]:
    aggs = []
    if "duration" in spec.measures:
        aggs.append(F.sum(F.col("duration").cast("long")).cast("long").alias("duration"))
    if "cost" in spec.measures:
        aggs.append(F.sum("cost").cast(COST_TYPE).alias("cost"))
    if "quantity" in spec.measures:
        aggs.append(F.count(F.lit(1)).cast("long").alias("quantity"))
    return aggs


def compute_rollup(billable: DataFrame, spec: RollupSpec) -> DataFrame:
    """The rollup's rows over billable calls: day, dimensions, measures."""
    return (rollup_input(billable, spec)
            .groupBy(*DAY, *spec.dimensions).agg(*measure_sums(spec)))


def sum_rollup(rows: DataFrame, spec: RollupSpec) -> DataFrame:
    """One row per rollup key from any number of partial totals."""
    sums = [F.sum(m).cast(COST_TYPE if m == "cost" else T.LongType()).alias(m) for m in spec.measures]
    return rows.groupBy(*DAY, *spec.dimensions).agg(*sums)


def merge_rollup(stored: DataFrame, delta: DataFrame, spec: RollupSpec) -> DataFrame:
    """Add a delta to stored totals; new keys are inserted.

    Both inputs hold exact measures, so merging in any batches, or any order,
    gives the same totals. Quantities add up.
    """
    cols = [*DAY, *spec.dimensions, *spec.measures]
    return sum_rollup(stored.select(*cols).unionByName(delta.select(*cols)), spec)


def rollup_key(spec: RollupSpec) -> Column:
    """client|yyyyMMdd|dimensions..., NULL parts as 'null'."""
    return joined_key(F.col("client_id"), yyyymmdd(F.col("call_date")),
                      *[F.col(d) for d in spec.dimensions])


def rollup_json(spec: RollupSpec) -> Column:
    """Compact JSON of a rollup row, cost rounded up to 4 decimals."""
    parts = []
    for name, col in spec.json_fields:
        if col == "cost":
            e = ceil_cost(F.col("cost"))
        elif col == "call_date":
            e = _ref_date()
        else:
            e = F.col(col)
        parts.append(e.alias(name))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


def standard_form(rollup: DataFrame, spec: RollupSpec) -> DataFrame:
    """A rollup as (rollup, rollup_key, duration, cost, quantity, client_id,
    call_date), the shape shared by all rollups."""
    def m(name: str, t) -> Column:
        return F.col(name) if name in spec.measures else F.lit(None).cast(t)
    return rollup.select(F.lit(spec.name).alias("rollup"), rollup_key(spec).alias("rollup_key"),
                         m("duration", "long").alias("duration"), m("cost", COST_TYPE).alias("cost"),
                         m("quantity", "long").alias("quantity"), "client_id", "call_date")


def all_rollups(billable: DataFrame, specs: Sequence[RollupSpec] = ROLLUPS) -> DataFrame:
    """Every rollup over one input, in the shared shape."""
    out = None
    for spec in specs:
        s = standard_form(compute_rollup(billable, spec), spec)
        out = s if out is None else out.unionByName(s)
    return out


def all_rollups_json(billable: DataFrame, specs: Sequence[RollupSpec] = ROLLUPS) -> DataFrame:
    """Every rollup row rendered as JSON: rollup, rollup_key, json."""
    out = None
    for spec in specs:
        r = compute_rollup(billable, spec)
        s = r.select(F.lit(spec.name).alias("rollup"), rollup_key(spec).alias("rollup_key"),
                     rollup_json(spec).alias("json"))
        out = s if out is None else out.unionByName(s)
    return out
