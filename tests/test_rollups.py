"""Rollups, merges and their JSON on hand-built calls."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from tolltally.operators import rollups as R
from tolltally.schemas import COST_TYPE

D1 = dt.date(2024, 1, 1)


def calls(spark, rows):
    """rows: (call_key, client, day, plan, supplier, center, duration, cost)."""
    schema = ("call_key string, client_id int, call_date date, service_plan_id int, supplier_id int, "
              "center_id int, duration int, cost decimal(28,6)")
    df = spark.createDataFrame(rows, schema)
    return (df.withColumn("status_id", F.lit(1)).withColumn("origin_center_id", F.lit(100))
              .withColumn("cobilling", F.lit(True)).withColumn("default_contract", F.lit(False))
              .withColumn("password", F.lit("")).withColumn("extension", F.lit("1000"))
              .withColumn("message", F.col("call_key")).withColumn("seq", F.lit(1).cast("long")))


def test_supplier_rollup_shows_supplier(spark):
    c = calls(spark, [("a", 1, D1, 7, 3, 1, 10, Decimal("1")), ("b", 1, D1, 8, 3, 1, 10, Decimal("2"))])
    rows = R.compute_rollup(c, R.SUPPLIER).collect()
    assert [(r.supplier_id, r.cost) for r in rows] == [(3, Decimal("3.000000"))]


def test_rejects_are_per_rollup(spark):
    c = calls(spark, [("a", 1, D1, 7, None, 1, 10, Decimal("1"))])
    rej = {r.rollup for r in R.rollup_rejects(c).collect()}
    assert rej == {"supplier"}
    assert R.compute_rollup(c, R.SERVICE_PLAN).count() == 1
    assert R.compute_rollup(c, R.SUPPLIER).count() == 0


def test_merge_is_exact_and_rounds_once(spark):
    a = R.compute_rollup(calls(spark, [("a", 1, D1, 7, 3, 1, 2_000_000_000, Decimal("0.00001"))]), R.SERVICE_PLAN)
    b = R.compute_rollup(calls(spark, [("b", 1, D1, 7, 3, 1, 2_000_000_000, Decimal("0.00001"))]), R.SERVICE_PLAN)
    m = R.merge_rollup(a, b, R.SERVICE_PLAN)
    r = m.first()
    assert r.duration == 4_000_000_000 and r.quantity == 2 and r.cost == Decimal("0.000020")
    js = json.loads(m.select(R.rollup_json(R.SERVICE_PLAN)).first()[0])
    assert list(js) == ["clientId", "duration", "cost", "quantity", "servicePlan", "referenceDate"]
    assert js["referenceDate"] == "20240101"
    text = m.select(R.rollup_json(R.SERVICE_PLAN)).first()[0]
    assert '"cost":0.0001' in text


def test_any_split_gives_same_totals(spark):
    rows = [(f"k{i}", 1 + i % 3, D1 + dt.timedelta(days=i % 4), i % 2, 1, 2, i, Decimal(i) / 1000) for i in range(60)]
    whole = R.all_rollups(calls(spark, rows))
    for spec in R.ROLLUPS:
        parts = [R.compute_rollup(calls(spark, rows[i::3]), spec) for i in range(3)]
        merged = R.merge_rollup(R.merge_rollup(parts[0], parts[1], spec), parts[2], spec)
        got = sorted(R.standard_form(merged, spec).select("rollup_key", "duration", "cost", "quantity").collect())
        want = sorted(whole.where(F.col("rollup") == spec.name)
                      .select("rollup_key", "duration", "cost", "quantity").collect())
        assert got == want


def test_json_keeps_trailing_zeros_and_field_order(spark):
    c = calls(spark, [("a", 1, D1, 7, 3, 1, 10, Decimal("2.5"))])
    rows = {r.rollup: json.loads(r.json) for r in R.all_rollups_json(c).collect()}
    assert list(rows["identifier"]) == ["clientId", "duration", "cost", "quantity", "date", "idCentral",
                                        "valType", "identifier", "servicePlan"]
    assert list(rows["cobilling"]) == ["clientId", "duration", "cost", "quantity", "cobilling",
                                       "defaultContract", "referenceDate"]
    text = R.all_rollups_json(c).where(F.col("rollup") == "supplier").first().json
    assert text == '{"clientId":1,"cost":2.5000,"supplier":3,"referenceDate":"20240101"}'


def test_custom_rollup_spec(spark):
    spec = R.custom_rollup_spec("by_route", ["route_out"])
    c = calls(spark, [("a", 1, D1, 7, 3, 1, 10, Decimal("1"))]).withColumn("route_out", F.lit("R1"))
    r = R.compute_rollup(c, spec).first()
    assert (r.route_out, r.duration, r.cost, r.quantity) == ("R1", 10, Decimal("1.000000"), 1)
    assert R.compute_rollup(c, spec).schema["cost"].dataType == COST_TYPE
