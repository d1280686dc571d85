"""Column expressions on small hand-built rows, odd rows included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tolltally.functions.dates import hhmmss, parse_clock_seconds, parse_day_first_date, utc_date
from tolltally.functions.keys import joined_key
from tolltally.functions.money import ceil_cost
from tolltally.functions.text import (
    bytes_to_text, default_if_empty, default_if_null, strip_pipe_margin, ticket_field_array,
)
from tolltally.operators.decoding import ticket_decode
from tolltally.operators.routing import message_kind
from tolltally.schemas import TICKET_FIELDS

# A made-up ticket for these tests.
T = "TICKET:S;01/01/2024;12:24:23;63;1008;1130000000;1600000012;R0;L0;R0;L2;P8;;;;;;;;;;8"


def col(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_pipe_margin(spark):
    got = col(spark, [("  |a",), ("|b\n \t|c\f|d",), ("x|y",), ("\r\n|z",), ("",)], "v string",
              strip_pipe_margin(F.col("v")))
    assert got == ["a", "b\nc\fd", "x|y", "\r\nz", ""]


def test_bytes_utf8_else_latin1(spark):
    got = col(spark, [(bytes([0x41, 0xC3, 0xA9]),), (bytes([0x41, 0xE9]),), (b"",), (b"abc",)],
              "b binary", bytes_to_text(F.col("b")))
    assert got == ["Aé", "Aé", "", "abc"]


def test_routing_is_exact(spark):
    rows = [("TICKET:x",), ("ticket:x",), (" " + T,), ("",), (None,), ("CACHE:k;{}",), ("CACHE k",)]
    got = col(spark, rows, "v string", message_kind(F.col("v")))
    assert got == ["ticket", "unknown", "unknown", "unknown", "unknown", "cache", "unknown"]


def _decode(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq long, value string")
    return {r.seq: r for r in ticket_decode(df).collect()}


def test_decode_fields_in_order(spark):
    v = "TICKET:" + ";".join(f"f{i}" for i in range(22))
    r = _decode(spark, [v])[0]
    assert r.ok and [r[name] for name in TICKET_FIELDS] == [f"f{i}" for i in range(22)]


def test_decode_variants_equal(spark):
    base = _decode(spark, [T])[0]
    for v in [T[len("TICKET:"):], T + ";;", "\t" + T + "\r\n"]:
        r = _decode(spark, [v])[0]
        assert r.ok and [r[n] for n in TICKET_FIELDS] == [base[n] for n in TICKET_FIELDS]


def test_decode_failures_keep_message(spark):
    bad = [T[:-1], T + ";x", "", None, T.replace("P8", '"a;b"')]
    got = _decode(spark, bad)
    for i, v in enumerate(bad):
        assert got[i].ok is False and got[i].message == v
        assert all(got[i][n] is None for n in TICKET_FIELDS)


def test_decode_tag_inside_project(spark):
    r = _decode(spark, [T.replace("P8;", "P8;TICKET:inner")])[0]
    assert r.ok and r.project == "TICKET:inner"


def test_field_array_null(spark):
    got = col(spark, [(None,)], "v string", ticket_field_array(F.col("v"), "TICKET:", 22))
    assert got == [None]


def test_keys_keep_null_and_empty_apart(spark):
    got = col(spark, [("a", None), ("a", "")], "x string, p string", joined_key(F.col("x"), F.col("p")))
    assert got == ["a|null", "a|"]


def test_default_if_empty(spark):
    got = col(spark, [(None,), ("",), (" ",)], "v string", default_if_empty(F.col("v"), "d"))
    assert got == ["d", "d", " "]
    got = col(spark, [(None,), (3,)], "v int", default_if_null(F.col("v"), 7))
    assert got == [7, 3]


def test_day_first_dates(spark):
    got = col(spark, [("1/2/2024",), ("31/02/2024",), ("2024-02-01",), ("01/02/24",), (None,)], "v string",
              parse_day_first_date(F.col("v")))
    assert got == [dt.date(2024, 2, 1), None, None, None, None]


def test_clock(spark):
    got = col(spark, [("1:2:3",), ("23:59:59",), ("24:00:00",), ("12:60:00",), ("1:2",), ("x",)], "v string",
              parse_clock_seconds(F.col("v")))
    assert got == [3723, 86399, None, None, None, None]


def test_ceil_cost(spark):
    got = col(spark, [(Decimal("1.00001"),), (Decimal("-1.00009"),), (Decimal("2.5"),)], "c decimal(28,6)",
              ceil_cost(F.col("c")).cast("string"))
    assert got == ["1.0001", "-1.0000", "2.5000"]


def test_time_helpers_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(1_700_000_000,)], "s long").select(F.timestamp_seconds("s").alias("ts"))
        r = df.select(hhmmss(F.col("ts")).alias("h"), utc_date(F.col("ts")).alias("d")).first()
        assert r.h == "221320" and r.d == dt.date(2023, 11, 14)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_date_and_timestamp_formats(spark):
    from tolltally.functions.dates import format_date, format_timestamp_millis
    df = spark.createDataFrame([(dt.datetime(2024, 3, 4, 5, 6, 7, 89000),)], "ts timestamp")
    r = df.select(format_timestamp_millis(F.col("ts")).alias("a"), format_date(F.col("ts")).alias("b"),
                  format_date(F.col("ts"), "HHmmss").alias("c")).first()
    assert (r.a, r.b, r.c) == ("20240304050607089", "20240304", "050607")
