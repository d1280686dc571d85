"""Small input tables built by the tests. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tolltally.schemas import CENTERS_SCHEMA, MESSAGES_SCHEMA, PRICE_LIST_SCHEMA, RANGE_REQUESTS_SCHEMA, TARIFFS_SCHEMA

BASE_TS = dt.datetime(2024, 1, 5, 12, 0, 0)


def ticket(day="01/01/2024", start="12:24:23", duration="63", extension="1008", dialed="1600000012",
           password="P8", project="", center="8", route_out="R0", trunk_out="L2") -> str:
    fields = ["S", day, start, duration, extension, "1130000000", dialed, "R0", "L0", route_out, trunk_out,
              password, project, "", "", "", "", "", "", "", "", center]
    return "TICKET:" + ";".join(fields)


def centers(spark, rows=None):
    rows = rows or [
        (8, 1, 101, 108, 208, "c8"),
        (9, 1, 101, 109, 209, "c9"),
        (10, 10, 110, 110, None, "c10"),
    ]
    return spark.createDataFrame(rows, CENTERS_SCHEMA)


def tariffs(spark, rows=None):
    rows = rows or [
        (1, None, "16", 3, 4, 1, True, Decimal("0.001")),
        (2, 1, "16", 5, 6, 1, False, Decimal("0.002")),
        (3, None, "17", 3, 4, 2, False, Decimal("0.001")),
        (4, None, "18", 3, 4, None, False, Decimal("0.001")),
        (5, None, "19", None, 4, 1, False, Decimal("0.001")),
        (6, None, "20", 3, None, 1, False, Decimal("0.001")),
    ]
    return spark.createDataFrame(rows, TARIFFS_SCHEMA)


def messages(spark, values, seqs=None, ts=None):
    seqs = seqs or list(range(1, len(values) + 1))
    ts = ts or [BASE_TS + dt.timedelta(seconds=int(s)) for s in seqs]
    rows = [(int(s), None, v, t) for s, v, t in zip(seqs, values, ts)]
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)


def requests(spark, rows):
    return spark.createDataFrame(
        [(i, c, b, e, a, BASE_TS) for i, c, b, e, a in rows], RANGE_REQUESTS_SCHEMA)


def write_tables(spark, folder: str, **tables) -> str:
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def price_list(spark, rows=None):
    rows = rows or [
        (1, "16", 5, 6, 1, False, False, Decimal("0.002"), Decimal("0.005")),
        (10, "16", 3, 4, 1, True, True, Decimal("0.001"), None),
    ]
    return spark.createDataFrame(rows, PRICE_LIST_SCHEMA)
