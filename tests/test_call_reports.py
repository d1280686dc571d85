"""Reports on stored calls, retried errors and the inbox, on rows made up by hand."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tests import builders as b
from tolltally.operators.concurrency import peak_load
from tolltally.operators.limits import client_limits, limit_alerts
from tolltally.operators.silences import sender_silences

FIRST, SECOND, THIRD = (dt.date(2024, 1, d) for d in (1, 2, 3))


def at(day, clock):
    return dt.datetime.combine(day, dt.time.fromisoformat(clock))


def test_peak_load_by_second_and_day(spark):
    calls = [("a", at(FIRST, "10:00:00"), 60), ("a", at(FIRST, "10:00:30"), 30), ("a", at(FIRST, "10:01:00"), 10),
             ("a", at(FIRST, "09:00:00"), 0), ("a", at(FIRST, "23:59:50"), 86_420), ("a", at(SECOND, "00:00:00"), 5),
             ("", at(FIRST, "12:00:00"), 1), (None, at(FIRST, "12:00:00"), 1), ("b", at(SECOND, "12:00:00"), 0)]
    found = peak_load(spark.createDataFrame(calls, "route string, start_ts timestamp, duration int"), "route").collect()
    assert {(r.route, r.day): tuple(r)[2:] for r in found} == {
        ("a", FIRST): (2, at(FIRST, "10:00:30"), 80), ("a", SECOND): (2, at(SECOND, "00:00:00"), 86_400),
        ("a", THIRD): (1, at(THIRD, "00:00:00"), 10), ("", FIRST): (1, at(FIRST, "12:00:00"), 1), (None, FIRST): (1, at(FIRST, "12:00:00"), 1)}


def test_a_sender_is_silent_after_a_gap_far_longer_than_usual(spark):
    day = [("a", at(FIRST, f"10:00:{s:02}")) for s in range(30)]
    rows = [*day, ("a", at(FIRST, "14:30:00")), ("a", at(FIRST, "14:30:00")), ("b", at(FIRST, "09:00:00")), (None, at(FIRST, "14:30:10")),
            *[("", at(FIRST, f"08:00:0{s}")) for s in range(9)]]
    feed = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(rows)], "seq long, key string, ingest_ts timestamp")
    want = [("", at(FIRST, "08:00:08"), None, 23_410 / 9), ("a", at(FIRST, "10:00:29"), at(FIRST, "14:30:00"), 16_210 / 32)]
    assert sorted(tuple(r) for r in sender_silences(feed.union(feed)).collect()) == want
    assert sender_silences(feed.limit(0)).count() == 0


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_an_alert_is_the_first_call_above_the_limit_of_that_moment(spark, block):
    documents = [("client:1:limits", '{"limit": 100}', 1), ("client:1:limits", "", 5), ("client:1:limits", '{"limit": 130}', 8), ("client:01:limits", '{"limit": 1}', 1),
                 ("client:2:limits", '{"limit": "5"}', 1), ("client:3:limits", '{"limit": 5}', 9), ("client:4:limits", '{"limit": 10}', 2)]
    february = dt.date(2024, 2, 1)
    calls = [(1, FIRST, 60, 2), (1, SECOND, 40, 3), (1, february, 90, 4), (1, FIRST, 20, 6), (1, FIRST, 10, 9), (1, THIRD, 1, 10), (1, FIRST, 50, 11),
             (2, FIRST, 99, 3), (3, FIRST, 99, 3), (4, february, 11, 3), (4, february, 11, 4)]
    limits = client_limits(spark.createDataFrame(documents, "key string, json string, seq long"))
    table = spark.createDataFrame(calls, "client_id int, call_date date, duration int, seq long")
    assert sorted(tuple(r) for r in limit_alerts(table, limits, block).collect()) == [(1, FIRST, 10, 131, 130), (4, february, 3, 11, 10)]
