"""A call is billed once, whatever its ticket, its repeats or the tariffs look like. All rows are made up."""

import pytest

from tests import builders as b
from tolltally.operators.rating import rate_messages
from tolltally.plans import rollup_jobs
from tolltally.streaming.jobs import feed_bulk_archive


def test_separators_inside_fields_do_not_make_two_calls(spark, tmp_dir):
    values = [b.ticket(extension="1|2", password="3"), b.ticket(extension="1", password="2|3")]
    folder = b.write_tables(spark, tmp_dir, messages=b.messages(spark, values), centers=b.centers(spark), tariffs=b.tariffs(spark))
    spend = rollup_jobs.daily_client_spend(spark, folder).collect()
    assert [(r.duration, r.quantity) for r in spend] == [(63, 1)]
    assert [r.quantity for r in rollup_jobs.rollup_center(spark, folder).collect()] == [1]


def test_a_call_that_is_not_billable_stays_so_whatever_shares_its_key(spark, tmp_dir):
    rest = "101|8|122423|1600|R0|Q"
    values = [b.ticket(password="P", dialed="1700", route_out=f"Z|{rest}"), b.ticket(password="P|101|8|122423|1700|R0|Z", dialed="1600", route_out="Q")]
    folder = b.write_tables(spark, tmp_dir, messages=b.messages(spark, values), centers=b.centers(spark), tariffs=b.tariffs(spark))
    assert rollup_jobs.rated_deliveries(spark, folder).select("call_key").distinct().count() == 1
    assert rollup_jobs.daily_client_spend(spark, folder).count() == 0


def test_a_line_feed_after_a_number_or_time_is_malformed(spark):
    values = [b.ticket(duration="30\n"), b.ticket(start="12:00:00\n"), b.ticket(day="01/01/2024\n"), b.ticket()]
    rated = rate_messages(b.messages(spark, values), b.centers(spark), b.tariffs(spark))
    assert [r.reason for r in rated.orderBy("seq").collect()] == ["Call decoding fail"] * 3 + [None]


def test_an_empty_feed_leaves_an_empty_archive(spark, tmp_dir):
    folder = b.write_tables(spark, tmp_dir, messages=b.messages(spark, ["x"]).where("false"))
    assert feed_bulk_archive(spark, folder).count() == 0
