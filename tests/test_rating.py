"""Rating, call keys and deduplication on hand-built tickets."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from tolltally.operators import dedup
from tolltally.operators.calls import caller_identity, store_calls
from tolltally.operators.rating import ReferenceDataError, client_prices, rate_messages, reference_key_check


def rated(spark, values, seqs=None):
    return rate_messages(b.messages(spark, values, seqs), b.centers(spark), b.tariffs(spark))


def by_seq(df):
    return {r.seq: r for r in df.collect()}


def test_client_tariff_wins_and_is_whole(spark):
    r = by_seq(rated(spark, [b.ticket()]))[1]
    assert r.reason is None and r.client_id == 1 and r.default_contract is False
    assert (r.supplier_id, r.service_plan_id, r.status_id, r.cobilling) == (5, 6, 1, False)
    assert r.cost == Decimal("0.126000")
    assert r.origin_center_id == 108 and r.company_id == 101 and r.center_id == 208
    assert r.start_ts == dt.datetime(2024, 1, 1, 12, 24, 23)


def test_default_tariff_and_missing_tariff(spark):
    rows = by_seq(rated(spark, [b.ticket(center="10"), b.ticket(dialed="9900000000")]))
    assert rows[1].default_contract is True and rows[1].cobilling is True and rows[1].client_id == 10
    assert rows[1].cost == Decimal("0.063000")
    assert rows[2].status_id == 2 and rows[2].cost is None and rows[2].default_contract is None
    assert rows[2].supplier_id is None and rows[2].service_plan_id is None


@pytest.mark.parametrize("kw,reason", [
    ({"day": "31/02/2024"}, "Call decoding fail"),
    ({"day": "2024-01-01"}, "Call decoding fail"),
    ({"start": "25:00:00"}, "Call decoding fail"),
    ({"duration": "x"}, "Call decoding fail"),
    ({"duration": "-5"}, "Call decoding fail"),
    ({"duration": "12.5"}, "Call decoding fail"),
    ({"duration": " 30"}, "Call decoding fail"),
    ({"duration": "99999999999"}, "Call decoding fail"),
    ({"center": "999"}, "Null Call"),
    ({"center": " 8"}, "Call decoding fail"),
    ({"center": ""}, "Ticket decoding fail"),
])
def test_failure_reasons(spark, kw, reason):
    r = by_seq(rated(spark, [b.ticket(**kw)]))[1]
    assert r.reason == reason and r.call_key is None and r.client_id is None


def test_call_key_parts(spark):
    r = by_seq(rated(spark, [b.ticket(password="", duration="0063")]))[1]
    assert r.call_key == "1|20240101|108|1008||101|8|122423|1600000012|R0|R0|L0|L2|63"


def test_repeated_reference_keys_stop_rating(spark):
    t = b.tariffs(spark).unionByName(b.tariffs(spark).limit(1))
    with pytest.raises(ReferenceDataError):
        rate_messages(b.messages(spark, [b.ticket()]), b.centers(spark), t)
    bad = reference_key_check(b.centers(spark), t).collect()
    assert [(r.table_name, r.key_text, r.copies) for r in bad] == [("tariffs", "default|16", 2)]


def test_project_change_is_a_repeat_duration_change_is_not(spark):
    values = [b.ticket(project="a"), b.ticket(project="b"), b.ticket(duration="64"), b.ticket(project="a")]
    c = by_seq(dedup.classify(rated(spark, values, seqs=[5, 7, 9, 5])))
    assert len(c) == 3
    assert c[5].outcome == "new" and c[7].outcome == "Call already exists" and c[9].outcome == "new"
    assert c[7].first_seq == 5


def test_history_with_lower_seq_makes_repeat(spark):
    r = rated(spark, [b.ticket()], seqs=[10])
    key = r.first().call_key
    hist = spark.createDataFrame([(key, 3)], "call_key string, seq long")
    c = by_seq(dedup.history_dedup(r.select("seq", "call_key"), hist))
    assert c[10].is_new is False and c[10].first_seq == 3


def test_stored_calls_take_lowest_seq(spark):
    values = [b.ticket(project="late"), b.ticket(project="early")]
    calls = store_calls(rated(spark, values, seqs=[20, 4])).collect()
    assert len(calls) == 1 and calls[0].seq == 4 and "early" in calls[0].message


@pytest.mark.parametrize("pw,kind,ident", [(None, "EXTENSION", "1008"), ("", "EXTENSION", "1008"),
                                          (" ", "PASSWORD", " "), ("x1", "PASSWORD", "x1")])
def test_caller_identity(spark, pw, kind, ident):
    df = spark.createDataFrame([("k", pw, "1008")], "call_key string, password string, extension string")
    r = caller_identity(df).first()
    assert (r.identifier_type, r.identifier) == (kind, ident)


def test_generated_code_is_short_enough_to_be_compiled(spark, capsys):
    feed = b.messages(spark, [b.ticket()])
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the code is there before the job runs
    try:
        for prices in (b.tariffs(spark), client_prices(b.price_list(spark))):
            store_calls(rate_messages(feed, b.centers(spark), prices)).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # bytes; the JVM interprets longer methods, row by row


def test_first_rows_move_only_where_keys_repeat(spark, tmp_dir, capsys):
    rows = [("a", 3, "late"), ("a", 1, "first"), ("b", 2, None), (None, 5, "x"), (None, 4, "y"), ("c", 6, "z")]
    spark.createDataFrame(rows, "key string, seq long, text string").write.parquet(f"{tmp_dir}/t")
    first = dedup.first_of_each(spark.read.parquet(f"{tmp_dir}/t"), "key", F.col("seq"), ["seq", "text"])
    first.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1  # of the repeated keys' rows
    assert {tuple(r) for r in first.collect()} == {("a", 1, "first"), ("b", 2, None), (None, 4, "y"), ("c", 6, "z")}
