"""Keyed tables, range operations, archive, cache and numbering."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests import builders as b
from tolltally.operators import ranges, tables
from tolltally.operators.archive import archive_delta, archive_rows, read_archive
from tolltally.operators.cache import cache_entries, cache_upsert, center_lookup, merge_cache
from tolltally.operators.numbering import number_rows
from tolltally.operators.tables import KeyedTable, delete_ranges, last_write_wins
from tolltally.session import note_made

D = [dt.date(2024, 1, d) for d in range(1, 5)]


def test_last_write_per_column(spark):
    w = spark.createDataFrame([("k", "117", None, 1), ("k", None, "acc", 2), ("j", "1", "x", 1)],
                              "key string, bank string, account_name string, o long")
    got = {r.key: (r.bank, r.account_name) for r in last_write_wins(w, ["key"], "o").collect()}
    assert got == {"k": ("117", "acc"), "j": ("1", "x")}


def test_keyed_table_upsert_lookup_exists(spark, tmp_dir):
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("v", T.StringType()),
                           T.StructField("o", T.LongType())])
    t = KeyedTable(f"{tmp_dir}/kt", schema, ("key",), "o")
    t.upsert(spark, spark.createDataFrame([("a", "1", 1), ("b", "2", 1)], schema))
    t.upsert(spark, spark.createDataFrame([("a", "3", 2), ("b", "old", 0)], schema))
    assert sorted(tuple(r) for r in t.read(spark).collect()) == [("a", "3", 2), ("b", "2", 1)]
    keys = spark.createDataFrame([("a",), ("z",)], "key string")
    assert {r.key: r.found for r in t.lookup(spark, keys).collect()} == {"a": True, "z": False}
    assert [r.key for r in t.exists(spark, keys).collect()] == ["a"]


def _day_table(spark, path):
    rows = [(c, d, f"{c}-{d}") for c in (1, 10) for d in D[:3]]
    df = spark.createDataFrame(rows, "client_id int, call_date date, call_key string")
    df.write.partitionBy("call_date").parquet(path)
    return spark.read.parquet(path).schema


def test_range_is_numeric_and_excludes_end(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    schema = _day_table(spark, path)
    req = b.requests(spark, [(1, 1, D[0], D[2], "delete")])
    assert delete_ranges(spark, path, schema, req) == 2
    left = sorted((r.client_id, r.call_date) for r in spark.read.parquet(path).collect())
    assert left == [(1, D[2]), (10, D[0]), (10, D[1]), (10, D[2])]


def test_deleting_moves_no_rows_between_tasks(spark, tmp_dir, monkeypatch):
    def moved(*args):
        raise AssertionError("rows that stay in their day were shuffled")

    path = f"{tmp_dir}/t"
    schema = _day_table(spark, path)
    monkeypatch.setattr(tables, "write_by_day", moved)
    assert delete_ranges(spark, path, schema, b.requests(spark, [(1, 1, D[0], D[2], "delete")])) == 2
    assert spark.read.parquet(path).count() == 4


def test_deleting_writes_the_rows_that_stay_once(spark, tmp_dir, monkeypatch):
    def written(*args):
        raise AssertionError("rows that stay were written a second time")

    path = f"{tmp_dir}/t"
    schema = _day_table(spark, path)
    monkeypatch.setattr(tables, "staged", written)
    assert delete_ranges(spark, path, schema, b.requests(spark, [(1, 1, D[0], D[2], "delete")])) == 2
    assert sorted(r.call_key for r in spark.read.parquet(path).collect()) == sorted([f"1-{D[2]}", *[f"10-{d}" for d in D[:3]]])


def test_deleting_a_whole_day_drops_it(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    schema = _day_table(spark, path)
    req = b.requests(spark, [(1, 1, D[0], D[1], "delete"), (2, 10, D[0], D[1], "delete"),
                             (3, 1, D[3], D[1], "delete")])
    assert delete_ranges(spark, path, schema, req) == 2
    days = {r.call_date for r in spark.read.parquet(path).collect()}
    assert days == {D[1], D[2]}


def test_the_folder_of_an_emptied_day_goes_from_a_table_of_this_run(spark, tmp_dir):
    path = note_made(f"{tmp_dir}/t")
    schema = _day_table(spark, path)
    assert delete_ranges(spark, path, schema, b.requests(spark, [(i, i, D[0], D[1], "delete") for i in (1, 10)])) == 2
    assert not os.path.exists(f"{path}/call_date={D[0]}") and os.path.exists(f"{path}/call_date={D[1]}")
    assert delete_ranges(spark, path, schema, b.requests(spark, [(i, i, D[0], D[3], "delete") for i in (1, 10)])) == 4
    assert spark.read.parquet(path).count() == 0


def test_range_totals_zero_when_nothing_selected(spark):
    r = spark.createDataFrame([(1, D[0], 10, 1)], "client_id int, call_date date, duration long, quantity long")
    r = r.withColumn("cost", F.lit(1).cast("decimal(28,6)"))
    req = b.requests(spark, [(1, 1, D[0], D[1], "scan"), (2, 1, D[1], D[0], "scan"), (3, 99, D[0], D[3], "scan")])
    got = {x.request_id: (x.duration, x.quantity) for x in ranges.client_range_totals(r, req).collect()}
    assert got == {1: (10, 1), 2: (0, 0), 3: (0, 0)}


def test_errors_in_same_instant_are_kept(spark, tmp_dir):
    from tolltally.plans.billing import write_errors
    ts = dt.datetime(2024, 1, 1)
    e = spark.createDataFrame([(1, ts, "Null Call", "a"), (2, ts, "Null Call", "b")],
                              "seq long, error_ts timestamp, reason string, message string")
    write_errors(e, f"{tmp_dir}/errors")
    write_errors(e.limit(0), f"{tmp_dir}/errors")
    assert spark.read.parquet(f"{tmp_dir}/errors").count() == 2


def test_archive_any_batch_order(spark):
    vals = ["a", "b", "", "a", "c", "b"]
    m = b.messages(spark, vals, seqs=[5, 3, 9, 1, 7, 2])
    whole = sorted(tuple(r) for r in archive_rows(m).collect())
    for order in ([0, 1], [1, 0]):
        halves = [m.where(F.col("seq") <= 4), m.where(F.col("seq") > 4)]
        appended = None
        for i in order:
            batch = archive_rows(halves[i])
            delta = archive_delta(batch, appended)
            appended = delta if appended is None else appended.unionByName(delta)
        assert sorted(tuple(r) for r in read_archive(appended).collect()) == whole
    assert [r.value for r in archive_rows(m, skip_empty=True).collect()].count("") == 0


def test_cache_latest_wins_and_lookup(spark):
    vals = ["CACHE:center:8;{\"a\":1}", "CACHE:center:8;{\"a\":2;x}", "CACHE:nosep", "cache:center:9;{}",
            "CACHE:center:10;"]
    c = cache_upsert(cache_entries(b.messages(spark, vals)))
    got = {r.key: (r.json, r.seq) for r in c.collect()}
    assert got == {"center:8": ('{"a":2;x}', 2), "center:10": ("", 5)}
    stale = spark.createDataFrame([("center:8", "old", 1)], "key string, json string, seq long")
    assert {r.key: r.json for r in merge_cache(stale, c).collect()}["center:8"] == '{"a":2;x}'
    look = {r.collect_center_id: (r.found, r.json) for r in center_lookup(b.centers(spark), c).collect()}
    assert look == {8: (True, '{"a":2;x}'), 9: (False, None), 10: (True, "")}


def test_numbering_matches_sorted_positions(spark):
    random.seed(7)
    rows = [(f"f{random.randint(0, 9)}", i, f"l{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string").repartition(5)
    got = {(r.file_name, r.line_no): r.n for r in number_rows(df, ["file_name", "line_no"]).collect()}
    want = {k: i for i, k in enumerate(sorted((f, n) for f, n, _ in rows))}
    assert got == want


def test_day_partitioned_keyed_table_moves_keys_and_deletes_ranges(spark, tmp_dir):
    schema = T.StructType([T.StructField("client_id", T.IntegerType()), T.StructField("caller", T.StringType()),
                           T.StructField("start", T.LongType()), T.StructField("call_date", T.DateType())])
    t = KeyedTable(f"{tmp_dir}/last", schema, ("client_id", "caller"), "start", ("call_date",))
    t.upsert(spark, spark.createDataFrame([(1, "a", 10, D[0]), (10, "b", 10, D[0])], schema))
    t.upsert(spark, spark.createDataFrame([(1, "a", 20, D[2]), (10, "b", 5, D[1])], schema))
    rows = sorted(tuple(r) for r in t.read(spark).collect())
    assert rows == [(1, "a", 20, D[2]), (10, "b", 10, D[0])]
    req = b.requests(spark, [(1, 1, D[2], D[3], "delete")])
    assert t.delete_ranges(spark, req) == 1
    keys = spark.createDataFrame([(1, "a"), (10, "b")], "client_id int, caller string")
    found = {(r.client_id, r.caller): r.found for r in t.lookup(spark, keys).collect()}
    assert found == {(1, "a"): False, (10, "b"): True}
