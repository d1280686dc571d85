"""Streams over files cut into micro-batches end equal to one batch run."""

import os

from tests import builders as b
from tolltally.operators import dedup
from tolltally.operators.rating import rate_messages
from tolltally.plans import billing
from tolltally.schemas import CALL_COLUMNS

VALUES = [
    b.ticket(project="a"),                       # 1  stored
    b.ticket(project="b"),                       # 2  repeat of 1
    b.ticket(duration="70"),                     # 3  stored
    b.ticket(center="999"),                      # 4  Null Call
    b.ticket(duration="x"),                      # 5  Call decoding fail
    "Hello",                                     # 6  Ticket decoding fail
    b.ticket(dialed="1800000000"),               # 7  NULL status
    b.ticket(day="01/12/2023", duration="80"),   # 8  a month late
    "CACHE:center:8;{\"v\":1}",                  # 9
    b.ticket(duration="90", center="10"),        # 10 default contract
    "CACHE:center:8;{\"v\":2}",                  # 11
    b.ticket(dialed="1900000000"),               # 12 NULL supplier
]


def feed_folder(spark, root, cuts):
    """Write the feed as one file per cut (a list of seq lists)."""
    os.makedirs(f"{root}/messages.parquet", exist_ok=True)
    for i, seqs in enumerate(cuts):
        vals = [VALUES[s - 1] for s in seqs]
        df = b.messages(spark, vals, seqs=seqs)
        tmp = f"{root}/_cut{i}"
        df.coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(f"{tmp}/{part}", f"{root}/messages.parquet/cut-{i:03d}.parquet")
    b.write_tables(spark, root, centers=b.centers(spark), tariffs=b.tariffs(spark))
    return root


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def batch_outcomes(spark, root):
    return rows(billing.batch_call_billing(spark, root))


def test_a_batch_is_labelled_in_one_shuffle(spark, capsys):
    values = [b.ticket(), b.ticket(), b.ticket(dialed="1700"), "x", b.ticket(dialed="1800")]  # made up
    feed = b.messages(spark, values)
    rated = rate_messages(feed.union(feed), b.centers(spark), b.tariffs(spark)).withColumnRenamed("reason", "rate_reason")
    rated = rated.select("seq", "ingest_ts", "message", "rate_reason", "call_key", *CALL_COLUMNS)
    first, second, third, _, last = rated.distinct().orderBy("seq").collect()
    history = spark.createDataFrame([(third.call_key, 0, third.call_date), (last.call_key, 99, last.call_date)], "call_key string, seq long, call_date date")
    for stored, want in ((None, [(False, False), (True, False), (False, False), (False, False), (False, False)]),
                         (history, [(False, False), (True, False), (True, True), (False, False), (False, True)])):
        rows = dedup.label_deliveries(rated, stored)
        found = rows.orderBy("seq").collect()
        assert [(r.is_repeat, r.is_stored) for r in found] == want
        assert [r.call_key for r in found] == [first.call_key, second.call_key, third.call_key, None, last.call_key]
        rows.explain()
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
