"""Physical plans: no Python evaluation, broadcast rating, pruned scans."""

import contextlib
import io

from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tolltally.operators import dedup
from tolltally.plans import billing, rollup_jobs
from tolltally.plans.table_jobs import ticket_range_scan
from tolltally.session import stage
from tolltally.sources.sinks import write_by_day


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_rating_has_no_python_and_broadcasts(spark):
    p = plan(rollup_jobs.daily_client_spend(spark, sf_dir("sf0.001")))
    assert "Python" not in p and "ArrowEval" not in p
    assert p.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in p


def test_tag_filter_reaches_the_scan(spark):
    p = plan(billing.route_cache(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(value), StringStartsWith(value,CACHE:)]" in p


def test_range_scan_broadcasts_requests(spark):
    p = plan(ticket_range_scan(spark, sf_dir("sf0.001")))
    assert "BroadcastHashJoin" in p and "BroadcastNestedLoopJoin" not in p
    assert "SortMergeJoin" not in p


def test_partition_of_a_hot_call_key_is_split(spark):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        seq = F.col("id")
        key = F.when(seq % 10 < 8, F.lit("hot")).otherwise(seq.cast("string"))
        labelled = dedup.history_dedup(spark.range(0, 200_000, 1, 8).select(seq.alias("seq"), key.alias("call_key")))
        new = [r for r in labelled.collect() if r.is_new]
        assert "skew=true" in plan(labelled)
        assert len(new) == 40_001 and [r.seq for r in new if r.call_key == "hot"] == [0]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_labelling_deliveries_moves_only_their_keys(spark):
    seq = F.col("id")
    text = F.repeat(F.lit("x"), 200)
    rated = stage(spark.range(0, 1000, 1, 4).select(
        seq.alias("seq"), F.when(seq % 10 > 0, (seq % 500).cast("string")).alias("call_key"),
        F.when(seq % 10 == 0, F.lit("Null Call")).alias("reason"), text.alias("message")))
    history = spark.createDataFrame([("7", -1)], "call_key string, seq long")
    labelled = dedup.classify(rated, history=history, carry=("message",), unique=True)
    assert "hashpartitioning" not in plan(labelled)
    outcomes = {r.seq: r.outcome for r in labelled.collect()}
    assert len(outcomes) == 1000
    assert all(outcomes[n] == ("Null Call" if n % 10 == 0 else "new" if n < 500 and n != 7 else "Call already exists") for n in outcomes)


def test_more_repeats_than_are_broadcast_give_the_same_labels(spark, monkeypatch):
    rated = stage(spark.range(0, 300, 1, 4).select(
        F.col("id").alias("seq"), (F.col("id") % 100).cast("string").alias("call_key"), F.lit(None).cast("string").alias("reason")))
    monkeypatch.setattr(dedup, "BROADCAST_SEQS", 10)
    labelled = dedup.classify(rated, unique=True).collect()
    assert len(labelled) == 300 and all((r.outcome == "new") == (r.seq < 100) for r in labelled)


def test_text_form_of_calls_is_made_after_they_are_moved(spark, tmp_dir):
    moved = []

    def finish(rows):
        moved.append(plan(rows))
        return rows.withColumn("text", F.concat(F.lit("call "), "id"))

    days = spark.range(4).withColumn("call_date", F.date_add(F.lit("2024-01-01"), F.col("id").cast("int")))
    write_by_day(days, f"{tmp_dir}/calls", finish=finish)
    assert "REBALANCE_PARTITIONS_BY_COL" in moved[0]
    assert sorted(r.text for r in spark.read.parquet(f"{tmp_dir}/calls").collect()) == [f"call {i}" for i in range(4)]
