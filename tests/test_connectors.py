"""Connectors and sinks that run without an outside service."""

import datetime as dt
import os
from tolltally.sources.sinks import csv_sink, literal_table


def test_csv_sink_replaces_and_formats(spark, tmp_dir):
    path = os.path.join(tmp_dir, "out")
    df = spark.createDataFrame([("ola", dt.date(2024, 1, 2)), ("oi", dt.date(2024, 3, 4))], "v string, d date")
    csv_sink(df, path)
    csv_sink(df, path)
    text = sorted(line for f in os.listdir(path) if f.endswith(".csv")
                  for line in open(os.path.join(path, f)).read().splitlines())
    assert text == ["oi;2024-03-04", "ola;2024-01-02"]


def test_literal_table(spark):
    assert [r.value for r in literal_table(spark, ["ola", "oi"]).collect()] == ["ola", "oi"]
