"""Binary records against a plain-Python decoding of the same bytes."""

import re

from tests.conftest import sf_dir
from tolltally.plans import table_jobs
from tolltally.streaming import jobs

MARGIN = re.compile(r"(\A|[\n\f])[\x00-\x09\x0b\x0d-\x20]*\|")


def python_text(data: bytes) -> str:
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        text = data.decode("latin-1")
    return MARGIN.sub(r"\1", text)


def test_payload_decode_matches_python(spark):
    d = sf_dir("sf0.001")
    raw = spark.read.parquet(f"{d}/payloads.parquet").collect()
    want = {r.seq: python_text(bytes(r.data)) for r in raw}
    got = {r.seq: r.text for r in table_jobs.payload_decode(spark, d).collect()}
    assert got == want


def test_record_stream_archive_matches_python(spark):
    d = sf_dir("sf0.001")
    raw = sorted(spark.read.parquet(f"{d}/payloads.parquet").collect(), key=lambda r: r.seq)
    want = {}
    for r in raw:
        want.setdefault(python_text(bytes(r.data)), (r.seq, r.arrival_ts))
    got = {r.text: (r.seq, r.arrival_ts) for r in jobs.record_stream_archive(spark, d).collect()}
    assert got == want


def test_record_stream_billing_one_row_per_record(spark):
    d = sf_dir("sf0.001")
    out = jobs.record_stream_billing(spark, d)
    assert out.count() == spark.read.parquet(f"{d}/payloads.parquet").count()
    reasons = {r.reason for r in out.select("reason").distinct().collect()}
    assert reasons <= {None, "Ticket decoding fail", "Call decoding fail", "Null Call", "Call already exists",
                       "Failled to get Call status"}
