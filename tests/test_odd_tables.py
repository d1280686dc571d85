"""The small copy of the tables with NULLs, repeated rows and repeated keys."""

import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same
from tolltally.operators.rating import ReferenceDataError
from tolltally.plans import billing as B
from tolltally.plans import billing_sql as BS
from tolltally.plans import rollup_jobs as RJ
from tolltally.plans import rollup_sql as RS
from tolltally.plans import table_jobs as TJ
from tolltally.plans import table_sql as TS


def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def test_repeated_tariff_keys_stop_rating(spark):
    with pytest.raises(ReferenceDataError):
        B.rate_tickets(spark, odd_dir()).count()
    assert_same(TJ.reference_data_check(spark, odd_dir()), odd_dir(), TS.REFERENCE_DATA_CHECK_SQL)


@pytest.fixture(scope="module")
def odd_feed_dir(tmp_path_factory):
    """The odd tables with the clean sf0.01 tariffs in place of the odd ones."""
    d = tmp_path_factory.mktemp("odd-feed")
    for name in os.listdir(odd_dir()):
        src = os.path.join(odd_dir(), name)
        if name == "tariffs.parquet":
            src = os.path.join(data_root(), "sf0.01", name)
        os.symlink(src, d / name)
    return str(d)


CASES = [
    (B.message_routing, BS.MESSAGE_ROUTING_SQL), (B.ticket_decode, BS.TICKET_DECODE_SQL),
    (B.classify_new, BS.CLASSIFY_NEW_SQL), (B.batch_call_billing, BS.CALL_BILLING_SQL),
    (B.call_table_build, BS.STORED_CALLS_SQL), (B.error_table_build, BS.ERROR_TABLE_SQL),
    (B.repeat_calls, BS.REPEAT_CALLS_SQL), (RJ.rollup_all, RS.ROLLUP_ALL_SQL),
    (RJ.rollup_json_all, RS.ROLLUP_JSON_ALL_SQL), (RJ.range_purge, RS.RANGE_PURGE_SQL),
    (TJ.raw_archive, TS.RAW_ARCHIVE_SQL), (TJ.cache_upsert, TS.CACHE_UPSERT_SQL),
    (TJ.account_upsert, TS.ACCOUNT_UPSERT_SQL), (TJ.publish_lines, TS.PUBLISH_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_odd_feed_matches_sql(spark, odd_feed_dir, job, sql):
    assert_same(job(spark, odd_feed_dir), odd_feed_dir, sql)
