"""Reference SQL (DuckDB dialect) for the streaming jobs.

A stream over a table must end with the same state as one batch over the
whole table, so most of these are the batch statements.
"""

from __future__ import annotations

from tolltally.plans.billing_sql import CALL_BILLING_SQL, CLIENT_PRICED_CTE
from tolltally.plans.rollup_sql import CORRECTED_TOTALS_SQL, ROLLUP_SERVICE_PLAN_SQL, STORE_CONTENTS_SQL
from tolltally.plans.table_sql import ACCOUNT_UPSERT_SQL, BULK_ARCHIVE_SQL, CACHE_UPSERT_SQL, RAW_ARCHIVE_SQL

FEED_CALL_BILLING_SQL = CALL_BILLING_SQL
STREAM_RESUME_SQL = CALL_BILLING_SQL
STREAM_ROLLUPS_SQL = ROLLUP_SERVICE_PLAN_SQL
BILLING_REPLAY_RECOVERY_SQL = ROLLUP_SERVICE_PLAN_SQL
STREAM_CACHE_SYNC_SQL = CACHE_UPSERT_SQL
SPOOL_ACCOUNT_INGEST_SQL = ACCOUNT_UPSERT_SQL
FEED_BULK_ARCHIVE_SQL = BULK_ARCHIVE_SQL
FEED_MESSAGE_ARCHIVE_SQL = RAW_ARCHIVE_SQL
SPOOL_TO_TOPIC_SQL = "SELECT file_name, line_no, line AS value FROM drop_lines"
SOCKET_ECHO_SQL = "SELECT value FROM messages WHERE value IS NOT NULL"
LIVE_STORE_CORRECTIONS_SQL = CORRECTED_TOTALS_SQL
STREAM_STORE_COMPACTION_SQL = STORE_CONTENTS_SQL
RETENTION_EXPIRY_SQL = CLIENT_PRICED_CTE + """,
cutoff AS (SELECT max(CAST(timezone('UTC', ingest_ts) AS DATE)) - 7 AS day FROM messages),
parts AS (
  SELECT client_id, call_date, duration, cost, 1 AS quantity, 0 AS stored FROM billable WHERE service_plan_id IS NOT NULL AND cost IS NOT NULL
  UNION ALL
  SELECT client_id, call_date, 0, 0, 0, 1 FROM calls WHERE call_date >= (SELECT day FROM cutoff)
)
SELECT client_id, call_date, sum(duration)::BIGINT AS duration, CAST(sum(cost) AS DECIMAL(28,6)) AS cost,
  sum(quantity)::BIGINT AS quantity, sum(stored)::BIGINT AS stored_calls
FROM parts GROUP BY client_id, call_date
"""
