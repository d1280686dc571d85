"""Reference SQL (DuckDB dialect) for the rollup jobs; see billing_sql."""

from __future__ import annotations

from tolltally.plans.billing_sql import CLIENT_PRICED_CTE, RATED_FEED_CTE

# The five rollups over billable calls, in the shared (rollup, key, measures)
# shape; the dimension columns are kept for the JSON rendering.
ROLLUPS_OF_BILLABLE = r""",
r_plan AS (
  SELECT client_id, call_date, service_plan_id, sum(duration)::BIGINT AS duration,
         CAST(sum(cost) AS DECIMAL(28,6)) AS cost, count(*)::BIGINT AS quantity
  FROM billable WHERE service_plan_id IS NOT NULL AND cost IS NOT NULL GROUP BY ALL
),
r_supplier AS (
  SELECT client_id, call_date, supplier_id, CAST(sum(cost) AS DECIMAL(28,6)) AS cost
  FROM billable WHERE supplier_id IS NOT NULL AND service_plan_id IS NOT NULL AND cost IS NOT NULL
  GROUP BY ALL
),
r_center AS (
  SELECT client_id, call_date, center_id, sum(duration)::BIGINT AS duration,
         CAST(sum(cost) AS DECIMAL(28,6)) AS cost, count(*)::BIGINT AS quantity
  FROM billable WHERE center_id IS NOT NULL AND cost IS NOT NULL GROUP BY ALL
),
r_cobilling AS (
  SELECT client_id, call_date, cobilling, default_contract, sum(duration)::BIGINT AS duration,
         CAST(sum(cost) AS DECIMAL(28,6)) AS cost, count(*)::BIGINT AS quantity
  FROM billable WHERE cobilling IS NOT NULL AND default_contract IS NOT NULL AND cost IS NOT NULL
  GROUP BY ALL
),
r_identifier AS (
  SELECT client_id, call_date, origin_center_id, identifier_type, identifier, service_plan_id,
         sum(duration)::BIGINT AS duration, CAST(sum(cost) AS DECIMAL(28,6)) AS cost,
         count(*)::BIGINT AS quantity
  FROM billable WHERE origin_center_id IS NOT NULL AND service_plan_id IS NOT NULL AND cost IS NOT NULL
  GROUP BY ALL
),
all_rollups AS (
  SELECT 'service_plan' AS rollup, client_id, call_date,
         concat_ws('|', client_id, strftime(call_date, '%Y%m%d'), coalesce(CAST(service_plan_id AS VARCHAR), 'null')) AS rollup_key,
         duration, cost, quantity,
         json_object('clientId', client_id, 'duration', duration, 'cost', CAST(ceil(cost * 10000) * 0.0001 AS DECIMAL(28,4)),
                     'quantity', quantity, 'servicePlan', service_plan_id, 'referenceDate', strftime(call_date, '%Y%m%d')) AS json
  FROM r_plan
  UNION ALL
  SELECT 'supplier', client_id, call_date,
         concat_ws('|', client_id, strftime(call_date, '%Y%m%d'), coalesce(CAST(supplier_id AS VARCHAR), 'null')),
         NULL, cost, NULL,
         json_object('clientId', client_id, 'cost', CAST(ceil(cost * 10000) * 0.0001 AS DECIMAL(28,4)),
                     'supplier', supplier_id, 'referenceDate', strftime(call_date, '%Y%m%d'))
  FROM r_supplier
  UNION ALL
  SELECT 'center', client_id, call_date,
         concat_ws('|', client_id, strftime(call_date, '%Y%m%d'), coalesce(CAST(center_id AS VARCHAR), 'null')),
         duration, cost, quantity,
         json_object('clientId', client_id, 'duration', duration, 'cost', CAST(ceil(cost * 10000) * 0.0001 AS DECIMAL(28,4)),
                     'quantity', quantity, 'center', center_id, 'referenceDate', strftime(call_date, '%Y%m%d'))
  FROM r_center
  UNION ALL
  SELECT 'cobilling', client_id, call_date,
         concat_ws('|', client_id, strftime(call_date, '%Y%m%d'), coalesce(CAST(cobilling AS VARCHAR), 'null'),
                   coalesce(CAST(default_contract AS VARCHAR), 'null')),
         duration, cost, quantity,
         json_object('clientId', client_id, 'duration', duration, 'cost', CAST(ceil(cost * 10000) * 0.0001 AS DECIMAL(28,4)),
                     'quantity', quantity, 'cobilling', cobilling, 'defaultContract', default_contract,
                     'referenceDate', strftime(call_date, '%Y%m%d'))
  FROM r_cobilling
  UNION ALL
  SELECT 'identifier', client_id, call_date,
         concat_ws('|', client_id, strftime(call_date, '%Y%m%d'), coalesce(CAST(origin_center_id AS VARCHAR), 'null'),
                   coalesce(identifier_type, 'null'), coalesce(identifier, 'null'),
                   coalesce(CAST(service_plan_id AS VARCHAR), 'null')),
         duration, cost, quantity,
         json_object('clientId', client_id, 'duration', duration, 'cost', CAST(ceil(cost * 10000) * 0.0001 AS DECIMAL(28,4)),
                     'quantity', quantity, 'date', strftime(call_date, '%Y%m%d'), 'idCentral', origin_center_id,
                     'valType', identifier_type, 'identifier', identifier, 'servicePlan', service_plan_id)
  FROM r_identifier
),
delete_requests AS (SELECT * FROM range_requests WHERE action = 'delete'),
scan_requests AS (SELECT * FROM range_requests WHERE action = 'scan')
"""

ROLLUPS_CTE = RATED_FEED_CTE + ROLLUPS_OF_BILLABLE

ROLLUP_SERVICE_PLAN_SQL = ROLLUPS_CTE + "SELECT * FROM r_plan"
ROLLUP_SUPPLIER_SQL = ROLLUPS_CTE + "SELECT * FROM r_supplier"
ROLLUP_CENTER_SQL = ROLLUPS_CTE + "SELECT * FROM r_center"
ROLLUP_COBILLING_SQL = ROLLUPS_CTE + "SELECT * FROM r_cobilling"
ROLLUP_IDENTIFIER_SQL = ROLLUPS_CTE + "SELECT * FROM r_identifier"

DAILY_CLIENT_SPEND_SQL = ROLLUPS_CTE + """
SELECT client_id, call_date, service_plan_id, duration, cost,
       CAST(ceil(cost * 10000) * 0.0001 AS DECIMAL(28,4)) AS cost_display, quantity
FROM r_plan
"""

ROLLUP_ALL_SQL = ROLLUPS_CTE + "SELECT rollup, rollup_key, duration, cost, quantity FROM all_rollups"
ROLLUP_KEYS_SQL = ROLLUPS_CTE + "SELECT rollup, rollup_key FROM all_rollups"
ROLLUP_JSON_ALL_SQL = ROLLUPS_CTE + "SELECT rollup, rollup_key, CAST(json AS VARCHAR) FROM all_rollups"
ROLLUP_JSON_SQL = ROLLUPS_CTE + """
SELECT client_id, call_date, service_plan_id,
  CAST(json_object('clientId', client_id, 'duration', duration, 'cost', CAST(ceil(cost * 10000) * 0.0001 AS DECIMAL(28,4)),
       'quantity', quantity, 'servicePlan', service_plan_id, 'referenceDate', strftime(call_date, '%Y%m%d')) AS VARCHAR)
FROM r_plan
"""

ROLLUP_REJECTS_SQL = RATED_FEED_CTE + """
SELECT call_key, rollup, 'Error grouping data for ' || rollup AS reason, message FROM (
  SELECT call_key, message, 'service_plan' AS rollup FROM billable WHERE service_plan_id IS NULL OR cost IS NULL
  UNION ALL
  SELECT call_key, message, 'supplier' FROM billable
   WHERE supplier_id IS NULL OR service_plan_id IS NULL OR cost IS NULL
  UNION ALL
  SELECT call_key, message, 'center' FROM billable WHERE center_id IS NULL OR cost IS NULL
  UNION ALL
  SELECT call_key, message, 'cobilling' FROM billable
   WHERE cobilling IS NULL OR default_contract IS NULL OR cost IS NULL
  UNION ALL
  SELECT call_key, message, 'identifier' FROM billable
   WHERE origin_center_id IS NULL OR service_plan_id IS NULL OR cost IS NULL)
"""

CUSTOM_ROLLUP_SQL = RATED_FEED_CTE + """
SELECT client_id, call_date, route_out, trunk_out, sum(duration)::BIGINT AS duration,
       CAST(sum(cost) AS DECIMAL(28,6)) AS cost, count(*)::BIGINT AS quantity
FROM billable WHERE cost IS NOT NULL GROUP BY ALL
"""

ROLLUP_MERGE_SQL = ROLLUPS_CTE + """
SELECT client_id, call_date, service_plan_id, sum(duration)::BIGINT AS duration,
       CAST(sum(cost) AS DECIMAL(28,6)) AS cost, sum(quantity)::BIGINT AS quantity
FROM (SELECT client_id, call_date, service_plan_id, duration, cost, quantity FROM plan_totals
      UNION ALL SELECT * FROM r_plan)
GROUP BY ALL
"""

ROLLUP_REMOVE_SQL = ROLLUPS_CTE + """
SELECT * FROM r_plan r WHERE NOT EXISTS (
  SELECT 1 FROM delete_requests q
  WHERE q.client_id = r.client_id AND r.call_date >= q.begin_date AND r.call_date < q.end_date)
"""

ROLLUP_REMOVE_ALL_SQL = ROLLUPS_CTE + """
SELECT rollup, rollup_key, duration, cost, quantity FROM all_rollups r WHERE NOT EXISTS (
  SELECT 1 FROM delete_requests q
  WHERE q.client_id = r.client_id AND r.call_date >= q.begin_date AND r.call_date < q.end_date)
"""

RANGE_PURGE_SQL = ROLLUPS_CTE + """
SELECT table_name, call_date, count(*) AS row_count FROM (
  SELECT 'calls' AS table_name, client_id, call_date FROM calls
  UNION ALL SELECT rollup, client_id, call_date FROM all_rollups) r
WHERE NOT EXISTS (
  SELECT 1 FROM delete_requests q
  WHERE q.client_id = r.client_id AND r.call_date >= q.begin_date AND r.call_date < q.end_date)
GROUP BY ALL
"""

CLIENT_RANGE_TOTALS_SQL = ROLLUPS_CTE + """
SELECT q.request_id, q.client_id, coalesce(sum(r.duration), 0)::BIGINT AS duration,
       CAST(coalesce(sum(r.cost), 0) AS DECIMAL(28,6)) AS cost, coalesce(sum(r.quantity), 0)::BIGINT AS quantity
FROM scan_requests q LEFT JOIN r_plan r
  ON r.client_id = q.client_id AND r.call_date >= q.begin_date AND r.call_date < q.end_date
GROUP BY q.request_id, q.client_id
"""

TICKET_RANGE_SCAN_SQL = ROLLUPS_CTE + """
SELECT q.request_id, c.call_key, c.message
FROM scan_requests q JOIN calls c
  ON c.client_id = q.client_id AND c.call_date >= q.begin_date AND c.call_date < q.end_date
"""

RANGE_DELETE_SQL = ROLLUPS_CTE + """
SELECT call_key, client_id, call_date FROM calls c WHERE NOT EXISTS (
  SELECT 1 FROM delete_requests q
  WHERE q.client_id = c.client_id AND c.call_date >= q.begin_date AND c.call_date < q.end_date)
"""

TOTALS_COMPACTION_SQL = """
SELECT 'compacted' AS load_id, client_id, call_date, service_plan_id, sum(duration)::BIGINT AS duration,
       CAST(sum(cost) AS DECIMAL(28,6)) AS cost, sum(quantity)::BIGINT AS quantity
FROM plan_totals WHERE call_date < DATE '2026-03-01' GROUP BY ALL
UNION ALL
SELECT load_id, client_id, call_date, service_plan_id, duration, cost, quantity
FROM plan_totals WHERE NOT (call_date < DATE '2026-03-01')
"""

ERROR_REASON_TREND_SQL = RATED_FEED_CTE + """
SELECT CAST(timezone('UTC', error_ts) AS DATE) AS error_date, reason, count(*) AS errors FROM (
  SELECT ingest_ts AS error_ts, bill_reason AS reason FROM billed WHERE bill_reason IS NOT NULL
  UNION ALL
  SELECT ingest_ts, 'Error grouping data for ' || rollup FROM (
    SELECT ingest_ts, 'service_plan' AS rollup FROM billable WHERE service_plan_id IS NULL OR cost IS NULL
    UNION ALL
    SELECT ingest_ts, 'supplier' FROM billable
     WHERE supplier_id IS NULL OR service_plan_id IS NULL OR cost IS NULL
    UNION ALL
    SELECT ingest_ts, 'center' FROM billable WHERE center_id IS NULL OR cost IS NULL
    UNION ALL
    SELECT ingest_ts, 'cobilling' FROM billable
     WHERE cobilling IS NULL OR default_contract IS NULL OR cost IS NULL
    UNION ALL
    SELECT ingest_ts, 'identifier' FROM billable
     WHERE origin_center_id IS NULL OR service_plan_id IS NULL OR cost IS NULL))
GROUP BY ALL
"""

CLIENT_MONTH_INVOICE_SQL = ROLLUPS_CTE + """
SELECT client_id, CAST(date_trunc('month', call_date) AS DATE) AS month, sum(quantity)::BIGINT AS calls,
       sum(duration)::BIGINT AS duration, CAST(sum(cost) AS DECIMAL(28,6)) AS cost,
       CAST(ceil(sum(cost) * 10000) * 0.0001 AS DECIMAL(28,4)) AS cost_display
FROM r_plan GROUP BY ALL
"""

# Totals of a feed whose calls were then deleted or priced again by range.
CORRECTED_TOTALS_SQL = CLIENT_PRICED_CTE.replace("billable AS (", """corrected AS (
  SELECT c.* REPLACE (CASE WHEN EXISTS (
      SELECT 1 FROM range_requests r WHERE r.action = 'rerate' AND r.client_id = c.client_id
        AND c.call_date >= r.begin_date AND c.call_date < r.end_date)
    THEN CAST(c.duration * coalesce(p.revised_rate, p.rate_per_second) AS DECIMAL(28,6)) ELSE c.cost END AS cost)
  FROM calls c LEFT JOIN price_list p ON p.client_id = c.client_id AND p.prefix = left(c.dialed_number, 2)
  WHERE NOT EXISTS (
      SELECT 1 FROM range_requests r WHERE r.action = 'delete' AND r.client_id = c.client_id
        AND c.call_date >= r.begin_date AND c.call_date < r.end_date)
),
billable AS (""").replace("FROM calls WHERE status_id = 1", "FROM corrected WHERE status_id = 1") + ROLLUPS_OF_BILLABLE + """
SELECT rollup, rollup_key, duration, cost, quantity FROM all_rollups
"""

# Rows and cost of every stored table by day.
STORE_CONTENTS_SQL = CLIENT_PRICED_CTE + ROLLUPS_OF_BILLABLE + """,
arrivals AS (SELECT seq, CAST(timezone('UTC', ingest_ts) AS DATE) AS day FROM deliveries),
rejects AS (
  SELECT seq FROM billable WHERE service_plan_id IS NULL OR cost IS NULL
  UNION ALL SELECT seq FROM billable WHERE supplier_id IS NULL OR service_plan_id IS NULL OR cost IS NULL
  UNION ALL SELECT seq FROM billable WHERE center_id IS NULL OR cost IS NULL
  UNION ALL SELECT seq FROM billable WHERE cobilling IS NULL OR default_contract IS NULL OR cost IS NULL
  UNION ALL SELECT seq FROM billable WHERE origin_center_id IS NULL OR service_plan_id IS NULL OR cost IS NULL
),
contents AS (
  SELECT 'archive' AS table_name, day, NULL AS cost
  FROM (SELECT min(seq) AS seq FROM deliveries WHERE value IS NOT NULL GROUP BY value) JOIN arrivals USING (seq)
  UNION ALL SELECT 'calls', call_date, cost FROM calls
  UNION ALL SELECT 'errors', day, NULL FROM (
    SELECT seq FROM billed WHERE bill_reason IS NOT NULL UNION ALL SELECT seq FROM rejects) JOIN arrivals USING (seq)
  UNION ALL SELECT rollup, call_date, cost FROM all_rollups
)
SELECT table_name, day, count(*) AS row_count, CAST(sum(cost) AS DECIMAL(28,6)) AS cost FROM contents GROUP BY ALL
"""
