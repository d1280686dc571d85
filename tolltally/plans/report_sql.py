"""Reference SQL (DuckDB dialect) for the reports on stored calls; see billing_sql."""

from __future__ import annotations

from tolltally.plans.billing_sql import CLIENT_PRICED_CTE, RATED_FEED_CTE

# Counts the calls in progress at every moment at which one starts.
ROUTE_PEAK_LOAD_SQL = CLIENT_PRICED_CTE + """,
parts AS (
  SELECT collect_center_id, route_out, CAST(d.day AS DATE) AS day,
    greatest(epoch(start_ts), epoch(d.day)) AS s, least(epoch(start_ts) + duration, epoch(d.day) + 86400) AS e
  FROM calls, LATERAL (SELECT unnest(generate_series(
      CAST(call_date AS TIMESTAMP), to_timestamp(epoch(start_ts) + duration - 1) AT TIME ZONE 'UTC', INTERVAL 1 DAY)) AS day) d
  WHERE duration > 0
),
moments AS (
  SELECT a.collect_center_id, a.route_out, a.day, a.s, count(*) AS n
  FROM (SELECT DISTINCT collect_center_id, route_out, day, s FROM parts) a JOIN parts b
    ON a.collect_center_id = b.collect_center_id AND a.route_out = b.route_out AND a.day = b.day AND b.s <= a.s AND a.s < b.e
  GROUP BY ALL
),
uncovered AS (
  SELECT *, greatest(s, coalesce(max(e) OVER (PARTITION BY collect_center_id, route_out, day ORDER BY s, e
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS from_s
  FROM parts
),
busy AS (SELECT collect_center_id, route_out, day, sum(greatest(0, e - from_s)) AS busy FROM uncovered GROUP BY ALL)
SELECT collect_center_id, route_out, day, max(n) AS peak_calls, to_timestamp(min_by(s, -n * 100000000000 + s)) AS peak_ts,
  CAST(any_value(busy) AS BIGINT) AS busy_seconds
FROM moments JOIN busy USING (collect_center_id, route_out, day) GROUP BY ALL
"""

DOUBLE_BILLED_CALLS_SQL = CLIENT_PRICED_CTE + """
SELECT min(seq) AS first_seq, client_id, call_date, count(*) AS calls, min(duration), max(duration),
  CAST(sum(cost) AS DECIMAL(28,6)) AS cost, CAST(sum(cost) - max(cost) AS DECIMAL(28,6)) AS excess_cost
FROM billable
GROUP BY client_id, call_date, start_ts, origin_center_id, extension, password, company_id, collect_center_id, dialed_number,
  route_in, route_out, trunk_in, trunk_out
HAVING count(*) > 1
"""

SUPPLIER_DAILY_SHARE_SQL = CLIENT_PRICED_CTE + """,
counted AS (SELECT * FROM billable WHERE supplier_id IS NOT NULL AND service_plan_id IS NOT NULL AND cost IS NOT NULL),
clients AS (SELECT client_id, call_date, sum(cost) AS client_cost FROM counted GROUP BY ALL)
SELECT client_id, call_date, supplier_id, CAST(sum(cost) AS DECIMAL(28,6)) AS cost,
  CAST(coalesce(sum(cost) FILTER (cobilling), 0) AS DECIMAL(28,6)) AS cobilled_cost, CAST(any_value(client_cost) AS DECIMAL(28,6)) AS client_cost,
  CASE WHEN any_value(client_cost) <> 0 THEN CAST(sum(cost) AS DOUBLE) / CAST(any_value(client_cost) AS DOUBLE) END AS share
FROM counted JOIN clients USING (client_id, call_date) GROUP BY client_id, call_date, supplier_id
"""

COLLECTOR_SILENCES_SQL = """
WITH deliveries AS (SELECT DISTINCT seq, key, epoch_us(ingest_ts) AS t FROM messages WHERE key IS NOT NULL),
followed AS (SELECT key, seq, t, lead(t) OVER (PARTITION BY key ORDER BY t, seq) AS next FROM deliveries),
gaps AS (SELECT *, coalesce(next, (SELECT epoch_us(max(ingest_ts)) FROM messages)) - t AS gap FROM followed),
usual AS (SELECT key, sum(gap) AS total, count(*) AS n FROM gaps GROUP BY key)
SELECT key, make_timestamptz(t) AS silent_from, make_timestamptz(next) AS silent_to, total / n / 1000000 AS usual_seconds
FROM gaps JOIN usual USING (key) WHERE gap * n > 5 * total
"""

CLIENT_LIMIT_ALERTS_SQL = RATED_FEED_CTE + """,
entries AS (
  SELECT seq, regexp_extract(value, '^CACHE:client:(0|[1-9][0-9]*):limits;', 1) AS client, substr(value, instr(value, ';') + 1) AS json
  FROM deliveries WHERE regexp_matches(value, '^CACHE:client:(0|[1-9][0-9]*):limits;')
),
limits AS (
  SELECT CAST(client AS INTEGER) AS client_id, seq,
    CASE WHEN json_valid(json) AND json_type(json, '$.limit') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(json, '$.limit') AS BIGINT) END AS limit_seconds
  FROM entries
),
totals AS (
  SELECT client_id, CAST(date_trunc('month', call_date) AS DATE) AS month, seq,
    CAST(sum(duration) OVER (PARTITION BY client_id, date_trunc('month', call_date) ORDER BY seq) AS BIGINT) AS total_duration
  FROM calls
),
over_limit AS (
  SELECT t.*, l.limit_seconds FROM totals t ASOF JOIN limits l ON t.client_id = l.client_id AND t.seq > l.seq
  WHERE t.total_duration > l.limit_seconds
)
SELECT client_id, month, seq, total_duration, limit_seconds FROM over_limit
QUALIFY row_number() OVER (PARTITION BY client_id, month ORDER BY seq) = 1
"""

PRICE_LIST_COMPARISON_SQL = RATED_FEED_CTE + """
SELECT c.client_id, l.client_id AS list_client_id, count(*) FILTER (p.status_id = 1) AS billed_calls,
  count(*) FILTER (p.prefix IS NULL) AS unpriced_calls,
  CAST(coalesce(sum(c.duration * p.rate_per_second) FILTER (p.status_id = 1), 0) AS DECIMAL(28,6)) AS cost
FROM calls c CROSS JOIN (SELECT DISTINCT client_id FROM price_list) l
LEFT JOIN price_list p ON p.client_id = l.client_id AND p.prefix = left(c.dialed_number, 2)
GROUP BY ALL
"""

TOTALS_CHANGE_LOG_SQL = CLIENT_PRICED_CTE + """,
arrivals AS (SELECT call_key, CAST(timezone('UTC', min(ingest_ts)) AS DATE) AS arrival_date FROM rated WHERE call_key IS NOT NULL GROUP BY call_key),
counted AS (
  SELECT arrival_date, client_id, call_date, service_plan_id, duration, cost FROM billable JOIN arrivals USING (call_key)
  WHERE service_plan_id IS NOT NULL AND cost IS NOT NULL
),
changed AS (SELECT DISTINCT arrival_date, client_id, call_date, service_plan_id FROM counted)
SELECT d.arrival_date, client_id, call_date, service_plan_id,
  CAST(coalesce(sum(duration) FILTER (c.arrival_date < d.arrival_date), 0) AS BIGINT) AS previous_duration,
  CAST(coalesce(sum(cost) FILTER (c.arrival_date < d.arrival_date), 0) AS DECIMAL(28,6)) AS previous_cost,
  count(*) FILTER (c.arrival_date < d.arrival_date) AS previous_quantity,
  CAST(sum(duration) AS BIGINT) AS duration, CAST(sum(cost) AS DECIMAL(28,6)) AS cost, count(*) AS quantity
FROM changed d JOIN counted c USING (client_id, call_date, service_plan_id)
WHERE c.arrival_date <= d.arrival_date GROUP BY ALL
"""
