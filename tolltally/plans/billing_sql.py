"""Reference SQL (DuckDB dialect) stating what the billing jobs return.

Each constant is a complete query over the input tables registered as views
under their own names (messages, centers, tariffs, ...). The test suite runs
them in DuckDB and compares with the Spark jobs. They are written for
clarity, not speed, and are not used by the jobs themselves.
"""

from __future__ import annotations

from tolltally.schemas import TICKET_FIELDS

_FIELD_LIST = ",\n    ".join(
    f"CASE WHEN len(parts) = 22 THEN parts[{i + 1}] END AS {name}"
    for i, name in enumerate(TICKET_FIELDS))

# Distinct deliveries, decoded fields, rating and call keys, one row per seq.
RATED_FEED_CTE = rf"""
WITH deliveries AS (
  SELECT DISTINCT seq, key, value, ingest_ts FROM messages
),
decoded AS (
  SELECT seq, key, value AS message, ingest_ts,
    string_split(regexp_replace(regexp_replace(regexp_replace(value, 'TICKET:', ''),
        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ';+$', ''), ';') AS parts
  FROM deliveries
),
fields AS (
  SELECT seq, key, message, ingest_ts, coalesce(len(parts) = 22, false) AS ok,
    {_FIELD_LIST}
  FROM decoded
),
parsed AS (
  SELECT *,
    CASE WHEN ok AND regexp_full_match(date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
         THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END AS p_date,
    CASE WHEN ok AND regexp_full_match(start_time, '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
          AND CAST(split_part(start_time, ':', 1) AS INTEGER) < 24
          AND CAST(split_part(start_time, ':', 2) AS INTEGER) < 60
          AND CAST(split_part(start_time, ':', 3) AS INTEGER) < 60
         THEN CAST(split_part(start_time, ':', 1) AS INTEGER) * 3600
            + CAST(split_part(start_time, ':', 2) AS INTEGER) * 60
            + CAST(split_part(start_time, ':', 3) AS INTEGER) END AS p_secs,
    CASE WHEN ok AND regexp_full_match(duration, '[0-9]+') THEN TRY_CAST(duration AS INTEGER) END AS p_dur,
    CASE WHEN ok AND regexp_full_match(ticket_center, '[0-9]+') THEN TRY_CAST(ticket_center AS BIGINT) END AS p_cc
  FROM fields
),
checked AS (
  SELECT *, ok AND p_date IS NOT NULL AND p_secs IS NOT NULL AND p_dur IS NOT NULL
            AND p_cc IS NOT NULL AS p_ok
  FROM parsed
),
joined AS (
  SELECT k.*, c.collect_center_id AS c_cc, c.client_id AS c_client, c.company_id AS c_company,
    c.origin_center_id AS c_origin, c.center_id AS c_center,
    t1.tariff_id AS t1_id, t1.supplier_id AS t1_sup, t1.service_plan_id AS t1_plan,
    t1.status_id AS t1_status, t1.cobilling AS t1_cob, t1.rate_per_second AS t1_rate,
    t2.tariff_id AS t2_id, t2.supplier_id AS t2_sup, t2.service_plan_id AS t2_plan,
    t2.status_id AS t2_status, t2.cobilling AS t2_cob, t2.rate_per_second AS t2_rate
  FROM checked k
  LEFT JOIN centers c ON k.p_ok AND c.collect_center_id = k.p_cc
  LEFT JOIN tariffs t1 ON t1.client_id = c.client_id AND t1.prefix = left(k.dialed_number, 2)
  LEFT JOIN tariffs t2 ON t2.client_id IS NULL AND c.collect_center_id IS NOT NULL
                       AND t2.prefix = left(k.dialed_number, 2)
),
reasoned AS (
  SELECT *, CASE WHEN NOT ok THEN 'Ticket decoding fail'
                 WHEN NOT p_ok THEN 'Call decoding fail'
                 WHEN c_cc IS NULL THEN 'Null Call' END AS reason
  FROM joined
),
rated AS (
  SELECT seq, key, message, ingest_ts, ok, reason,
    CASE WHEN reason IS NULL THEN c_client END AS client_id,
    CASE WHEN reason IS NULL THEN p_date END AS call_date,
    CASE WHEN reason IS NULL THEN timezone('UTC', CAST(p_date AS TIMESTAMP) + to_seconds(p_secs)) END AS start_ts,
    CASE WHEN reason IS NULL THEN c_origin END AS origin_center_id,
    CASE WHEN reason IS NULL THEN c_company END AS company_id,
    CASE WHEN reason IS NULL THEN c_cc END AS collect_center_id,
    CASE WHEN reason IS NULL THEN c_center END AS center_id,
    CASE WHEN reason IS NULL THEN extension END AS extension,
    CASE WHEN reason IS NULL THEN password END AS password,
    CASE WHEN reason IS NULL THEN dialed_number END AS dialed_number,
    CASE WHEN reason IS NULL THEN route_in END AS route_in,
    CASE WHEN reason IS NULL THEN route_out END AS route_out,
    CASE WHEN reason IS NULL THEN trunk_in END AS trunk_in,
    CASE WHEN reason IS NULL THEN trunk_out END AS trunk_out,
    CASE WHEN reason IS NULL THEN p_dur END AS duration,
    CASE WHEN reason IS NULL THEN
      CASE WHEN t1_id IS NOT NULL THEN t1_status WHEN t2_id IS NOT NULL THEN t2_status ELSE 2 END
    END AS status_id,
    CASE WHEN reason IS NULL THEN CASE WHEN t1_id IS NOT NULL THEN t1_sup WHEN t2_id IS NOT NULL THEN t2_sup END END AS supplier_id,
    CASE WHEN reason IS NULL THEN CASE WHEN t1_id IS NOT NULL THEN t1_plan WHEN t2_id IS NOT NULL THEN t2_plan END END AS service_plan_id,
    CASE WHEN reason IS NULL THEN CASE WHEN t1_id IS NOT NULL THEN t1_cob WHEN t2_id IS NOT NULL THEN t2_cob END END AS cobilling,
    CASE WHEN reason IS NULL THEN CASE WHEN t1_id IS NOT NULL THEN false WHEN t2_id IS NOT NULL THEN true END END AS default_contract,
    CASE WHEN reason IS NULL THEN CAST(CAST(p_dur AS DECIMAL(10,0)) *
      CASE WHEN t1_id IS NOT NULL THEN t1_rate WHEN t2_id IS NOT NULL THEN t2_rate END AS DECIMAL(28,6)) END AS cost,
    CASE WHEN reason IS NULL THEN concat_ws('|',
      coalesce(CAST(c_client AS VARCHAR), 'null'), strftime(p_date, '%Y%m%d'),
      coalesce(CAST(c_origin AS VARCHAR), 'null'), coalesce(extension, 'null'),
      coalesce(password, 'null'), coalesce(CAST(c_company AS VARCHAR), 'null'),
      coalesce(CAST(c_cc AS VARCHAR), 'null'),
      lpad(CAST(p_secs // 3600 AS VARCHAR), 2, '0') || lpad(CAST((p_secs % 3600) // 60 AS VARCHAR), 2, '0')
        || lpad(CAST(p_secs % 60 AS VARCHAR), 2, '0'),
      coalesce(dialed_number, 'null'), coalesce(route_in, 'null'), coalesce(route_out, 'null'),
      coalesce(trunk_in, 'null'), coalesce(trunk_out, 'null'), CAST(p_dur AS VARCHAR)) END AS call_key
  FROM reasoned
),
firsts AS (
  SELECT call_key, min(seq) AS first_seq FROM rated WHERE call_key IS NOT NULL GROUP BY call_key
),
classified AS (
  SELECT r.*, f.first_seq,
    CASE WHEN r.reason IS NOT NULL THEN r.reason
         WHEN r.seq = f.first_seq THEN 'new' ELSE 'Call already exists' END AS outcome
  FROM rated r LEFT JOIN firsts f ON r.call_key = f.call_key
  WHERE r.message IS NOT NULL
),
billed AS (
  SELECT *, CASE WHEN outcome = 'new' AND status_id IS NULL THEN 'Failled to get Call status'
                 WHEN outcome = 'new' THEN NULL ELSE outcome END AS bill_reason
  FROM classified
),
calls AS (
  SELECT call_key, seq, message, client_id, call_date, start_ts, origin_center_id, company_id,
    collect_center_id, center_id, extension, password, dialed_number, route_in, route_out,
    trunk_in, trunk_out, duration, status_id, supplier_id, service_plan_id, cobilling,
    default_contract, cost, ingest_ts
  FROM classified WHERE outcome = 'new'
),
billable AS (
  SELECT *, CASE WHEN password IS NOT NULL AND length(password) > 0 THEN 'PASSWORD' ELSE 'EXTENSION' END AS identifier_type,
            CASE WHEN password IS NOT NULL AND length(password) > 0 THEN password ELSE extension END AS identifier
  FROM calls WHERE status_id = 1
)
"""

# The same with prices from price_list, which has a row per client and prefix
# that says itself whether the default contract sets the price.
CLIENT_PRICED_CTE = (
    RATED_FEED_CTE
    .replace("WITH deliveries AS", """
WITH tariffs AS (
  SELECT 0 AS tariff_id, CAST(client_id AS INTEGER) AS client_id, prefix, supplier_id, service_plan_id, status_id,
    cobilling, default_contract, rate_per_second
  FROM price_list
),
deliveries AS""")
    .replace("t1.tariff_id AS t1_id,", "t1.tariff_id AS t1_id, t1.default_contract AS t1_default,")
    .replace("WHEN t1_id IS NOT NULL THEN false", "WHEN t1_id IS NOT NULL THEN t1_default"))

# Records, and apart from them each line of those with several, all rated in one pass.
# seq is made of the record's seq and, from 1, the line.
MULTI_TICKET_RECOVERY_SQL = CLIENT_PRICED_CTE.replace("SELECT DISTINCT seq, key, value, ingest_ts FROM messages", r"""
  WITH texts AS (
    SELECT seq, partition_key AS key, arrival_ts AS ingest_ts, regexp_replace(coalesce(try(decode(data)),
        array_to_string(list_transform(regexp_extract_all(hex(data), '..'), lambda x: chr(CAST('0x' || x AS INTEGER))), '')),
      '(^|[\n\f])[\x00-\x09\x0B\x0D-\x20]*\|', '\1', 'g') AS value
    FROM payloads
  )
  SELECT seq * 1000000 AS seq, key, value, ingest_ts FROM texts
  UNION ALL
  SELECT seq * 1000000 + unnest(range(1, len(string_split(value, chr(10))) + 1)), key, unnest(string_split(value, chr(10))), ingest_ts
  FROM texts WHERE contains(value, chr(10))
""") + """,
whole AS (SELECT seq // 1000000 AS record, * FROM rated WHERE seq % 1000000 = 0),
lines AS (
  SELECT l.*, w.record FROM rated l JOIN whole w ON l.seq // 1000000 = w.record
  WHERE l.seq % 1000000 > 0 AND w.reason = 'Ticket decoding fail'
)
SELECT record AS seq, CAST(seq % 1000000 - 1 AS INTEGER) AS line_no, call_key,
  CASE WHEN reason IS NOT NULL THEN reason
       WHEN call_key IN (SELECT call_key FROM whole WHERE call_key IS NOT NULL)
         OR seq > min(seq) OVER (PARTITION BY call_key) THEN 'Call already exists'
       WHEN status_id IS NULL THEN 'Failled to get Call status' END AS reason
FROM lines
"""

MESSAGE_ROUTING_SQL = RATED_FEED_CTE + """
SELECT seq, CASE WHEN starts_with(value, 'TICKET:') THEN 'ticket'
                 WHEN starts_with(value, 'CACHE:') THEN 'cache' ELSE 'unknown' END AS kind
FROM deliveries
"""

ROUTE_TICKETS_SQL = RATED_FEED_CTE + """
SELECT seq, key, value, ingest_ts FROM deliveries WHERE starts_with(value, 'TICKET:')
"""

ROUTE_CACHE_SQL = RATED_FEED_CTE + """
SELECT seq, key, value, ingest_ts FROM deliveries WHERE starts_with(value, 'CACHE:')
"""

ROUTE_UNKNOWN_SQL = RATED_FEED_CTE + """
SELECT seq, ingest_ts AS error_ts, 'Unknown error' AS reason, value AS message
FROM deliveries
WHERE NOT coalesce(starts_with(value, 'TICKET:') OR starts_with(value, 'CACHE:'), false)
"""

TICKET_DECODE_SQL = RATED_FEED_CTE + f"""
SELECT seq, message, ok, {", ".join(TICKET_FIELDS)} FROM fields
"""

RATE_TICKETS_SQL = RATED_FEED_CTE + """
SELECT seq, reason, client_id, call_date, start_ts, origin_center_id, company_id, collect_center_id,
  center_id, extension, password, dialed_number, route_in, route_out, trunk_in, trunk_out, duration,
  status_id, supplier_id, service_plan_id, cobilling, default_contract, cost
FROM rated WHERE ok
"""

CALL_KEY_SQL = RATED_FEED_CTE + """
SELECT seq, call_key FROM rated WHERE call_key IS NOT NULL
"""

HISTORY_DEDUP_SQL = RATED_FEED_CTE + """
SELECT r.seq, r.call_key, r.seq = f.first_seq AS is_new, f.first_seq
FROM rated r JOIN firsts f ON r.call_key = f.call_key
"""

CLASSIFY_NEW_SQL = RATED_FEED_CTE + """
SELECT seq, outcome, CASE WHEN outcome IN ('new', 'Call already exists') THEN call_key END AS call_key
FROM classified
"""

CLASSIFY_ALL_SQL = RATED_FEED_CTE + """
SELECT seq, CASE WHEN reason IS NULL THEN 'call' ELSE reason END AS outcome, call_key
FROM classified
"""

CALL_BILLING_SQL = RATED_FEED_CTE + """
SELECT seq, CASE WHEN outcome IN ('new', 'Call already exists') THEN call_key END AS call_key,
       bill_reason AS reason
FROM billed
"""

STORED_CALLS_SQL = RATED_FEED_CTE + """
SELECT call_key, seq, message, client_id, call_date, start_ts, origin_center_id, company_id,
  collect_center_id, center_id, extension, password, dialed_number, route_in, route_out,
  trunk_in, trunk_out, duration, status_id, supplier_id, service_plan_id, cobilling,
  default_contract, cost
FROM calls
"""

ERROR_TABLE_SQL = RATED_FEED_CTE + """
SELECT seq, ingest_ts AS error_ts, bill_reason AS reason, message FROM billed WHERE bill_reason IS NOT NULL
"""

BILLABLE_CALLS_SQL = RATED_FEED_CTE + """
SELECT call_key, seq, message, client_id, call_date, start_ts, origin_center_id, company_id,
  collect_center_id, center_id, extension, password, dialed_number, route_in, route_out,
  trunk_in, trunk_out, duration, status_id, supplier_id, service_plan_id, cobilling,
  default_contract, cost
FROM calls WHERE status_id = 1
"""

CALLER_IDENTITY_SQL = RATED_FEED_CTE + """
SELECT call_key,
  CASE WHEN password IS NOT NULL AND length(password) > 0 THEN 'PASSWORD' ELSE 'EXTENSION' END AS identifier_type,
  CASE WHEN password IS NOT NULL AND length(password) > 0 THEN password ELSE extension END AS identifier
FROM calls
"""

OUTCOME_COUNTS_SQL = RATED_FEED_CTE + """
SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS ingest_date, outcome, count(*) AS messages
FROM classified GROUP BY ALL
"""

LATE_ARRIVALS_SQL = RATED_FEED_CTE + """
SELECT ingest_date, days_late, count(*) AS calls, sum(duration) AS duration FROM (
  SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS ingest_date,
         CAST(CAST(timezone('UTC', ingest_ts) AS DATE) - call_date AS INTEGER) AS days_late, duration
  FROM calls) WHERE days_late >= 1 GROUP BY ALL
"""

REPEAT_CALLS_SQL = RATED_FEED_CTE + """
SELECT call_key, count(*) AS deliveries, min(seq) AS first_seq, max(seq) AS last_seq
FROM rated WHERE call_key IS NOT NULL GROUP BY call_key HAVING count(*) >= 2
"""

UNBILLED_CALLS_SQL = RATED_FEED_CTE + """
SELECT client_id, left(dialed_number, 2) AS prefix, status_id, count(*) AS calls, sum(duration) AS duration
FROM calls WHERE status_id IS NULL OR status_id <> 1 GROUP BY ALL
"""

RECORD_PAIRS_SQL = "SELECT key, value AS account FROM messages"

COLLECTOR_VOLUME_SQL = RATED_FEED_CTE + """
SELECT key AS sender_key, CAST(timezone('UTC', ingest_ts) AS DATE) AS ingest_date, count(*) AS deliveries,
  count(*) FILTER (WHERE starts_with(message, 'TICKET:')) AS tickets,
  count(*) FILTER (WHERE outcome = 'new') AS calls,
  count(*) FILTER (WHERE outcome = 'Call already exists') AS repeats,
  count(*) FILTER (WHERE outcome NOT IN ('new', 'Call already exists')) AS failures
FROM classified GROUP BY ALL
"""

TARIFF_COVERAGE_SQL = RATED_FEED_CTE + """
SELECT client_id, left(dialed_number, 2) AS prefix, count(*) AS calls, sum(duration) AS duration
FROM calls WHERE default_contract IS NULL GROUP BY ALL
"""
