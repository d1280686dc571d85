"""Reference SQL (DuckDB dialect) for the keyed-table jobs; see billing_sql."""

from __future__ import annotations


RAW_ARCHIVE_SQL = """
SELECT value, arg_min(seq, seq) AS seq, arg_min(ingest_ts, seq) AS ingest_ts
FROM messages WHERE value IS NOT NULL GROUP BY value
"""

BULK_ARCHIVE_SQL = """
SELECT value, arg_min(seq, seq) AS seq, arg_min(ingest_ts, seq) AS ingest_ts
FROM messages WHERE value IS NOT NULL AND value <> '' GROUP BY value
"""

CACHE_ENTRIES_CTE = """
WITH entries AS (
  SELECT substr(body, 1, strpos(body, ';') - 1) AS key, substr(body, strpos(body, ';') + 1) AS json, seq
  FROM (SELECT DISTINCT seq, substr(value, 7) AS body FROM messages WHERE starts_with(value, 'CACHE:'))
  WHERE strpos(body, ';') > 0
),
cache AS (
  SELECT key, arg_max(json, seq) AS json, max(seq) AS seq FROM entries GROUP BY key
)
"""

CACHE_UPSERT_SQL = CACHE_ENTRIES_CTE + "SELECT key, json, seq FROM cache"
CACHE_SCAN_SQL = CACHE_ENTRIES_CTE + "SELECT key, json FROM cache"

KEYED_LOOKUP_SQL = CACHE_ENTRIES_CTE + """
SELECT c.collect_center_id, 'center:' || CAST(c.collect_center_id AS VARCHAR) AS lookup_key,
       k.key IS NOT NULL AS found, k.json
FROM centers c LEFT JOIN cache k ON k.key = 'center:' || CAST(c.collect_center_id AS VARCHAR)
"""

ACCOUNT_DECODE_SQL = """
SELECT file_name, line_no, line AS key, string_split(line, ';')[1] AS bank,
       string_split(line, ';')[2] AS account_name
FROM drop_lines WHERE len(string_split(line, ';')) >= 2
"""

ACCOUNT_UPSERT_SQL = """
SELECT key, arg_max(bank, (file_name, line_no)) AS bank, arg_max(account_name, (file_name, line_no)) AS account_name
FROM (SELECT file_name, line_no, line AS key, string_split(line, ';')[1] AS bank,
             string_split(line, ';')[2] AS account_name
      FROM drop_lines WHERE len(string_split(line, ';')) >= 2)
GROUP BY key
"""

PUBLISH_LINES_SQL = """
SELECT n, 'record_' || CAST(n % 5 AS VARCHAR) AS partition_key, n // 100 AS request_no, line FROM (
  SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS n, line FROM drop_lines)
"""

SQL_COUNT_SQL = "SELECT count(*) AS n FROM messages"

REFERENCE_DATA_CHECK_SQL = """
SELECT 'centers' AS table_name, CAST(collect_center_id AS VARCHAR) AS key_text, count(*) AS copies
FROM centers GROUP BY collect_center_id HAVING count(*) >= 2
UNION ALL
SELECT 'tariffs', coalesce(CAST(client_id AS VARCHAR), 'default') || '|' || coalesce(prefix, 'null'), count(*)
FROM tariffs GROUP BY client_id, prefix HAVING count(*) >= 2
"""

