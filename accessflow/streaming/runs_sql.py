"""Reference SQL (DuckDB dialect) for the streaming jobs, read as one finished stream.

A stream's result after all records have arrived is a plain query over the stored
records table ``messages``; these constants state it independently of Spark.
"""

from accessflow.plans.jobs_sql import ACCESS_LOG_COLUMNS, FAMILY_CASE, PICKS, USER_SESSIONS, decoded_lines, tokens_of

BATCH_START = "to_timestamp(floor(epoch(timestamp) / 2) * 2)"

STREAM_TOPIC_SUBSCRIPTION = """
SELECT topic, partition, "offset", timestamp, key, value FROM messages WHERE topic IN ('accesslog', 'alerts')
"""

_ACCESS_WORDS = f"""
SELECT {BATCH_START} AS batch_start, unnest({tokens_of("value")}) AS word
FROM messages WHERE topic = 'accesslog' AND value IS NOT NULL
"""

STREAM_BATCH_WORD_COUNTS = f"SELECT batch_start, word, count(*)::bigint AS count FROM ({_ACCESS_WORDS}) GROUP BY ALL"

STREAM_LATEST_WORD_COUNTS = f"""
SELECT word, arg_max(count, batch_start) AS count, max(batch_start) AS batch_start
FROM ({STREAM_BATCH_WORD_COUNTS}) GROUP BY ALL
"""

STREAM_TOTAL_WORD_COUNTS = f"SELECT word, count(*)::bigint AS count FROM ({_ACCESS_WORDS}) GROUP BY ALL"

STREAM_TOPIC_WORD_COUNTS = f"""
SELECT topic, word, count(*)::bigint AS count
FROM (SELECT topic, unnest({tokens_of("value")}) AS word FROM messages WHERE value IS NOT NULL) GROUP BY ALL
"""

STREAM_WINDOWED_WORD_COUNTS = f"""
SELECT window_start, word, count(*)::bigint AS count
FROM (SELECT to_timestamp(floor(epoch(timestamp) / 60) * 60) AS window_start, unnest({tokens_of("value")}) AS word
      FROM messages WHERE topic = 'feedback' AND value IS NOT NULL)
GROUP BY ALL
"""

STREAM_BATCH_SUBSTRING_COUNTS = f"""
SELECT {BATCH_START} AS batch_start, count(value)::bigint AS messages,
       count(*) FILTER (WHERE contains(value, 'a'))::bigint AS with_a,
       count(*) FILTER (WHERE contains(value, 'b'))::bigint AS with_b
FROM messages GROUP BY ALL
"""

RECORD_IDENTITY = "record_topic || chr(31) || partition::varchar || chr(31) || \"offset\"::varchar"
_ACCESS_RECORDS = (
    "(SELECT topic AS record_topic, partition, \"offset\", value FROM messages "
    "WHERE topic = 'accesslog' AND value IS NOT NULL)"
)
DECODED_ACCESS_RECORDS = decoded_lines(_ACCESS_RECORDS, RECORD_IDENTITY)
LOADED_ACCESS_RECORDS = f"SELECT {ACCESS_LOG_COLUMNS} FROM ({DECODED_ACCESS_RECORDS}) WHERE reason IS NULL"

STREAM_ACCESS_LOG_INGEST = LOADED_ACCESS_RECORDS

STREAM_ACCESS_LOG_COMPACTION = LOADED_ACCESS_RECORDS

STREAM_LOG_REJECTS = f"""
SELECT record_topic AS topic, partition, "offset", value, reason
FROM ({DECODED_ACCESS_RECORDS}) WHERE reason IS NOT NULL
"""

STREAM_HOURLY_REQUEST_COUNTS = f"""
SELECT year, month, day, hour, count(*)::bigint AS requests FROM ({LOADED_ACCESS_RECORDS}) GROUP BY ALL
"""

STREAM_HOURLY_LATENCY_PERCENTILES = f"""
SELECT year, month, day, hour,
       {PICKS}
FROM (SELECT year, month, day, hour, list_sort(list(latency)) AS l FROM ({LOADED_ACCESS_RECORDS}) GROUP BY ALL)
"""

STREAM_USER_AGENT_HOURLY = f"""
SELECT year, month, day, hour, 'All' AS family, count(*)::bigint AS requests FROM ({LOADED_ACCESS_RECORDS}) GROUP BY ALL
UNION ALL
SELECT year, month, day, hour, family, count(*)::bigint AS requests
FROM (SELECT *, {FAMILY_CASE} AS family FROM ({LOADED_ACCESS_RECORDS})) WHERE family IS NOT NULL GROUP BY ALL
"""

STREAM_ERROR_RATE_ALERTS = f"""
SELECT window_start, path, count(*)::bigint AS requests,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599)::bigint AS errors, errors / requests AS share
FROM (SELECT to_timestamp(floor(epoch(d.time) / 600) * 600) AS window_start, d.path, d.status, m.timestamp AS appended
      FROM ({DECODED_ACCESS_RECORDS}) d
      JOIN messages m ON m.topic = d.record_topic AND m.partition = d.partition AND m."offset" = d."offset"
      WHERE d.reason IS NULL AND d.time IS NOT NULL)
WHERE appended < window_start + INTERVAL 40 MINUTE
  AND window_start + INTERVAL 40 MINUTE <= (SELECT max(timestamp) FROM messages WHERE topic = 'accesslog')
GROUP BY window_start, path HAVING share > 0.05
"""

STREAM_READ_PROGRESS = """
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*)::bigint AS records,
       max("offset") - min("offset") + 1 - count(*) AS missing, arg_max(timestamp, "offset") AS last_timestamp
FROM messages GROUP BY ALL
"""

STREAM_RESEND_DEDUP = """
SELECT topic, partition, "offset", timestamp, key, value FROM messages
WHERE topic = 'accesslog' AND value IS NOT NULL
QUALIFY coalesce(timestamp - max(timestamp) OVER (
    PARTITION BY partition, key, value ORDER BY "offset" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) > INTERVAL 1 MINUTE, true)
"""

STREAM_ALERT_CONTEXT = f"""
WITH a AS (
  SELECT DISTINCT partition, "offset", timestamp, value FROM messages
  WHERE topic = 'alerts' AND value IS NOT NULL AND timestamp + INTERVAL 30 MINUTE <= (
    SELECT min(newest) FROM (SELECT max(timestamp) AS newest FROM messages WHERE topic IN ('alerts', 'accesslog') GROUP BY topic))),
r AS (
  SELECT d.time, d.path, (d.status BETWEEN 500 AND 599)::int AS error, m.timestamp AS appended
  FROM ({DECODED_ACCESS_RECORDS}) d
  JOIN (SELECT DISTINCT * FROM messages) m ON m.topic = d.record_topic AND m.partition = d.partition AND m."offset" = d."offset"
  WHERE d.reason IS NULL AND d.time IS NOT NULL),
by_path AS (
  SELECT a.partition, a."offset", r.path, count(*) AS requests, sum(r.error) AS errors
  FROM a JOIN r ON r.time >= a.timestamp - INTERVAL 5 MINUTE AND r.time < a.timestamp AND r.appended < a.timestamp + INTERVAL 30 MINUTE
  GROUP BY ALL),
worst AS (
  SELECT partition, "offset", path FROM by_path WHERE path IS NOT NULL AND errors > 0
  QUALIFY row_number() OVER (PARTITION BY partition, "offset" ORDER BY errors DESC, path) = 1)
SELECT a.partition, a."offset", a.timestamp, a.value, coalesce(sum(b.requests), 0)::bigint AS requests,
       coalesce(sum(b.errors), 0)::bigint AS errors, any_value(w.path) AS worst_path
FROM a LEFT JOIN by_path b USING (partition, "offset") LEFT JOIN worst w USING (partition, "offset") GROUP BY ALL
"""

STREAM_USER_SESSIONS = f"WITH access_log AS ({LOADED_ACCESS_RECORDS}) SELECT * FROM ({USER_SESSIONS})"
