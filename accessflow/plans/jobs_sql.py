"""Reference SQL (DuckDB dialect) stating what each exactly-defined job returns.

Each constant is named after the job it describes and reads the input tables as views
named like the tables (``access_log``, ``gateway_log``, ...).  They share no code with
the Spark jobs: the JSON, time and percentile rules are restated in SQL, so the tests
that compare the two check the rules, not just the plumbing.
"""

LEVELS = [("perc100", 100.0), ("perc999", 99.9), ("perc995", 99.5), ("perc99", 99.0), ("perc95", 95.0),
          ("perc75", 75.0), ("perc50", 50.0), ("perc25", 25.0), ("perc5", 5.0), ("perc1", 1.0)]


def _pick(level: float, alias: str) -> str:
    return f"l[floor({level}::double * (len(l) - 1) / 100.0::double)::bigint + 1]::int AS {alias}"


PICKS = ",\n       ".join(_pick(level, alias) for alias, level in LEVELS)

HOURLY_LATENCY_PERCENTILES = f"""
SELECT year, month, day, hour, 'GET' AS method,
       {PICKS}
FROM (SELECT year, month, day, hour, list_sort(list(latency)) AS l
      FROM access_log WHERE latency IS NOT NULL GROUP BY ALL)
"""

APPROX_HOURLY_LATENCY_PERCENTILES_EXACT = f"""
SELECT year, month, day, hour,
       {PICKS}
FROM (SELECT year, month, day, hour, list_sort(list(latency)) AS l
      FROM access_log WHERE latency IS NOT NULL GROUP BY ALL)
"""

METHOD_LATENCY_PERCENTILES = f"""
SELECT year, month, day, hour, method,
       {PICKS}
FROM (SELECT year, month, day, hour, method, list_sort(list(latency)) AS l
      FROM access_log WHERE latency IS NOT NULL GROUP BY ALL)
"""

PATH_LATENCY_PERCENTILES = f"""
SELECT year, month, day, hour, path, len(l)::bigint AS requests,
       {PICKS}
FROM (SELECT year, month, day, hour, path, list_sort(list(latency)) AS l
      FROM access_log WHERE latency IS NOT NULL GROUP BY ALL)
"""

DAILY_LATENCY_PERCENTILES = f"""
SELECT year, month, day,
       {PICKS}
FROM (SELECT year, month, day, list_sort(list(latency)) AS l
      FROM access_log WHERE latency IS NOT NULL GROUP BY ALL)
"""

DAILY_PERCENTILES_FROM_HISTOGRAMS = DAILY_LATENCY_PERCENTILES

CUSTOM_LEVEL_LATENCY_PERCENTILES = """
SELECT year, month, day, hour, lvl AS level,
       l[floor(lvl * (len(l) - 1) / 100.0::double)::bigint + 1]::int AS latency
FROM (SELECT year, month, day, hour, list_sort(list(latency)) AS l
      FROM access_log WHERE latency IS NOT NULL GROUP BY ALL),
     (SELECT unnest([33.3::double, 66.6::double, 90.0::double, 99.99::double]) AS lvl)
"""

HOURLY_LATENCY_ROLLUP = f"""
SELECT year, month, day, hour, 'GET' AS method,
       {PICKS}
FROM (SELECT year, month, day, hour, list_sort(list(latency)) AS l
      FROM access_log
      WHERE year = 2026 AND month = 2 AND day = 20 AND hour = 14 AND latency IS NOT NULL
      GROUP BY ALL)
"""

LATENCY_SORTED_POSITIONS = """
SELECT year, month, day, hour,
       (row_number() OVER (PARTITION BY year, month, day, hour ORDER BY latency) - 1)::bigint AS position,
       latency
FROM access_log WHERE latency IS NOT NULL
"""

HOURLY_REQUEST_COUNTS = """
SELECT year, month, day, hour, count(*)::bigint AS requests FROM access_log GROUP BY ALL
"""

METHOD_HOURLY_REQUEST_COUNTS = """
SELECT year, month, day, hour, method, count(*)::bigint AS requests FROM access_log GROUP BY ALL
"""

STATUS_HOURLY_COUNTS = """
SELECT year, month, day, hour, status, requests,
       requests::double / (sum(requests) OVER (PARTITION BY year, month, day, hour))::double AS share
FROM (SELECT year, month, day, hour, status, count(*)::bigint AS requests FROM access_log GROUP BY ALL)
"""

HOURLY_ERROR_RATES = """
SELECT year, month, day, hour, path, count(*)::bigint AS requests,
       count(*) FILTER (WHERE status >= 400 AND status < 500)::bigint AS client_errors,
       count(*) FILTER (WHERE status >= 500 AND status < 600)::bigint AS server_errors,
       (count(*) FILTER (WHERE status >= 500 AND status < 600))::double / count(*)::double AS server_error_share
FROM access_log GROUP BY ALL
"""

HOST_HOURLY_TRAFFIC = """
SELECT year, month, day, hour, host, count(*)::bigint AS requests,
       sum(bytes_in)::bigint AS bytes_in, sum(bytes_out)::bigint AS bytes_out
FROM access_log GROUP BY ALL
"""

USER_REQUEST_COUNTS = """
SELECT user_id, count(*)::bigint AS requests, min(time) AS first_time, max(time) AS last_time
FROM access_log GROUP BY ALL
"""

TOP_PATHS_PER_HOUR = """
SELECT year, month, day, hour, rank::int AS rank, path, requests FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month, day, hour ORDER BY requests DESC, path) AS rank
  FROM (SELECT year, month, day, hour, path, count(*)::bigint AS requests
        FROM access_log WHERE path IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
"""

ACCESS_LOG_HOUR_SCAN = """
SELECT * EXCLUDE (app_type) FROM access_log WHERE year = 2026 AND month = 2 AND day = 20 AND hour = 14
"""

ACCESS_LOG_NEWEST_FIRST = """
SELECT year, month, day, hour, time, trace_id,
       (row_number() OVER (PARTITION BY year, month, day, hour
                           ORDER BY time DESC NULLS LAST, trace_id ASC NULLS LAST) - 1)::bigint AS position
FROM access_log
"""

ACCESS_LOG_RELOAD_DEDUP = """
SELECT year, month, day, hour, app_type, bytes_in, bytes_out, host, latency, method, path, referer,
       remote_ip, response_code, status, time, topic, type, uri, user_agent, user_id, min(trace_id) AS trace_id
FROM access_log
GROUP BY year, month, day, hour, app_type, bytes_in, bytes_out, host, latency, method, path, referer,
         remote_ip, response_code, status, time, topic, type, uri, user_agent, user_id,
         regexp_replace(trace_id, '_[^_]*$', '')
"""

ROLLUP_MONTH_NEWEST_FIRST = """
SELECT *, (row_number() OVER (ORDER BY day DESC, hour DESC, method) - 1)::bigint AS position
FROM response_time_percentile WHERE year = 2026 AND month = 2
"""

PERCENTILE_ROLLUP_UPSERT = f"""
WITH fresh AS (
  SELECT year, month, day, hour, method,
         {PICKS}
  FROM (SELECT year, month, day, hour, method, list_sort(list(latency)) AS l
        FROM access_log WHERE latency IS NOT NULL AND method IS NOT NULL GROUP BY ALL))
SELECT * FROM fresh
UNION ALL
SELECT * FROM response_time_percentile s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.year = s.year AND f.month = s.month AND f.day = s.day
                  AND f.hour = s.hour AND f.method = s.method)
"""

FAMILY_CASE = """CASE WHEN contains(user_agent, 'Chrome/') THEN 'Chrome'
                 WHEN contains(user_agent, 'Safari/') THEN 'Safari' END"""


def _family_counts(keys: str, source: str = "access_log") -> str:
    return f"""
SELECT {keys}, 'All' AS family, count(*)::bigint AS requests FROM {source} GROUP BY ALL
UNION ALL
SELECT {keys}, family, count(*)::bigint AS requests
FROM (SELECT *, {FAMILY_CASE} AS family FROM {source}) WHERE family IS NOT NULL GROUP BY ALL
"""


USER_AGENT_HOURLY_COUNTS = _family_counts("year, month, day, hour")
USER_AGENT_DAILY_COUNTS = _family_counts("year, month, day")

USER_AGENT_RANKS_ENTRIES = """
SELECT year, month, day, hour, e.key AS family, e.value::bigint AS requests
FROM (SELECT *, unnest(map_entries(userAgentRanks)) AS e FROM user_agent_hourly WHERE userAgentRanks IS NOT NULL)
"""

USER_AGENT_MONTH_NEWEST_FIRST = """
WITH rows AS (
  SELECT *, (row_number() OVER (ORDER BY day DESC, hour DESC) - 1)::bigint AS position
  FROM user_agent_hourly
  WHERE year = 2026 AND month = 2 AND userAgentRanks IS NOT NULL AND cardinality(userAgentRanks) > 0)
SELECT year, month, day, hour, e.key AS family, e.value::bigint AS requests, position
FROM (SELECT *, unnest(map_entries(userAgentRanks)) AS e FROM rows)
"""

USER_AGENT_LITERAL_UPSERT = """
WITH lit(year, month, day, hour, family, requests) AS (VALUES
  (2026, 2, 10, 3, 'All', 900), (2026, 2, 10, 3, 'Chrome', 500), (2026, 2, 10, 3, 'Safari', 120),
  (2026, 2, 10, 4, 'All', 0), (2025, 10, 1, 0, 'All', 5), (2025, 10, 1, 0, 'Chrome', 5)),
stored AS (
  SELECT year, month, day, hour, e.key AS family, e.value::bigint AS requests
  FROM (SELECT *, unnest(map_entries(userAgentRanks)) AS e FROM user_agent_hourly WHERE userAgentRanks IS NOT NULL))
SELECT year::int AS year, month::int AS month, day::int AS day, hour::int AS hour, family, requests::bigint AS requests FROM lit
UNION ALL
SELECT * FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM lit l WHERE l.year = s.year AND l.month = s.month AND l.day = s.day AND l.hour = s.hour)
"""

USER_AGENT_HOURLY_ROLLUP = f"""
WITH fresh AS ({_family_counts("year, month, day, hour")}),
stored AS (
  SELECT year, month, day, hour, e.key AS family, e.value::bigint AS requests
  FROM (SELECT *, unnest(map_entries(userAgentRanks)) AS e FROM user_agent_hourly WHERE userAgentRanks IS NOT NULL))
SELECT * FROM fresh
UNION ALL
SELECT * FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM access_log a WHERE a.year = s.year AND a.month = s.month AND a.day = s.day AND a.hour = s.hour)
"""

SUBSTRING_LINE_COUNTS = """
SELECT count(*)::bigint AS lines,
       count(*) FILTER (WHERE contains(value, 'a'))::bigint AS lines_with_a,
       count(*) FILTER (WHERE contains(value, 'b'))::bigint AS lines_with_b
FROM text_lines
"""

FILE_SUBSTRING_LINE_COUNTS = """
SELECT file_name, count(*)::bigint AS lines,
       count(*) FILTER (WHERE contains(value, 'a'))::bigint AS lines_with_a,
       count(*) FILTER (WHERE contains(value, 'b'))::bigint AS lines_with_b
FROM text_lines GROUP BY ALL
"""


def tokens_of(value: str) -> str:
    """Tokens of a text: Java String.split(" ") rules, restated."""
    return (
        f"CASE WHEN {value} = '' THEN [''] "
        f"WHEN rtrim({value}, ' ') = '' THEN []::varchar[] "
        f"ELSE string_split(rtrim({value}, ' '), ' ') END"
    )


TEXT_TOKENS = f"""
SELECT file_name, line_no, (generate_subscripts(t, 1) - 1)::int AS position, unnest(t) AS token
FROM (SELECT file_name, line_no, {tokens_of("value")} AS t FROM text_lines)
"""

TEXT_WORD_COUNTS = f"""
SELECT word, count(*)::bigint AS count
FROM (SELECT unnest({tokens_of("value")}) AS word FROM text_lines) GROUP BY ALL
"""

TOP_WORDS = f"""
SELECT rank::int AS rank, word, count FROM (
  SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS rank
  FROM ({TEXT_WORD_COUNTS}))
WHERE rank <= 20
"""

MARKED = "contains(value, 'webaccess')"


def decoded_lines(source: str, identity: str) -> str:
    """Every marked line of ``source`` with its typed fields, bucket, time and reason.

    ``identity`` is the SQL text that makes the trace key suffix."""
    def number(field: str, kind: str) -> str:
        t = f"json_type(_json, '$.{field}')"
        j = f"json_extract(_json, '$.{field}')"
        s = f"json_extract_string(_json, '$.{field}')"
        lo, hi = ("-2147483648", "2147483647") if kind == "int" else ("-9223372036854775808", "9223372036854775807")
        whole = (
            f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN try_cast({j}::varchar AS hugeint) "
            f"WHEN {t} = 'DOUBLE' THEN try_cast(trunc({j}::double) AS hugeint) "
            f"WHEN {t} = 'VARCHAR' THEN try_cast(trunc(try_cast(trim({s}) AS decimal(38,18))) AS hugeint) END"
        )
        return (
            f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN 0::{kind} "
            f"WHEN ({whole}) BETWEEN {lo} AND {hi} THEN ({whole})::{kind} END"
        )

    def bad(field: str) -> str:
        return f"({field}_n IS NULL)"

    ints = ["bytes_in", "bytes_out", "latency", "response_code", "status"]
    nums = ",\n    ".join([f"{number(f, 'int')} AS {f}_n" for f in ints] + [f"{number('user_id', 'bigint')} AS user_id_n"])
    bad_any = " OR ".join(bad(f) for f in ints + ["user_id"])
    iso = r"\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2}|[+-]\d{4})?)?"
    return f"""
WITH src AS (
  SELECT *, {identity} AS _identity FROM {source} WHERE {MARKED}
), parsed AS (
  SELECT *, _object, CASE WHEN _object THEN value ELSE '{{}}' END AS _json,
    CASE WHEN _object THEN json_extract_string(value, '$.time') END AS time_text
  FROM (SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS _object FROM src)
), typed AS (
  SELECT *,
    {nums}
  FROM parsed
), timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_text, '{iso}') THEN
      CASE WHEN length(time_text) = 10 THEN try_cast(time_text AS date)::timestamp
           ELSE try_cast(replace(substr(time_text, 1, 19), 'T', ' ') AS timestamp) END END AS _local,
    CASE WHEN regexp_full_match(time_text, '{iso}') THEN
      coalesce(try_cast(regexp_extract(time_text, '\\.(\\d+)', 1) AS varchar), '') END AS _fraction,
    CASE WHEN regexp_full_match(time_text, '.*[+-]\\d{{2}}:?\\d{{2}}')
         THEN (CASE WHEN substr(regexp_extract(time_text, '([+-])\\d{{2}}:?\\d{{2}}$', 1), 1, 1) = '-' THEN -1 ELSE 1 END)
              * (regexp_extract(time_text, '[+-](\\d{{2}}):?(\\d{{2}})$', 1)::int * 60
                 + regexp_extract(time_text, '[+-](\\d{{2}}):?(\\d{{2}})$', 2)::int)
         ELSE 0 END AS _offset_minutes
  FROM typed
), stamped AS (
  SELECT *,
    CASE WHEN _local IS NOT NULL AND abs(_offset_minutes) <= 18 * 60 THEN
      _local + to_milliseconds(coalesce(try_cast(rpad(substr(_fraction, 1, 3), 3, '0') AS int), 0))
             - to_minutes(_offset_minutes) END AS _instant_naive
  FROM timed
)
SELECT s.* EXCLUDE (_identity),
  CASE WHEN NOT p._object THEN 'malformed_json'
       WHEN p.time_text IS NULL THEN 'missing_time'
       WHEN p.time_text = '' THEN 'empty_time'
       WHEN {bad_any} THEN 'bad_number' END AS reason,
  coalesce(p._object AND NOT ({bad_any}), false) AS numbers_ok,
  p.time_text,
  CASE WHEN t._instant_naive IS NULL THEN 0 ELSE year(t._local)::int END AS year,
  CASE WHEN t._instant_naive IS NULL THEN 0 ELSE month(t._local)::int END AS month,
  CASE WHEN t._instant_naive IS NULL THEN 0 ELSE day(t._local)::int END AS day,
  CASE WHEN t._instant_naive IS NULL THEN 0 ELSE hour(t._local)::int END AS hour,
  json_extract_string(p._json, '$.app_type') AS app_type,
  t.bytes_in_n AS bytes_in, t.bytes_out_n AS bytes_out,
  json_extract_string(p._json, '$.host') AS host,
  t.latency_n AS latency,
  json_extract_string(p._json, '$.method') AS method,
  json_extract_string(p._json, '$.path') AS path,
  json_extract_string(p._json, '$.referer') AS referer,
  json_extract_string(p._json, '$.remote_ip') AS remote_ip,
  t.response_code_n AS response_code, t.status_n AS status,
  timezone('UTC', t._instant_naive) AS time,
  json_extract_string(p._json, '$.topic') AS topic,
  json_extract_string(p._json, '$.type') AS type,
  json_extract_string(p._json, '$.uri') AS uri,
  json_extract_string(p._json, '$.user_agent') AS user_agent,
  t.user_id_n AS user_id,
  json_extract_string(p._json, '$.trace_id') AS source_trace_id,
  coalesce(json_extract_string(p._json, '$.trace_id'), 'null') || '_'
    || ('0x' || substr(md5(s._identity), 1, 15))::bigint::varchar AS trace_id
FROM src s JOIN parsed p USING (_identity) LEFT JOIN stamped t USING (_identity)
"""


LINE_IDENTITY = "file_name || chr(31) || line_no::varchar"
DECODED_GATEWAY_LOG = decoded_lines("gateway_log", LINE_IDENTITY)

ACCESS_LOG_COLUMNS = (
    "year, month, day, hour, app_type, bytes_in, bytes_out, host, latency, method, path, referer, "
    "remote_ip, response_code, status, time, topic, type, uri, user_agent, user_id, trace_id"
)

LOADED_GATEWAY_ROWS = f"SELECT {ACCESS_LOG_COLUMNS} FROM ({DECODED_GATEWAY_LOG}) WHERE reason IS NULL"

LOG_MARKER_FILTER = f"SELECT file_name, line_no, value FROM gateway_log WHERE {MARKED}"

LOG_REJECTS = f"SELECT file_name, line_no, value, reason FROM ({DECODED_GATEWAY_LOG}) WHERE reason IS NOT NULL"

LOG_PARSE_FIELDS = f"""
SELECT file_name, line_no, app_type, bytes_in, bytes_out, host, latency, method, path, referer, remote_ip,
       response_code, status, time_text, topic, source_trace_id AS trace_id, type, uri, user_agent, user_id
FROM ({DECODED_GATEWAY_LOG})
WHERE numbers_ok
"""

LOG_TIME_BUCKETS = f"""
SELECT file_name, line_no, time_text, year, month, day, hour, time
FROM ({DECODED_GATEWAY_LOG})
WHERE reason IS NULL OR reason IN ('empty_time', 'bad_number')
"""

LOG_TRACE_KEYS = f"SELECT file_name, line_no, trace_id FROM ({DECODED_GATEWAY_LOG}) WHERE reason IS NULL"

INGEST_REJECT_SUMMARY = f"""
WITH d AS ({DECODED_GATEWAY_LOG})
SELECT g.file_name, count(*)::bigint AS lines,
       count(*) FILTER (WHERE {MARKED})::bigint AS marked,
       coalesce(max(x.loaded), 0)::bigint AS loaded,
       coalesce(max(x.zero_bucket), 0)::bigint AS zero_bucket,
       coalesce(max(x.malformed_json), 0)::bigint AS malformed_json,
       coalesce(max(x.missing_time), 0)::bigint AS missing_time,
       coalesce(max(x.empty_time), 0)::bigint AS empty_time,
       coalesce(max(x.bad_number), 0)::bigint AS bad_number
FROM gateway_log g LEFT JOIN (
  SELECT file_name,
         count(*) FILTER (WHERE reason IS NULL) AS loaded,
         count(*) FILTER (WHERE reason IS NULL AND time IS NULL) AS zero_bucket,
         count(*) FILTER (WHERE reason = 'malformed_json') AS malformed_json,
         count(*) FILTER (WHERE reason = 'missing_time') AS missing_time,
         count(*) FILTER (WHERE reason = 'empty_time') AS empty_time,
         count(*) FILTER (WHERE reason = 'bad_number') AS bad_number
  FROM d GROUP BY ALL) x USING (file_name)
GROUP BY g.file_name
"""

ACCESS_LOG_INGEST = LOADED_GATEWAY_ROWS

RAW_LOG_HOURLY_PERCENTILES = f"""
SELECT year, month, day, hour, 'GET' AS method,
       {PICKS}
FROM (SELECT year, month, day, hour, list_sort(list(latency)) AS l
      FROM ({LOADED_GATEWAY_ROWS}) GROUP BY ALL)
"""

RAW_LOG_USER_AGENT_COUNTS = _family_counts("year, month, day, hour", f"({LOADED_GATEWAY_ROWS})")

ACCESS_LOG_INGEST_MERGE = f"""
WITH fresh AS ({LOADED_GATEWAY_ROWS})
SELECT * FROM fresh
UNION ALL
SELECT * FROM access_log s WHERE NOT EXISTS (
  SELECT 1 FROM fresh f WHERE f.year = s.year AND f.month = s.month AND f.day = s.day AND f.hour = s.hour
    AND f.time IS NOT DISTINCT FROM s.time AND f.trace_id = s.trace_id)
"""

ACCESS_LOG_HOUR_BACKFILL = f"""
WITH fresh AS ({LOADED_GATEWAY_ROWS})
SELECT * FROM fresh WHERE year = 2026 AND month = 3 AND day IN (1, 2)
UNION ALL
SELECT * FROM access_log WHERE NOT (year = 2026 AND month = 3 AND day IN (1, 2))
"""

USER_SESSIONS = """
WITH marked AS (
  SELECT user_id, time, path, coalesce(time - lag(time) OVER w >= INTERVAL 30 MINUTE, true)::int AS starts
  FROM access_log WHERE user_id <> 0 AND time IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY time)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY time) AS visit FROM marked),
ends AS (SELECT *, min(time) OVER v AS s, max(time) OVER v AS e FROM numbered WINDOW v AS (PARTITION BY user_id, visit))
SELECT user_id, s AS session_start, e AS session_end, count(*)::bigint AS requests,
       min(path) FILTER (WHERE time = s) AS entry_path, min(path) FILTER (WHERE time = e) AS exit_path
FROM ends GROUP BY user_id, visit, s, e
"""

USER_RETENTION = """
WITH days AS (SELECT DISTINCT user_id, (time AT TIME ZONE 'UTC')::date AS day
              FROM access_log WHERE user_id <> 0 AND time IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS first_day FROM days GROUP BY ALL)
SELECT first_day, (day - first_day)::int AS days_after, count(*)::bigint AS users
FROM days JOIN firsts USING (user_id) GROUP BY ALL
"""

PERCENTILE_ROLLUP_AUDIT = f"""
WITH fresh AS ({METHOD_LATENCY_PERCENTILES}),
counts AS (SELECT year, month, day, hour, method, count(*)::bigint AS requests FROM access_log GROUP BY ALL)
SELECT year, month, day, hour, method,
       CASE WHEN s.perc IS NULL THEN 'missing' WHEN f.perc IS NULL THEN 'orphaned'
            WHEN f.perc = s.perc AND NOT list_contains([x IS NULL for x in s.perc], true) THEN 'current' ELSE 'stale' END AS state,
       coalesce(requests, 0)::bigint AS requests
FROM (SELECT year, month, day, hour, method, [{", ".join(name for name, _ in LEVELS)}] AS perc FROM fresh WHERE method IS NOT NULL) f
FULL JOIN (SELECT year, month, day, hour, method, [{", ".join(name for name, _ in LEVELS)}] AS perc FROM response_time_percentile) s
  USING (year, month, day, hour, method)
LEFT JOIN counts USING (year, month, day, hour, method)
"""

TRAFFIC_SUBTOTALS = """
SELECT grouping(hour) = 0 AS by_hour, grouping(method) = 0 AS by_method, grouping(status) = 0 AS by_status,
       year, month, day, hour, method, status, count(*)::bigint AS requests,
       count(DISTINCT user_id) FILTER (WHERE user_id <> 0)::bigint AS users
FROM access_log
GROUP BY GROUPING SETS (
  (year, month, day, hour, method, status), (year, month, day, hour, method), (year, month, day, hour, status),
  (year, month, day, hour), (method, status), (method), (status), ())
"""

HOURLY_LATENCY_SHIFT = """
WITH counts AS (
  SELECT year, month, day, hour, latency, count(*) AS n, try_cast(format('{:04d}-{:02d}-{:02d}', year, month, day) AS date) AS date
  FROM access_log WHERE latency IS NOT NULL GROUP BY ALL),
hours AS (SELECT year, month, day, hour, date, sum(n) AS requests FROM counts WHERE date IS NOT NULL GROUP BY ALL),
earlier AS (
  SELECT h.*, c.latency, sum(c.n) AS n FROM hours h
  JOIN counts c ON c.hour = h.hour AND c.date < h.date AND (h.date - c.date) % 7 = 0 GROUP BY ALL),
own AS (SELECT year, month, day, hour, latency, sum(n) AS n FROM counts WHERE date IS NOT NULL GROUP BY ALL),
points AS (
  SELECT year, month, day, hour, requests, latency, sum(b) AS b, sum(o) AS o FROM (
    SELECT year, month, day, hour, requests, latency, n AS b, 0 AS o FROM earlier
    UNION ALL
    SELECT o.year, o.month, o.day, o.hour, h.requests, o.latency, 0, o.n FROM own o JOIN hours h USING (year, month, day, hour))
  GROUP BY ALL),
sums AS (
  SELECT *, sum(b) OVER w AS bs, sum(o) OVER w AS os, sum(b) OVER (PARTITION BY year, month, day, hour) AS m
  FROM points WINDOW w AS (PARTITION BY year, month, day, hour ORDER BY latency))
SELECT year, month, day, hour, requests::bigint AS requests, m::bigint AS baseline_requests,
       greatest(0, max(bs / m - os / requests)) AS slower, greatest(0, max(os / requests - bs / m)) AS faster
FROM sums WHERE m > 0 GROUP BY ALL
"""

TRACE_ID_LOOKUP = r"""
WITH sourced AS (SELECT *, regexp_replace(trace_id, '_[^_]*$', '') AS source_id FROM access_log)
SELECT * EXCLUDE (source_id) FROM sourced WHERE source_id IN (
  SELECT source_id FROM sourced
  WHERE source_id <> 'null' AND time >= TIMESTAMPTZ '2026-03-01 10:00:00+00' AND time < TIMESTAMPTZ '2026-03-01 16:00:00+00')
"""

PEAK_CONCURRENT_REQUESTS = f"""
WITH spans AS (
  SELECT host, epoch_us(time) AS b, epoch_us(time) + latency::bigint * 1000 AS e
  FROM ({ACCESS_LOG_RELOAD_DEDUP}) WHERE time IS NOT NULL AND latency > 0),
parts AS (
  SELECT host, h, greatest(b, h * 3600000000) AS b, e
  FROM (SELECT *, unnest(range(b // 3600000000, (e - 1) // 3600000000 + 1)) AS h FROM spans)),
met AS (
  SELECT x.host, x.h, x.b, count(*) AS n
  FROM (SELECT DISTINCT host, h, b FROM parts) x JOIN parts y
    ON x.host IS NOT DISTINCT FROM y.host AND x.h = y.h AND y.b <= x.b AND x.b < y.e
  GROUP BY ALL)
SELECT host, make_timestamptz(h * 3600000000) AS hour_start, max(n)::bigint AS peak,
       make_timestamptz(arg_max(b, n * 10000000000000000::hugeint - b)) AS peak_at
FROM met GROUP BY host, h
"""


def _url_decoded(text: str) -> str:
    return (
        f"CASE WHEN regexp_matches(regexp_replace({text}, '%[0-9A-Fa-f]{{2}}', '', 'g'), '%') THEN {text} "
        f"ELSE coalesce(try(url_decode(replace({text}, '+', ' '))), {text}) END"
    )


URI_PARAMETER_USAGE = f"""
WITH pieces AS (
  SELECT id, path, unnest(string_split(substr(uri, instr(uri, '?') + 1), '&')) AS piece
  FROM (SELECT row_number() OVER () AS id, path, uri FROM access_log) WHERE instr(uri, '?') > 0),
cut AS (
  SELECT id, path, CASE WHEN instr(piece, '=') > 0 THEN substr(piece, 1, instr(piece, '=') - 1) ELSE piece END AS n,
         CASE WHEN instr(piece, '=') > 0 THEN substr(piece, instr(piece, '=') + 1) ELSE '' END AS v
  FROM pieces WHERE piece <> ''),
named AS (SELECT id, path, {_url_decoded("n")} AS name, {_url_decoded("v")} AS value FROM cut)
SELECT path, name, count(DISTINCT id)::bigint AS requests,
       count(DISTINCT id) / (SELECT count(*) FROM access_log a WHERE a.path IS NOT DISTINCT FROM named.path) AS share,
       count(DISTINCT value)::bigint AS distinct_values
FROM named GROUP BY path, name
"""

LOG_SCHEMA_PROFILE = """
WITH objects AS (
  SELECT row_number() OVER () AS id, file_name, value
  FROM gateway_log WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END),
members AS (
  SELECT o.id, o.file_name, j.key, arg_max(j.type, j.rowid) AS type
  FROM objects o, json_each(o.value) j GROUP BY ALL)
SELECT key, CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'integer' WHEN 'BIGINT' THEN 'integer'
                      WHEN 'DOUBLE' THEN 'fraction' ELSE lower(type) END AS type,
       count(*)::bigint AS lines, count(DISTINCT file_name)::bigint AS files,
       key IN ('app_type', 'bytes_in', 'bytes_out', 'host', 'latency', 'method', 'path', 'referer', 'remote_ip',
               'response_code', 'status', 'time', 'topic', 'type', 'uri', 'user_agent', 'user_id', 'trace_id') AS loaded
FROM members GROUP BY ALL
"""

LOG_LOAD_WITH_ROLLUPS = f"""
WITH fresh AS (SELECT year, month, day, hour, count(*)::bigint AS loaded FROM ({LOADED_GATEWAY_ROWS}) GROUP BY ALL),
merged AS (
  SELECT year, month, day, hour, count(*)::bigint AS requests, list_sort(list(latency) FILTER (WHERE latency IS NOT NULL)) AS l,
         count(*) FILTER (WHERE {FAMILY_CASE} = 'Chrome')::bigint AS chrome,
         count(*) FILTER (WHERE {FAMILY_CASE} = 'Safari')::bigint AS safari
  FROM ({ACCESS_LOG_INGEST_MERGE}) GROUP BY ALL)
SELECT year, month, day, hour, loaded, requests, {_pick(99.0, "perc99")}, {_pick(50.0, "perc50")}, chrome, safari
FROM fresh JOIN merged USING (year, month, day, hour)
"""

ACCESS_LOG_EXPIRY = """
SELECT year, month, day, hour, count(*)::bigint AS requests FROM access_log
WHERE (year, month, day) < (2026, 2, 16) AND (year, month, day, hour) <> (0, 0, 0, 0) GROUP BY ALL
"""
