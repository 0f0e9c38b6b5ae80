"""Reference SQL (DuckDB dialect) for the socket-line jobs over the ``keyed_lines`` view."""

_DECODED_CTE = """
WITH tokenized AS (
    SELECT line_id, value,
           CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ' '), ' ') END AS toks
    FROM keyed_lines
),
valid AS (
    SELECT line_id, toks[1] AS key, TRY_CAST(toks[2] AS BIGINT) AS ts, CAST(1 AS INTEGER) AS n
    FROM tokenized
    WHERE len(toks) >= 2 AND regexp_full_match(toks[2], '[+-]?[0-9]+')
      AND TRY_CAST(toks[2] AS BIGINT) IS NOT NULL
)
"""

DECODED_KEYED_LINES_SQL = _DECODED_CTE + """
SELECT line_id, key, ts, n FROM valid
"""

DETAIL_TAP_LINES_SQL = _DECODED_CTE + """
SELECT line_id, 'detail> (' || key || ',' || CAST(ts AS VARCHAR) || ',1)' AS tap_line FROM valid
"""

KEYED_TUMBLING_COUNTS_SQL = _DECODED_CTE + """
SELECT key, s AS window_start_ms, s + 5000 AS window_end_ms,
       arg_min(ts, line_id) AS first_ts, CAST(sum(n) AS BIGINT) AS cnt
FROM (SELECT *, ts - ((ts % 5000) + 5000) % 5000 AS s FROM valid)
GROUP BY key, s
"""

KEYED_SLIDING_COUNTS_SQL = _DECODED_CTE + """
SELECT key, s AS window_start_ms, s + 5000 AS window_end_ms,
       arg_min(ts, line_id) AS first_ts, CAST(sum(n) AS BIGINT) AS cnt
FROM (
    SELECT v.*, (ts - ((ts % 1000) + 1000) % 1000) - i * 1000 AS s
    FROM valid v, range(5) AS k(i)
) WHERE ts < s + 5000
GROUP BY key, s
"""

KEYED_SESSION_COUNTS_SQL = _DECODED_CTE + """
, flagged AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 5000 THEN 1 ELSE 0 END AS new_session
    FROM valid WINDOW w AS (PARTITION BY key ORDER BY ts, line_id)
),
numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY key ORDER BY ts, line_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM flagged
)
SELECT key, min(ts) AS window_start_ms, max(ts) + 5000 AS window_end_ms,
       arg_min(ts, line_id) AS first_ts, CAST(sum(n) AS BIGINT) AS cnt
FROM numbered GROUP BY key, sid
"""

LATE_DROPPED_LINES_SQL = _DECODED_CTE + """
SELECT line_id, key, ts, watermark_ms, window_end_ms FROM (
    SELECT line_id, key, ts,
           max(ts) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms,
           ts - ((ts % 5000) + 5000) % 5000 + 5000 AS window_end_ms
    FROM valid
) WHERE watermark_ms IS NOT NULL AND window_end_ms - 1 <= watermark_ms
"""

REJECTED_KEYED_LINES_SQL = """
WITH tokenized AS (
    SELECT line_id, value,
           CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ' '), ' ') END AS toks
    FROM keyed_lines
)
SELECT line_id, value FROM tokenized
WHERE NOT COALESCE(len(toks) >= 2 AND regexp_full_match(toks[2], '[+-]?[0-9]+')
                   AND TRY_CAST(toks[2] AS BIGINT) IS NOT NULL, false)
"""
