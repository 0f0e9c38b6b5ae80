"""Reference SQL (DuckDB dialect) for the audit and the archive of the topic, over ``startup_raw`` as a view."""

from .startup_sql import STARTUP_CTES

TOPIC_FINDINGS_SQL = """
WITH records AS (
    SELECT topic, kafka_partition, msg_offset, count(*) AS copies, any_value({'k': msg_key, 'v': value}) AS content
    FROM startup_raw GROUP BY ALL
),
placed AS (
    SELECT *, lag(msg_offset) OVER w AS before,
           value_of IS NOT NULL AND lag(content) OVER w IS NOT DISTINCT FROM content AS again
    FROM (SELECT *, content.v AS value_of FROM records)
    WINDOW w AS (PARTITION BY topic, kafka_partition ORDER BY msg_offset)
),
runs AS (
    SELECT *, count(*) FILTER (NOT again) OVER (PARTITION BY topic, kafka_partition ORDER BY msg_offset) AS run FROM placed
)
SELECT topic, kafka_partition, 'missing' AS kind, before + 1 AS first_offset, msg_offset - 1 AS last_offset, msg_offset - before - 1 AS cnt
FROM placed WHERE msg_offset > before + 1
UNION ALL
SELECT topic, kafka_partition, 'redelivered', msg_offset, msg_offset, copies - 1 FROM records WHERE copies > 1
UNION ALL
SELECT topic, kafka_partition, 'retry', min(msg_offset), max(msg_offset), count(*) - 1
FROM runs GROUP BY topic, kafka_partition, run HAVING count(*) > 1
"""

STARTUP_RECORDS_BY_DAY_SQL = STARTUP_CTES + """
SELECT CASE WHEN logDate <> '' THEN logDate
            ELSE strftime(make_timestamp((CASE WHEN ts > 0 THEN least(ts, epoch_ms(kafka_ts)) ELSE epoch_ms(kafka_ts) END + 28800000) * 1000),
                          '%Y-%m-%d') END AS day,
       kafka_partition, msg_offset, mid, uid, appid, area, os, ch, logType, vs, logDate, logHour, logHourMinute, ts
FROM decoded
"""
