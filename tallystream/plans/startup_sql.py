"""Reference SQL (DuckDB dialect) for the start-up jobs, over ``startup_raw`` and
``group_offsets`` registered as views. Each constant states what one job returns; tests run
it and compare with the Spark job."""

# Distinct records, whether each value is one JSON object, and whether it decodes.
STARTUP_CTES = """
WITH records AS (
    SELECT * FROM startup_raw
    QUALIFY row_number() OVER (PARTITION BY topic, kafka_partition, msg_offset ORDER BY kafka_ts) = 1
),
typed AS (
    SELECT r.*,
           CASE WHEN value IS NOT NULL AND json_valid(value)
                THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
    FROM records r
),
parsed AS (
    SELECT t.*,
           CASE WHEN is_object THEN json_type(value, '$.ts') END AS ts_type,
           CASE WHEN is_object THEN json_extract_string(value, '$.ts') END AS ts_text
    FROM typed t
),
checked AS (
    SELECT p.*,
           is_object AND (ts_type IS NULL OR ts_type = 'NULL'
               OR (ts_type IN ('BIGINT', 'UBIGINT', 'VARCHAR')
                   AND regexp_full_match(ts_text, '-?[0-9]+')
                   AND TRY_CAST(ts_text AS BIGINT) IS NOT NULL)) AS decoded
    FROM parsed p
),
decoded AS (
    SELECT topic, kafka_partition, msg_offset, kafka_ts,
           CASE WHEN decoded THEN json_extract_string(value, '$.mid') END AS mid,
           CASE WHEN decoded THEN json_extract_string(value, '$.uid') END AS uid,
           CASE WHEN decoded THEN json_extract_string(value, '$.appid') END AS appid,
           CASE WHEN decoded THEN json_extract_string(value, '$.area') END AS area,
           CASE WHEN decoded THEN json_extract_string(value, '$.os') END AS os,
           CASE WHEN decoded THEN json_extract_string(value, '$.ch') END AS ch,
           CASE WHEN decoded THEN json_extract_string(value, '$.logType') END AS logType,
           CASE WHEN decoded THEN json_extract_string(value, '$.vs') END AS vs,
           CASE WHEN decoded THEN json_extract_string(value, '$.logDate') END AS logDate,
           CASE WHEN decoded THEN json_extract_string(value, '$.logHour') END AS logHour,
           CASE WHEN decoded THEN json_extract_string(value, '$.logHourMinute') END AS logHourMinute,
           COALESCE(TRY_CAST(ts_text AS BIGINT), 0) AS ts
    FROM checked WHERE decoded
),
numbered AS (
    SELECT d.*,
           row_number() OVER (PARTITION BY ch ORDER BY kafka_ts, kafka_partition, msg_offset) AS r
    FROM decoded d
)
"""

DECODED_STARTUP_RECORDS_SQL = STARTUP_CTES + """
SELECT kafka_partition, msg_offset, mid, uid, appid, area, os, ch, logType, vs,
       logDate, logHour, logHourMinute, ts
FROM decoded
"""

REJECTED_STARTUP_RECORDS_SQL = STARTUP_CTES + """
SELECT kafka_partition, msg_offset, value FROM checked WHERE NOT decoded
"""

LANDED_TOPIC_RECORDS_SQL = STARTUP_CTES + """
SELECT topic, kafka_partition, msg_offset, kafka_ts, msg_key, value FROM records
"""

CHANNEL_COUNT_WINDOW_SQL = STARTUP_CTES + """
SELECT ch, ordinal, total FROM (
    SELECT ch, r AS ordinal,
           CAST(count(*) OVER (PARTITION BY ch ORDER BY kafka_ts, kafka_partition, msg_offset
                               ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS BIGINT) AS total
    FROM numbered
) WHERE ordinal % 2 = 0
"""

CHANNEL_RUNNING_COUNT_SQL = STARTUP_CTES + """
SELECT kafka_partition, msg_offset, ch, CAST(r AS BIGINT) AS cnt FROM numbered
"""

CHANNEL_TOTALS_SQL = STARTUP_CTES + """
SELECT ch, count(ch) AS cnt FROM decoded GROUP BY ch
"""

CHANNEL_COUNT_CHANGELOG_SQL = STARTUP_CTES + """
SELECT kafka_partition, msg_offset, true AS is_add, ch,
       CAST(CASE WHEN ch IS NULL THEN 0 ELSE r END AS BIGINT) AS cnt
FROM numbered
UNION ALL
SELECT kafka_partition, msg_offset, false AS is_add, ch,
       CAST(CASE WHEN ch IS NULL THEN 0 ELSE r - 1 END AS BIGINT) AS cnt
FROM numbered WHERE r > 1
"""

CHANNEL_COUNT_ADDS_SQL = STARTUP_CTES + """
SELECT kafka_partition, msg_offset, ch,
       CAST(CASE WHEN ch IS NULL THEN 0 ELSE r END AS BIGINT) AS cnt
FROM numbered
"""

CHANNEL_TUMBLE_COUNT_SQL = STARTUP_CTES + """
SELECT ch, window_start_ms, window_start_ms + 10000 AS window_end_ms, count(ch) AS cnt
FROM (SELECT ch, ts - ((ts % 10000) + 10000) % 10000 AS window_start_ms FROM decoded)
GROUP BY ch, window_start_ms
"""

CHANNEL_ARRIVAL_SLIDING_COUNT_SQL = STARTUP_CTES + """
SELECT ch, s AS window_start_ms, s + 10000 AS window_end_ms, count(*) AS cnt
FROM (
    SELECT ch, t, (t - ((t % 3000) + 3000) % 3000) - i * 3000 AS s
    FROM (SELECT ch, epoch_ms(kafka_ts) AS t FROM decoded), range(4) AS k(i)
) WHERE t < s + 10000
GROUP BY ch, s
"""

ROUTE_SPLIT_SQL = STARTUP_CTES + """
SELECT kafka_partition, msg_offset, ch,
       CASE WHEN ch = 'appstore' THEN ['apple'] ELSE ['other'] END AS routes
FROM decoded
"""

APPLE_ROUTE_RECORDS_SQL = STARTUP_CTES + """
SELECT kafka_partition, msg_offset, mid, uid, appid, area, os, ch, logType, vs,
       logDate, logHour, logHourMinute, ts
FROM decoded WHERE ch = 'appstore'
"""

ROUTE_TOTALS_SQL = STARTUP_CTES + """
SELECT 'apple' AS route, count(*) FILTER (WHERE ch = 'appstore') AS cnt FROM decoded
UNION ALL
SELECT 'other' AS route, count(*) FILTER (WHERE ch IS DISTINCT FROM 'appstore') AS cnt FROM decoded
"""

CONNECTED_ROUTE_CHANNELS_SQL = STARTUP_CTES + """
SELECT kafka_partition, msg_offset, ch FROM decoded
"""

APPSTORE_RECORDS_SQL = STARTUP_CTES + """
SELECT kafka_partition, msg_offset, mid, uid, ts FROM decoded WHERE ch = 'appstore'
"""

PENDING_GROUP_RECORDS_SQL = STARTUP_CTES + """
, commits AS (
    SELECT kafka_partition, committed_offset FROM group_offsets
    WHERE group_id = 'startup_app' AND topic = 'app_startup'
    QUALIFY row_number() OVER (PARTITION BY kafka_partition
                               ORDER BY committed_at DESC, committed_offset DESC) = 1
)
SELECT r.kafka_partition, r.msg_offset, r.kafka_ts, r.value
FROM records r JOIN commits c ON r.kafka_partition = c.kafka_partition
WHERE r.topic = 'app_startup' AND r.msg_offset >= c.committed_offset
"""

CONSUMER_GROUP_LAG_SQL = """
WITH commits AS (
    SELECT group_id, kafka_partition, committed_offset FROM group_offsets
    WHERE topic = 'app_startup'
    QUALIFY row_number() OVER (PARTITION BY group_id, kafka_partition
                               ORDER BY committed_at DESC, committed_offset DESC) = 1
),
log_end AS (
    SELECT kafka_partition, max(msg_offset) + 1 AS log_end_offset
    FROM startup_raw WHERE topic = 'app_startup' GROUP BY kafka_partition
)
SELECT c.group_id, c.kafka_partition, c.committed_offset, l.log_end_offset,
       l.log_end_offset - c.committed_offset AS lag
FROM commits c LEFT JOIN log_end l ON c.kafka_partition = l.kafka_partition
"""

SEARCH_INDEX_DOCUMENTS_SQL = STARTUP_CTES + """
SELECT 'app_startup' AS "index",
       topic || '-' || CAST(kafka_partition AS VARCHAR) || '-' || CAST(msg_offset AS VARCHAR) AS doc_id,
       trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS source
FROM typed WHERE is_object
"""

SQL_TABLE_ROWS_SQL = STARTUP_CTES + """
SELECT kafka_partition, msg_offset, mid, uid, ch, area, ts FROM decoded
"""

CHANNEL_HASH_FIELDS_SQL = STARTUP_CTES + """
SELECT 'channel_sum' AS hash, ch AS field, CAST(count(*) AS VARCHAR) AS value
FROM decoded WHERE ch IS NOT NULL GROUP BY ch
"""

RENDERED_STARTUP_MESSAGES_SQL = STARTUP_CTES + """
SELECT kafka_partition, msg_offset,
       'StartUpLog(' || concat_ws(',', coalesce(mid, 'null'), coalesce(uid, 'null'),
           coalesce(appid, 'null'), coalesce(area, 'null'), coalesce(os, 'null'),
           coalesce(ch, 'null'), coalesce(logType, 'null'), coalesce(vs, 'null'),
           coalesce(logDate, 'null'), coalesce(logHour, 'null'),
           coalesce(logHourMinute, 'null'), CAST(ts AS VARCHAR)) || ')' AS value
FROM decoded
"""

LATE_STARTUP_RECORDS_SQL = STARTUP_CTES + """
SELECT kafka_partition, msg_offset, ch, ts, watermark_ms, window_end_ms FROM (
    SELECT kafka_partition, msg_offset, ch, ts,
           max(ts) OVER (ORDER BY kafka_ts, kafka_partition, msg_offset, topic
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms,
           ts - ((ts % 10000) + 10000) % 10000 + 10000 AS window_end_ms
    FROM decoded
) WHERE watermark_ms IS NOT NULL AND window_end_ms - 1 <= watermark_ms
"""

CHANNEL_WINDOW_COMPLETENESS_SQL = STARTUP_CTES + """
, judged AS (
    SELECT ch, ts,
           max(ts) OVER (ORDER BY kafka_ts, kafka_partition, msg_offset, topic
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ms,
           ts - ((ts % 10000) + 10000) % 10000 AS window_start_ms
    FROM decoded
)
SELECT ch, window_start_ms, window_start_ms + 10000 AS window_end_ms,
       count(*) AS records,
       CAST(count(*) FILTER (WHERE watermark_ms IS NOT NULL AND window_start_ms + 10000 - 1 <= watermark_ms) AS BIGINT) AS dropped,
       CAST(count(*) FILTER (WHERE watermark_ms IS NULL OR window_start_ms + 10000 - 1 > watermark_ms) AS BIGINT) AS live,
       count(*) FILTER (WHERE watermark_ms IS NULL OR window_start_ms + 10000 - 1 > watermark_ms) / count(*) AS live_share
FROM judged GROUP BY ch, window_start_ms
"""

CHANNEL_WINDOW_REVISIONS_SQL = STARTUP_CTES + """
, clocked AS (
    SELECT ch, ts - ((ts % 10000) + 10000) % 10000 AS window_start_ms, kafka_ts, kafka_partition, msg_offset,
           max(least(ts, epoch_ms(kafka_ts))) OVER (ORDER BY kafka_ts, kafka_partition, msg_offset
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM decoded
),
judged AS (SELECT *, CASE WHEN window_start_ms + 9999 <= clock THEN 1 ELSE 0 END AS late FROM clocked),
ranked_late AS (
    SELECT *, sum(1 - late) OVER (PARTITION BY ch, window_start_ms) AS on_time,
           sum(late) OVER (PARTITION BY ch, window_start_ms ORDER BY kafka_ts, kafka_partition, msg_offset
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nth
    FROM judged
),
revisions AS (
    SELECT DISTINCT ch, window_start_ms, 1 AS revision, on_time AS cnt FROM ranked_late WHERE on_time > 0
    UNION ALL
    SELECT ch, window_start_ms, nth + CASE WHEN on_time > 0 THEN 1 ELSE 0 END, on_time + nth FROM ranked_late WHERE late = 1
)
SELECT ch, window_start_ms, window_start_ms + 10000 AS window_end_ms, CAST(revision AS BIGINT) AS revision, true AS is_add, CAST(cnt AS BIGINT) AS cnt FROM revisions
UNION ALL
SELECT ch, window_start_ms, window_start_ms + 10000, CAST(revision AS BIGINT), false, CAST(cnt - 1 AS BIGINT) FROM revisions WHERE revision > 1
"""

CHANNEL_DAILY_DEVICES_SQL = STARTUP_CTES + """
SELECT logDate, ch, count(*) AS startups, count(DISTINCT mid) AS devices
FROM decoded GROUP BY logDate, ch
"""

CATCH_UP_COUNTS_SQL = STARTUP_CTES + """
, commits AS (
    SELECT kafka_partition, committed_offset FROM group_offsets
    WHERE group_id = 'startup_app' AND topic = 'app_startup'
    QUALIFY row_number() OVER (PARTITION BY kafka_partition ORDER BY committed_at DESC, committed_offset DESC) = 1
),
ends AS (SELECT kafka_partition, max(msg_offset) + 1 AS log_end FROM startup_raw GROUP BY kafka_partition),
starts AS (
    SELECT kafka_partition, log_end, COALESCE(committed_offset, log_end) AS start_offset
    FROM ends LEFT JOIN commits USING (kafka_partition)
)
SELECT s.kafka_partition, start_offset, count(c.msg_offset) AS read_cnt,
       count(c.msg_offset) FILTER (WHERE c.decoded) AS decoded_cnt,
       count(c.msg_offset) FILTER (WHERE NOT c.decoded) AS rejected_cnt,
       greatest(start_offset, log_end) AS next_offset
FROM starts s LEFT JOIN checked c ON c.kafka_partition = s.kafka_partition AND c.msg_offset >= start_offset
GROUP BY s.kafka_partition, start_offset, log_end
"""
