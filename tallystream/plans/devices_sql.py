"""Reference SQL (DuckDB dialect) for the device jobs, over ``startup_raw`` as a view."""

from .startup_sql import STARTUP_CTES

FIRST_STARTUP_OF_DEVICE_AND_DAY_SQL = STARTUP_CTES + """
SELECT logDate, mid, kafka_partition, msg_offset, uid, area, os, ch, vs, logHour, ts
FROM decoded WHERE mid IS NOT NULL AND logDate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY logDate, mid ORDER BY kafka_ts, kafka_partition, msg_offset) = 1
"""

LATEST_STARTUP_OF_DEVICE_SQL = STARTUP_CTES + """
SELECT mid, kafka_partition, msg_offset, uid, appid, area, os, ch, logType, vs, logDate, logHour, logHourMinute, ts
FROM decoded WHERE mid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY mid ORDER BY ts DESC, kafka_ts DESC, kafka_partition DESC, msg_offset DESC) = 1
"""

CHANNEL_RETENTION_SQL = STARTUP_CTES + """
, known AS (SELECT * FROM decoded WHERE mid IS NOT NULL AND logDate IS NOT NULL),
gained AS (
    SELECT mid, logDate AS first_day, ch FROM known
    QUALIFY row_number() OVER (PARTITION BY mid ORDER BY logDate, kafka_ts, kafka_partition, msg_offset) = 1
),
cohorts AS (SELECT first_day, ch, count(*) AS cohort_devices FROM gained GROUP BY ALL)
SELECT g.first_day, g.ch, k.logDate AS active_day, count(DISTINCT k.mid) AS devices,
       any_value(c.cohort_devices) AS cohort_devices
FROM known k JOIN gained g USING (mid)
JOIN cohorts c ON c.first_day = g.first_day AND c.ch IS NOT DISTINCT FROM g.ch
GROUP BY g.first_day, g.ch, k.logDate
"""

DEVICE_HISTORY_SQL = STARTUP_CTES + """
, moments AS (
    SELECT mid, ts, {'uid': uid, 'area': area, 'os': os, 'ch': ch, 'vs': vs} AS traits FROM decoded WHERE mid IS NOT NULL AND ts > 0
    QUALIFY row_number() OVER (PARTITION BY mid, ts ORDER BY kafka_ts DESC, kafka_partition DESC, msg_offset DESC) = 1
),
changes AS (
    SELECT * FROM moments
    QUALIFY row_number() OVER (PARTITION BY mid ORDER BY ts) = 1
         OR lag(traits) OVER (PARTITION BY mid ORDER BY ts) IS DISTINCT FROM traits
)
SELECT mid, ts AS valid_from, lead(ts) OVER (PARTITION BY mid ORDER BY ts) AS valid_to,
       traits.uid AS uid, traits.area AS area, traits.os AS os, traits.ch AS ch, traits.vs AS vs
FROM changes
"""

LINKED_DEVICES_SQL = STARTUP_CTES + """
, links AS (
    SELECT DISTINCT mid, nullif(uid, '') AS uid FROM decoded WHERE mid <> ''
),
reached AS (
    WITH RECURSIVE steps AS (
        SELECT DISTINCT mid, mid AS other FROM links
        UNION
        SELECT s.mid, b.mid FROM steps s JOIN links a ON a.mid = s.other JOIN links b ON b.uid = a.uid
    )
    SELECT * FROM steps
)
SELECT r.mid, min(r.other) AS person, count(DISTINCT r.other) AS devices, count(DISTINCT l.uid) AS users
FROM reached r JOIN links l ON l.mid = r.other
GROUP BY r.mid
"""
