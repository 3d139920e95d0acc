"""Reference SQL (DuckDB dialect) for the behaviour-topic queries.

Each constant states what one query of ``loglens.plans.behavior`` returns,
written independently of the Spark code over the raw ``behavior_records``
table. The test suite runs them in DuckDB and compares the results.
"""

# The access-line prefix a valid behaviour line starts with; the status and the
# size are captured.
_PREFIX = (r'^\S+ - - \[\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\] '
           r'"\w+\s+\S+\s+HTTP[^"]*" (\d{3}) (\d+)')

TOPIC_LINES_SQL = r"""
SELECT "partition", "offset", "timestamp", try(decode(value)) AS line FROM behavior_records
"""

LINE_VALIDATION_SQL = f"""
WITH rec AS (
  SELECT "partition", "offset", regexp_replace(try(decode(value)), '\\s+$', '') AS line FROM behavior_records)
SELECT "partition", "offset", line,
       coalesce(regexp_matches(line, '{_PREFIX}') AND regexp_extract(line, '{_PREFIX}', 1) <> '000', false) AS valid
FROM rec
"""

BEHAVIOR_LOG_SQL = f"""
WITH checked AS ({LINE_VALIDATION_SQL}),
fields AS (
  SELECT "partition", "offset", line,
    string_split_regex(regexp_replace(regexp_extract(line, '{_PREFIX}(?s)(.*)$', 3), '^\\s+|\\s+$', '', 'g'),
                       '\\s+') AS f
  FROM checked WHERE valid)
SELECT "partition", "offset",
  nullif(regexp_extract(line, '^(\\S+)\\s+\\S', 1), '') AS host,
  try_strptime(nullif(regexp_extract(line, '\\[(\\d{{2}}/[A-Za-z]{{3}}/\\d{{4}}:\\d{{2}}:\\d{{2}}:\\d{{2}}) [+-]\\d{{4}}\\]', 1), ''),
               '%d/%b/%Y:%H:%M:%S') AS event_time,
  nullif(regexp_extract(line, '"\\w+\\s+(\\S+)\\s+HTTP[^"]*"', 1), '') AS path,
  TRY_CAST(nullif(regexp_extract(line, '(?s)^.*"\\s+(\\S+)', 1), '') AS INTEGER) AS status,
  TRY_CAST(regexp_extract(line, '{_PREFIX}', 2) AS BIGINT) AS content_size,
  nullif(f[2], '') AS user_id, nullif(f[1], '') AS mid_id, nullif(f[3], '') AS user_event,
  nullif(f[4], '') AS device_status, nullif(f[5], '') AS province, nullif(f[6], '') AS city
FROM fields
"""

_TIMED = f"(SELECT * FROM ({BEHAVIOR_LOG_SQL}) WHERE event_time IS NOT NULL) AS log"


def _bucket(interval: str) -> str:
    return (f"time_bucket(INTERVAL {interval}, event_time) AS window_start, "
            f"time_bucket(INTERVAL {interval}, event_time) + INTERVAL {interval} AS window_end")


DEVICE_STATUS_COUNTS_SQL = f"""
SELECT window_start, window_end, online_count + offline_count + warn_count AS ttl_count,
       online_count, offline_count, warn_count
FROM (SELECT {_bucket('1 DAY')},
        count(*) FILTER (WHERE device_status = 'online') AS online_count,
        count(*) FILTER (WHERE device_status = 'offline') AS offline_count,
        count(*) FILTER (WHERE device_status = 'warn') AS warn_count
      FROM {_TIMED} GROUP BY 1, 2)
"""

USER_EVENT_COUNTS_SQL = f"""
SELECT {_bucket('1 DAY')}, count(*) AS ttl_count,
       count(*) FILTER (WHERE user_event = 'follow') AS follow_count,
       count(*) FILTER (WHERE user_event = 'reg') AS reg_count,
       count(*) FILTER (WHERE user_event = 'order') AS order_count,
       count(*) FILTER (WHERE user_event IS NULL OR user_event NOT IN ('follow', 'reg', 'order')) AS common_count
FROM {_TIMED} GROUP BY 1, 2
"""

ORDER_WINDOW_COUNTS_SQL = f"""
SELECT {_bucket('1 MINUTE')}, count(*) FILTER (WHERE user_event = 'order') AS order_count,
       CAST(0 AS BIGINT) AS cancel_count
FROM {_TIMED} GROUP BY 1, 2
"""

ORDER_CONVERSION_SQL = f"""
SELECT {_bucket('1 MINUTE')}, count(*) FILTER (WHERE user_event = 'follow') AS follow_count,
       count(*) FILTER (WHERE user_event = 'order') AS order_count,
       CAST(round(count(*) FILTER (WHERE user_event = 'order') * 100.0 / count(*)) AS INTEGER) AS order_prop
FROM {_TIMED} GROUP BY 1, 2
"""

DISTINCT_DEVICES_BY_PROVINCE_SQL = f"""
SELECT {_bucket('1 HOUR')}, province AS region, count(DISTINCT mid_id) AS device_count
FROM {_TIMED} WHERE province IS NOT NULL AND mid_id IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_PROVINCES_SQL = f"""
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, region AS province, device_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY device_count DESC, region ASC) AS rank
  FROM ({DISTINCT_DEVICES_BY_PROVINCE_SQL})) WHERE rank <= 11
"""

TOP_CITIES_SQL = f"""
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, city, device_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY device_count DESC, city ASC) AS rank
  FROM (SELECT {_bucket('1 HOUR')}, city, count(DISTINCT mid_id) AS device_count
        FROM {_TIMED} WHERE city IS NOT NULL AND mid_id IS NOT NULL GROUP BY 1, 2, 3)) WHERE rank <= 8
"""

HOST_WINDOW_COUNTS_SQL = f"""
SELECT {_bucket('1 HOUR')}, host, count(*) AS request_count FROM {_TIMED} GROUP BY 1, 2, 3
"""

FIRST_SEEN_DEVICES_SQL = f"""
SELECT mid_id, min(event_time) AS first_seen FROM {_TIMED} WHERE mid_id IS NOT NULL GROUP BY mid_id
"""

USER_EVENT_SHARE_SQL = f"""
SELECT window_start, window_end, kind AS user_event, n AS event_count,
       n * 100.0 / sum(n) OVER (PARTITION BY window_start) AS pct
FROM (SELECT {_bucket('1 DAY')},
        CASE WHEN user_event IN ('follow', 'reg', 'order') THEN user_event ELSE 'common' END AS kind,
        count(*) AS n
      FROM {_TIMED} GROUP BY 1, 2, 3)
"""

ORDER_COUNT_SERIES_SQL = f"""
SELECT window_end,
  list_reverse(list(strftime(window_end, '%H%M')) OVER w) AS dateList,
  list_reverse(list(order_count) OVER w) AS numList,
  list_reverse(list(CAST(0 AS BIGINT)) OVER w) AS numList2
FROM ({ORDER_WINDOW_COUNTS_SQL})
WINDOW w AS (ORDER BY window_end ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
"""

CONVERSION_SERIES_SQL = f"""
SELECT window_end,
  list_reverse(list(strftime(window_end, '%H%M')) OVER w) AS category,
  list_reverse(list(order_count) OVER w) AS barData,
  list_reverse(list(follow_count) OVER w) AS lineData,
  list_reverse(list(order_prop) OVER w) AS rateData
FROM ({ORDER_CONVERSION_SQL})
WINDOW w AS (ORDER BY window_end ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
"""

SERIES_PEAK_SQL = f"""
SELECT window_end, peak.e AS peak_end, peak.c AS peak_count FROM (
  SELECT window_end, max({{'c': order_count, 'e': window_end}}) OVER (
    ORDER BY window_end ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS peak
  FROM ({ORDER_WINDOW_COUNTS_SQL}))
"""

RUNNING_WINDOW_COUNT_SQL = f"""
SELECT "partition", "offset", {_bucket('1 MINUTE')}, event_time,
  count(*) OVER (PARTITION BY time_bucket(INTERVAL 1 MINUTE, event_time) ORDER BY event_time
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM {_TIMED}
"""

RECENT_ALERTS_SQL = f"""
SELECT mid_id, event_time, nullif(concat_ws('/', province, city), '') AS address
FROM {_TIMED} WHERE device_status = 'warn'
ORDER BY event_time DESC, mid_id ASC NULLS FIRST, address ASC NULLS FIRST LIMIT 20
"""

RECENT_DEVICE_EVENTS_SQL = f"""
SELECT mid_id, event_time, device_status, nullif(concat_ws('/', province, city), '') AS address
FROM {_TIMED} WHERE device_status IN ('online', 'offline')
ORDER BY event_time DESC, mid_id ASC NULLS FIRST, device_status ASC NULLS FIRST, address ASC NULLS FIRST LIMIT 20
"""

# Query name -> reference SQL.
BY_QUERY = {
    "topic_line_decode": TOPIC_LINES_SQL,
    "line_validation_split": LINE_VALIDATION_SQL,
    "behavior_log_parse": BEHAVIOR_LOG_SQL,
    "device_status_counts": DEVICE_STATUS_COUNTS_SQL,
    "user_event_counts": USER_EVENT_COUNTS_SQL,
    "order_window_counts": ORDER_WINDOW_COUNTS_SQL,
    "order_conversion": ORDER_CONVERSION_SQL,
    "distinct_devices_by_region": DISTINCT_DEVICES_BY_PROVINCE_SQL,
    "top_provinces_hourly": TOP_PROVINCES_SQL,
    "top_cities_hourly": TOP_CITIES_SQL,
    "host_window_counts": HOST_WINDOW_COUNTS_SQL,
    "first_seen_devices": FIRST_SEEN_DEVICES_SQL,
    "user_event_share": USER_EVENT_SHARE_SQL,
    "order_count_series": ORDER_COUNT_SERIES_SQL,
    "conversion_series": CONVERSION_SERIES_SQL,
    "series_peak": SERIES_PEAK_SQL,
    "running_window_count": RUNNING_WINDOW_COUNT_SQL,
    "recent_alerts": RECENT_ALERTS_SQL,
    "recent_device_events": RECENT_DEVICE_EVENTS_SQL,
}
