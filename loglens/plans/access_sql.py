"""Reference SQL (DuckDB dialect) for the access-log queries.

Each constant states what one query of ``loglens.plans.access_logs`` returns,
written independently of the Spark code over the raw ``access_lines`` table.
The test suite runs them in DuckDB and compares the results.
"""

# Eligible lines parsed into access-log rows.
ACCESS_LOG_SQL = r"""
WITH lines AS (
  SELECT file_path, line_no, regexp_replace(value, '^\s+|\s+$', '', 'g') AS l
  FROM access_lines
  WHERE NOT (suffix(file_path, '.filepart') OR regexp_matches(file_path, '(^|/)backup(/|$)'))
)
SELECT file_path, line_no,
  nullif(regexp_extract(l, '^(\S+)\s+\S', 1), '') AS host,
  try_strptime(nullif(regexp_extract(l, '\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2}) [+-]\d{4}\]', 1), ''),
               '%d/%b/%Y:%H:%M:%S') AS event_time,
  nullif(regexp_extract(l, '"\w+\s+(\S+)\s+HTTP[^"]*"', 1), '') AS path,
  TRY_CAST(nullif(regexp_extract(l, '(?s)^.*"\s+(\S+)', 1), '') AS INTEGER) AS status,
  TRY_CAST(nullif(regexp_extract(l, '(?:^|\s)(\d+)$', 1), '') AS BIGINT) AS content_size
FROM lines
"""

_LOG = f"({ACCESS_LOG_SQL}) AS log"

STATUS_COUNTS_SQL = f"SELECT status, count(*) AS request_count FROM {_LOG} GROUP BY status"

HOST_COUNTS_SQL = f"SELECT host, count(*) AS request_count FROM {_LOG} GROUP BY host"

PATH_COUNTS_SQL = f"SELECT path, count(*) AS request_count FROM {_LOG} GROUP BY path"

FREQUENT_HOSTS_SQL = f"""
SELECT host FROM {_LOG} WHERE host IS NOT NULL GROUP BY host HAVING count(*) > 3000
"""

UNIQUE_HOST_COUNT_SQL = f"SELECT count(DISTINCT host) AS unique_hosts FROM {_LOG}"

DAILY_UNIQUE_HOSTS_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, count(DISTINCT host) AS unique_hosts
FROM {_LOG} WHERE event_time IS NOT NULL GROUP BY 1
"""

DAILY_PAGE_VIEWS_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, count(*) AS page_views
FROM {_LOG} WHERE event_time IS NOT NULL GROUP BY 1
"""

DAILY_REQUESTS_PER_HOST_SQL = f"""
SELECT day, pv / uv AS avg_host_pv FROM (
  SELECT CAST(event_time AS DATE) AS day, count(*) * 1.0 AS pv, count(DISTINCT host) AS uv
  FROM {_LOG} WHERE event_time IS NOT NULL GROUP BY 1) WHERE uv > 0
"""

NOT_FOUND_TOTAL_SQL = f"SELECT count(*) FILTER (WHERE status = 404) AS not_found FROM {_LOG}"

NOT_FOUND_PATHS_SQL = f"SELECT DISTINCT path FROM {_LOG} WHERE status = 404"

NOT_FOUND_BY_DAY_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, count(*) AS not_found
FROM {_LOG} WHERE status = 404 AND event_time IS NOT NULL GROUP BY 1
"""

NOT_FOUND_BY_HOUR_SQL = f"""
SELECT CAST(hour(event_time) AS INTEGER) AS hour, count(*) AS not_found
FROM {_LOG} WHERE status = 404 AND event_time IS NOT NULL GROUP BY 1
"""

HOURLY_UNIQUE_HOSTS_SQL = f"""
SELECT CAST(hour(event_time) AS INTEGER) AS hour, count(DISTINCT host) AS unique_hosts
FROM {_LOG} WHERE event_time IS NOT NULL AND host IS NOT NULL GROUP BY 1
"""

FAILED_PATH_COUNTS_SQL = f"""
SELECT path, count(*) AS request_count FROM {_LOG} WHERE status <> 200 GROUP BY path
"""

NOT_FOUND_PATH_COUNTS_SQL = f"""
SELECT path, count(*) AS request_count FROM {_LOG} WHERE status = 404 GROUP BY path
ORDER BY request_count DESC, path ASC NULLS FIRST LIMIT 20
"""

NOT_FOUND_HOST_COUNTS_SQL = f"""
SELECT host, count(*) AS request_count FROM {_LOG} WHERE status = 404 GROUP BY host
ORDER BY request_count DESC, host ASC NULLS FIRST LIMIT 25
"""

TOP_NOT_FOUND_DAYS_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, count(*) AS not_found
FROM {_LOG} WHERE status = 404 AND event_time IS NOT NULL GROUP BY 1
ORDER BY not_found DESC, day ASC LIMIT 5
"""

TOP_FAILED_PATHS_SQL = f"""
SELECT path, count(*) AS request_count FROM {_LOG} WHERE status <> 200 GROUP BY path
ORDER BY request_count DESC, path ASC NULLS FIRST LIMIT 10
"""

CONTENT_SIZE_STATS_SQL = f"""
SELECT avg(coalesce(content_size, 0)) AS avg_size, max(coalesce(content_size, 0)) AS max_size,
       min(coalesce(content_size, 0)) AS min_size
FROM {_LOG}
"""

CONTENT_SIZE_SUMMARY_SQL = f"""
SELECT count(*) AS size_count, avg(coalesce(content_size, 0)) AS mean_size,
       stddev_samp(coalesce(content_size, 0)) AS stddev_size,
       min(coalesce(content_size, 0)) AS min_size, max(coalesce(content_size, 0)) AS max_size
FROM {_LOG}
"""

DAILY_TRAFFIC_OVERVIEW_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, count(*) AS page_views, count(DISTINCT host) AS unique_hosts,
       count(*) FILTER (WHERE status = 404) AS not_found, count(*) FILTER (WHERE status <> 200) AS failed,
       count(*) FILTER (WHERE content_size IS NULL) AS missing_sizes, avg(coalesce(content_size, 0)) AS avg_size
FROM {_LOG} WHERE event_time IS NOT NULL GROUP BY 1
"""

DAILY_REPORT_COMPAT_SQL = f"""
SELECT CAST(day(event_time) AS INTEGER) AS day, count(*) AS page_views, count(DISTINCT host) AS unique_hosts,
       count(*) FILTER (WHERE status = 404) AS not_found
FROM {_LOG} WHERE event_time IS NOT NULL GROUP BY 1
"""

TUMBLING_PAGE_VIEWS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end, count(*) AS page_views
FROM {_LOG} WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

TUMBLING_NOT_FOUND_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end, count(*) AS not_found
FROM {_LOG} WHERE event_time IS NOT NULL AND status = 404 GROUP BY 1, 2
"""

LINE_QUALITY_SQL = r"""
SELECT count(*) AS total_lines, count(*) FILTER (WHERE value IS NULL) AS null_lines,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT regexp_matches(value, '[0-9]$')) AS non_numeric_tail
FROM access_lines
WHERE NOT (suffix(file_path, '.filepart') OR regexp_matches(file_path, '(^|/)backup(/|$)'))
"""

INCOMPLETE_ROWS_SQL = f"""
SELECT * FROM {_LOG}
WHERE host IS NULL OR event_time IS NULL OR path IS NULL OR status IS NULL OR content_size IS NULL
"""

FAILED_REQUESTS_SQL = f"SELECT * FROM {_LOG} WHERE status <> 200"

NOT_FOUND_REQUESTS_SQL = f"SELECT * FROM {_LOG} WHERE status = 404"

CONTENT_SIZE_FILL_SQL = f"""
SELECT file_path, line_no, host, event_time, path, status, coalesce(content_size, 0) AS content_size FROM {_LOG}
"""

# Query name -> reference SQL.
BY_QUERY = {
    "access_log_parse": ACCESS_LOG_SQL,
    "status_counts": STATUS_COUNTS_SQL,
    "host_counts": HOST_COUNTS_SQL,
    "path_counts": PATH_COUNTS_SQL,
    "frequent_hosts": FREQUENT_HOSTS_SQL,
    "unique_host_count": UNIQUE_HOST_COUNT_SQL,
    "daily_unique_hosts": DAILY_UNIQUE_HOSTS_SQL,
    "daily_page_views": DAILY_PAGE_VIEWS_SQL,
    "daily_requests_per_host": DAILY_REQUESTS_PER_HOST_SQL,
    "not_found_total": NOT_FOUND_TOTAL_SQL,
    "not_found_paths": NOT_FOUND_PATHS_SQL,
    "not_found_by_day": NOT_FOUND_BY_DAY_SQL,
    "not_found_by_hour": NOT_FOUND_BY_HOUR_SQL,
    "hourly_unique_hosts": HOURLY_UNIQUE_HOSTS_SQL,
    "top_failed_paths": TOP_FAILED_PATHS_SQL,
    "top_not_found_paths": NOT_FOUND_PATH_COUNTS_SQL,
    "top_not_found_hosts": NOT_FOUND_HOST_COUNTS_SQL,
    "top_not_found_days": TOP_NOT_FOUND_DAYS_SQL,
    "content_size_stats": CONTENT_SIZE_STATS_SQL,
    "content_size_summary": CONTENT_SIZE_SUMMARY_SQL,
    "daily_traffic_overview": DAILY_TRAFFIC_OVERVIEW_SQL,
    "daily_report_compat": DAILY_REPORT_COMPAT_SQL,
    "tumbling_page_views": TUMBLING_PAGE_VIEWS_SQL,
    "tumbling_not_found": TUMBLING_NOT_FOUND_SQL,
    "line_quality_profile": LINE_QUALITY_SQL,
    "incomplete_rows": INCOMPLETE_ROWS_SQL,
    "failed_requests": FAILED_REQUESTS_SQL,
    "not_found_requests": NOT_FOUND_REQUESTS_SQL,
    "content_size_fill": CONTENT_SIZE_FILL_SQL,
}
