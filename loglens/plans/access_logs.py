"""Access-log queries over ``<root>/access_lines.parquet``.

Each function takes the session and the folder holding the tables, reads the
raw lines, keeps the lines of finished live files, parses them with built-in
expressions and runs one operator. Column pruning and the file-path filter
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import clf
from loglens.functions.labels import endwindow, millis_range
from loglens.operators import cohorts, quality, report, sequences, sketches, windows
from loglens.operators.parse import ACCESS_FIELDS, eligible_lines, parse_access_log
from loglens.session import configure, scratch_path
from loglens.sources.tables import read_table, spread

KEY = ("file_path", "line_no")

# Fields each query reads; only these are parsed.
TIME, HOST, PATH, STATUS, SIZE = ("event_time",), ("host",), ("path",), ("status",), ("content_size",)
TIME_HOST, TIME_STATUS = ("event_time", "host"), ("event_time", "status")
STATUS_PATH, STATUS_HOST = ("status", "path"), ("status", "host")
OVERVIEW = ("event_time", "host", "status", "content_size")


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return spread(eligible_lines(read_table(spark, root, "access_lines")), "file_path", "line_no")


def access_log(spark: SparkSession, root: str, keep: tuple[str, ...] = KEY,
               fields: tuple[str, ...] = ACCESS_FIELDS) -> DataFrame:
    """Parsed lines; ``fields`` limits parsing to the columns a query reads."""
    return parse_access_log(raw_lines(spark, root), keep=keep, fields=fields)


def cleaned_log(spark: SparkSession, root: str, keep: tuple[str, ...] = (),
                fields: tuple[str, ...] = ACCESS_FIELDS) -> DataFrame:
    return quality.fill_content_size(access_log(spark, root, keep, fields))


def access_log_parse(spark: SparkSession, root: str) -> DataFrame:
    return access_log(spark, root)


def event_time_parse(spark: SparkSession, root: str) -> DataFrame:
    line = clf.strip(F.col("value"))
    return raw_lines(spark, root).select(
        *KEY, clf.event_time(line).alias("event_time"), clf.event_instant(line).alias("event_instant"))


def incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.incomplete_rows(access_log(spark, root))


def line_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.line_quality(raw_lines(spark, root))


def content_size_fill(spark: SparkSession, root: str) -> DataFrame:
    return cleaned_log(spark, root, KEY)


def failed_requests(spark: SparkSession, root: str) -> DataFrame:
    return quality.failed_requests(access_log(spark, root))


def not_found_requests(spark: SparkSession, root: str) -> DataFrame:
    return quality.not_found_requests(access_log(spark, root))


def column_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_profile(access_log(spark, root, ()))


def content_size_summary(spark: SparkSession, root: str) -> DataFrame:
    return report.content_size_summary(cleaned_log(spark, root, (), SIZE))


def content_size_stats(spark: SparkSession, root: str) -> DataFrame:
    return report.content_size_stats(cleaned_log(spark, root, (), SIZE))


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    return report.status_counts(access_log(spark, root, (), STATUS))


def host_counts(spark: SparkSession, root: str) -> DataFrame:
    return report.host_counts(access_log(spark, root, (), HOST))


def frequent_hosts(spark: SparkSession, root: str, threshold: int = 3000) -> DataFrame:
    return report.frequent_hosts(access_log(spark, root, (), HOST), threshold)


def path_counts(spark: SparkSession, root: str, ascending: bool = False) -> DataFrame:
    return report.path_counts(access_log(spark, root, (), PATH), ascending=ascending)


def unique_host_count(spark: SparkSession, root: str) -> DataFrame:
    return report.unique_host_count(access_log(spark, root, (), HOST))


def daily_unique_hosts(spark: SparkSession, root: str) -> DataFrame:
    return report.daily_unique_hosts(access_log(spark, root, (), TIME_HOST))


def daily_page_views(spark: SparkSession, root: str) -> DataFrame:
    return report.daily_page_views(access_log(spark, root, (), TIME))


def daily_requests_per_host(spark: SparkSession, root: str) -> DataFrame:
    return report.daily_requests_per_host(access_log(spark, root, (), TIME_HOST))


def not_found_total(spark: SparkSession, root: str) -> DataFrame:
    return report.not_found_total(access_log(spark, root, (), STATUS))


def not_found_paths(spark: SparkSession, root: str) -> DataFrame:
    return report.not_found_paths(access_log(spark, root, (), STATUS_PATH))


def not_found_by_day(spark: SparkSession, root: str) -> DataFrame:
    return report.not_found_by_day(access_log(spark, root, (), TIME_STATUS))


def not_found_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return report.not_found_by_hour(access_log(spark, root, (), TIME_STATUS))


def hourly_unique_hosts(spark: SparkSession, root: str) -> DataFrame:
    return report.hourly_unique_hosts(access_log(spark, root, (), TIME_HOST))


def top_failed_paths(spark: SparkSession, root: str, n: int | None = 10) -> DataFrame:
    return report.top_failed_paths(access_log(spark, root, (), STATUS_PATH), n)


def top_not_found_paths(spark: SparkSession, root: str, n: int | None = 20) -> DataFrame:
    return report.top_not_found_paths(access_log(spark, root, (), STATUS_PATH), n)


def top_not_found_hosts(spark: SparkSession, root: str, n: int | None = 25) -> DataFrame:
    return report.top_not_found_hosts(access_log(spark, root, (), STATUS_HOST), n)


def top_not_found_days(spark: SparkSession, root: str, n: int | None = 5) -> DataFrame:
    return report.top_not_found_days(access_log(spark, root, (), TIME_STATUS), n)


def daily_traffic_overview(spark: SparkSession, root: str) -> DataFrame:
    return report.daily_traffic_overview(access_log(spark, root, (), OVERVIEW))


def daily_report_compat(spark: SparkSession, root: str) -> DataFrame:
    return report.daily_report_compat(access_log(spark, root, (), OVERVIEW))


def approx_daily_unique_hosts(spark: SparkSession, root: str) -> DataFrame:
    return report.approx_daily_unique_hosts(access_log(spark, root, (), TIME_HOST))


def tumbling_page_views(spark: SparkSession, root: str, size: str = "5 minutes") -> DataFrame:
    return windows.tumbling_page_views(access_log(spark, root, (), TIME), size)


def tumbling_not_found(spark: SparkSession, root: str, size: str = "5 minutes") -> DataFrame:
    return windows.tumbling_not_found(access_log(spark, root, (), TIME_STATUS), size)


def sliding_page_views(spark: SparkSession, root: str, size: str = "10 minutes",
                       slide: str = "5 minutes") -> DataFrame:
    return windows.sliding_page_views(access_log(spark, root, (), TIME), size, slide)


def window_labels(spark: SparkSession, root: str) -> DataFrame:
    views = windows.tumbling_page_views(access_log(spark, root, (), TIME))
    return views.select("window_start", "window_end", endwindow(F.col("window_end")).alias("endwindow"),
                        millis_range(F.col("window_start"), F.col("window_end")).alias("window"), "page_views")


def visit_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    return cohorts.visit_sessions(access_log(spark, root, (), ("host", "event_instant", "path")), gap_minutes)


def visitor_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Common visitors of any two days, from one stored summary for each day."""
    path = scratch_path(spark, "daily_visitors", fresh=True)
    sketches.daily_visitors(access_log(spark, root, (), TIME_HOST)).write.parquet(path)
    return sketches.visitor_overlap(spark.read.parquet(path))


def response_size_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.size_percentiles(sketches.response_sizes(cleaned_log(spark, root, (), ("event_time", "path", "content_size"))))


def page_transitions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    return sequences.page_transitions(access_log(spark, root, KEY, ("host", "event_instant", "path")), gap_minutes)


def failure_rate_watch(spark: SparkSession, root: str) -> DataFrame:
    return sequences.failure_rate_watch(access_log(spark, root, (), ("event_instant", "status")))
