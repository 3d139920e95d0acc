"""The seven access-log report tables, kept up to date as log files arrive.

Each load counts the lines of new files only and stores the counts: requests by
day and host, by status, day and hour, and by path among failed requests. These
three can be added up, so the reports of the whole log follow from the stored
counts of all loads without reading a log line again. Visitors stay exact because
hosts are stored, not their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.parse import parse_access_log
from loglens.plans.report_job import REPORTS
from loglens.session import configure
from loglens.sinks.loads import add_rows, finish_load, lines_of_new_files, new_load, read_loads
from loglens.sinks.reports import write_report

COUNTS = "kind string, day date, host string, status int, hour int, path string, requests bigint"
#: What the rows of each kind are counted by.
KEYS = {"host": ["day", "host"], "status": ["status", "day", "hour"], "path": ["failed", "path"]}


def request_counts(log: DataFrame) -> DataFrame:
    """All counts that the reports need, from one pass over ``host``, ``event_time``, ``path`` and ``status``."""
    failed = F.coalesce(F.col("status") != 200, F.lit(False))
    rows = log.select(F.to_date("event_time").alias("day"), "host", "status", F.hour("event_time").alias("hour"),
                      failed.alias("failed"), F.when(failed, F.col("path")).alias("path"))
    by = dict.fromkeys(key for keys in KEYS.values() for key in keys)
    kind = F.when(F.grouping("host") == 0, "host").when(F.grouping("status") == 0, "status").otherwise("path")
    counts = rows.groupingSets(list(KEYS.values()), *by).agg(kind.alias("kind"), F.count("*").alias("requests"))
    return counts.filter("kind <> 'path' OR failed").select("kind", "day", "host", "status", "hour", "path", "requests")


def reports_from_counts(counts: DataFrame, threshold: int = 3000) -> dict[str, DataFrame]:
    """The seven report tables from stored counts of any number of loads."""
    def total(kind: str, *keys: str, name: str = "request_count", where: str = "true") -> DataFrame:
        return counts.filter(F.col("kind") == kind).filter(where).groupBy(*keys).agg(F.sum("requests").alias(name))

    visits = total("host", "day", "host", where="day IS NOT NULL").groupBy("day").agg(
        F.sum("request_count").alias("views"), F.count("host").alias("unique_hosts"))
    not_found = "status = 404 AND day IS NOT NULL"
    return {
        "status_counts": total("status", "status"),
        "frequent_hosts": total("host", "host", where="host IS NOT NULL").filter(F.col("request_count") > threshold).select("host"),
        "top_failed_paths": total("path", "path"),
        "daily_unique_hosts": visits.select("day", "unique_hosts"),
        "daily_requests_per_host": visits.filter("unique_hosts > 0").select(
            "day", (F.col("views") / F.col("unique_hosts")).alias("avg_host_pv")),
        "not_found_by_day": total("status", "day", name="not_found", where=not_found),
        "not_found_by_hour": total("status", "hour", name="not_found", where=not_found),
    }


def stored_counts(spark: SparkSession, table: str) -> DataFrame:
    return read_loads(spark, table, "counts", COUNTS)


def add_log_files(lines: DataFrame, table: str) -> bool:
    """Count the new files among ``lines`` (file_path, line_no, value) and replace the reports below ``<table>/reports``.

    Files may come in any order and again; nothing happens if none is new. If a
    run breaks off, the next one, with any files, brings the reports up to date.
    Returns whether there were new files.
    """
    spark = configure(lines.sparkSession)
    new = lines_of_new_files(lines, table)
    found = not new.isEmpty()
    if found:
        load = new_load()
        log = parse_access_log(new, fields=("host", "event_time", "path", "status"))
        add_rows(request_counts(log), table, "counts", load, "kind")
        finish_load(new, table, load)
    for name, report in reports_from_counts(stored_counts(spark, table)).items():
        write_report(report.coalesce(1) if name not in ("top_failed_paths", "frequent_hosts") else report,
                     f"{table}/reports", name)
    return found


def report_items(spark: SparkSession, table: str) -> DataFrame:
    """(report, item, value): a row for each row of the stored report tables; a frequent host has its requests as value."""
    hosts = stored_counts(spark, table).filter("kind = 'host'").groupBy("host").agg(F.sum("requests").alias("requests"))
    result = None
    for name in REPORTS:
        rows = spark.read.parquet(f"{table}/reports/{name}")
        if name == "frequent_hosts":
            rows = rows.join(hosts, "host")
        item, value = rows.columns
        part = rows.select(F.lit(name).alias("report"), F.col(item).cast("string").alias("item"),
                           F.col(value).cast("double").alias("value"))
        result = part if result is None else result.unionAll(part)
    return result
