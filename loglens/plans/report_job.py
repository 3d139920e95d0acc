"""The batch access-log report job.

Parse the log folder once and store the parsed rows as Parquet; every later
step scans that table (pruned to the columns it needs) instead of re-running
the regular expressions over raw text, and the stored table cuts the lineage,
so a lost executor costs a re-read, not a re-parse. Then profile NULLs before
and after filling sizes, and replace the seven report tables.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import quality, report
from loglens.plans.access_logs import access_log
from loglens.session import scratch_path
from loglens.sinks.reports import write_report

REPORTS = {
    "status_counts": report.status_counts,
    "frequent_hosts": lambda log: report.frequent_hosts(log, 3000),
    "top_failed_paths": lambda log: report.top_failed_paths(log, None),
    "daily_unique_hosts": report.daily_unique_hosts,
    "daily_requests_per_host": report.daily_requests_per_host,
    "not_found_by_day": report.not_found_by_day,
    "not_found_by_hour": report.not_found_by_hour,
}


def run_access_report(spark: SparkSession, root: str, target: str,
                      jdbc_properties: dict[str, str] | None = None) -> DataFrame:
    """Run the report over ``<root>/access_lines`` and store it under ``target``.

    ``target`` is a folder or a ``jdbc:`` URL, whose driver, user and password
    ``jdbc_properties`` may give. Returns (report, row_count) of
    the stored tables; a rerun replaces every table.
    """
    staged = f"{target.rstrip('/')}/_parsed" if not target.startswith("jdbc:") else scratch_path(
        spark, "access_report", _digest(root), "_parsed")
    access_log(spark, root, ()).write.mode("overwrite").parquet(staged)
    log = spark.read.parquet(staged)
    cleaned = quality.fill_content_size(log)
    jobs = {"null_profile": quality.null_profile(log)}
    jobs.update({name: build(cleaned) for name, build in REPORTS.items()})

    def store(name: str) -> tuple[str, int]:
        write_report(jobs[name], target, name, jdbc_properties=jdbc_properties)
        return name, _stored_rows(spark, target, name, jdbc_properties)

    # The report tables are small, independent jobs; submitting them together
    # keeps the executors busy between their short stages.
    with ThreadPoolExecutor(max_workers=4) as pool:
        stored = dict(pool.map(store, list(jobs)))
    counts = [(name, stored[name]) for name in REPORTS]
    return spark.createDataFrame(counts, "report string, row_count bigint")


def _stored_rows(spark: SparkSession, target: str, table: str, jdbc_properties: dict[str, str] | None) -> int:
    if target.startswith("jdbc:"):
        return spark.read.jdbc(target, table, properties=jdbc_properties or {}).count()
    return spark.read.parquet(f"{target.rstrip('/')}/{table}").count()


def _digest(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:12]


def access_report_batch(spark: SparkSession, root: str) -> DataFrame:
    """The report job with its tables in the shared checkpoint folder."""
    target = scratch_path(spark, "access_report", _digest(root))
    return run_access_report(spark, root, target)
