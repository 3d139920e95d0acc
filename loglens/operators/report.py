"""Batch access-log report: sizes, statuses, hosts, paths, visitors and 404s.

Each function takes a parsed ``access_log`` DataFrame (usually after
``fill_content_size``) and returns a small result. Counts are partial
aggregates combined after the shuffle, so a hot host or path costs one row
per map task, not one row per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.quality import failed_requests, not_found_requests


def day_of(ts: Column) -> Column:
    """Calendar date of the logged clock time."""
    return F.to_date(ts)


def content_size_summary(log: DataFrame) -> DataFrame:
    """count, mean, sample standard deviation, min and max of ``content_size``."""
    size = F.col("content_size")
    return log.agg(
        F.count(F.lit(1)).alias("size_count"),
        F.avg(size).alias("mean_size"),
        F.stddev_samp(size).alias("stddev_size"),
        F.min(size).alias("min_size"),
        F.max(size).alias("max_size"),
    )


def content_size_stats(log: DataFrame) -> DataFrame:
    size = F.col("content_size")
    return log.agg(F.avg(size).alias("avg_size"), F.max(size).alias("max_size"), F.min(size).alias("min_size"))


def _ranked_counts(df: DataFrame, key: str, count_name: str, n: int | None,
                   ascending: bool = False) -> DataFrame:
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    order = F.col(count_name).asc() if ascending else F.col(count_name).desc()
    ranked = counts.orderBy(order, F.col(key).asc_nulls_first())
    return ranked if n is None else ranked.limit(n)


def status_counts(log: DataFrame) -> DataFrame:
    """Requests per status, NULL status included, ordered by status."""
    return (log.groupBy("status").agg(F.count(F.lit(1)).alias("request_count"))
            .orderBy(F.col("status").asc_nulls_first()))


def host_counts(log: DataFrame, n: int | None = None) -> DataFrame:
    """Requests per host, busiest first; every host unless ``n`` is given."""
    return _ranked_counts(log, "host", "request_count", n)


def frequent_hosts(log: DataFrame, threshold: int = 3000) -> DataFrame:
    """Hosts with strictly more than ``threshold`` requests."""
    counts = log.filter(F.col("host").isNotNull()).groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") > threshold).select("host")


def path_counts(log: DataFrame, ascending: bool = False, n: int | None = None) -> DataFrame:
    """Requests per path; descending by default, ties by path."""
    return _ranked_counts(log, "path", "request_count", n, ascending=ascending)


def unique_host_count(log: DataFrame) -> DataFrame:
    return log.agg(F.count_distinct("host").alias("unique_hosts"))


def _by_day(log: DataFrame) -> DataFrame:
    return log.filter(F.col("event_time").isNotNull()).withColumn("day", day_of(F.col("event_time")))


def daily_unique_hosts(log: DataFrame) -> DataFrame:
    return _by_day(log).groupBy("day").agg(F.count_distinct("host").alias("unique_hosts"))


def daily_page_views(log: DataFrame) -> DataFrame:
    return _by_day(log).groupBy("day").agg(F.count(F.lit(1)).alias("page_views"))


def daily_requests_per_host(log: DataFrame) -> DataFrame:
    """Page views per distinct host and day, from one aggregation (no join)."""
    per_day = _by_day(log).groupBy("day").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("host").alias("uv"))
    return per_day.filter(F.col("uv") > 0).select("day", (F.col("pv") / F.col("uv")).alias("avg_host_pv"))


def not_found_total(log: DataFrame) -> DataFrame:
    return log.agg(F.count_if(F.col("status") == 404).alias("not_found"))


def not_found_paths(log: DataFrame) -> DataFrame:
    return not_found_requests(log).select("path").distinct()


def not_found_by_day(log: DataFrame) -> DataFrame:
    return (_by_day(not_found_requests(log)).groupBy("day").agg(F.count(F.lit(1)).alias("not_found"))
            .orderBy("day"))


def not_found_by_hour(log: DataFrame) -> DataFrame:
    hits = not_found_requests(log).filter(F.col("event_time").isNotNull())
    return (hits.groupBy(F.hour("event_time").alias("hour")).agg(F.count(F.lit(1)).alias("not_found"))
            .orderBy(F.col("not_found").desc(), F.col("hour").asc()))


def hourly_unique_hosts(log: DataFrame) -> DataFrame:
    """Distinct hosts per hour of day, all dates folded together."""
    seen = log.filter(F.col("event_time").isNotNull() & F.col("host").isNotNull())
    return seen.groupBy(F.hour("event_time").alias("hour")).agg(F.count_distinct("host").alias("unique_hosts"))


def top_failed_paths(log: DataFrame, n: int | None = 10) -> DataFrame:
    return _ranked_counts(failed_requests(log), "path", "request_count", n)


def top_not_found_paths(log: DataFrame, n: int | None = 20) -> DataFrame:
    return _ranked_counts(not_found_requests(log), "path", "request_count", n)


def top_not_found_hosts(log: DataFrame, n: int | None = 25) -> DataFrame:
    return _ranked_counts(not_found_requests(log), "host", "request_count", n)


def top_not_found_days(log: DataFrame, n: int | None = 5) -> DataFrame:
    per_day = _by_day(not_found_requests(log)).groupBy("day").agg(F.count(F.lit(1)).alias("not_found"))
    ranked = per_day.orderBy(F.col("not_found").desc(), F.col("day").asc())
    return ranked if n is None else ranked.limit(n)


def daily_traffic_overview(log: DataFrame) -> DataFrame:
    """Page views, visitors, 404s, failures, missing sizes and mean size per day."""
    status, size = F.col("status"), F.col("content_size")
    return _by_day(log).groupBy("day").agg(
        F.count(F.lit(1)).alias("page_views"),
        F.count_distinct("host").alias("unique_hosts"),
        F.count_if(status == 404).alias("not_found"),
        F.count_if(status != 200).alias("failed"),
        F.count_if(size.isNull()).alias("missing_sizes"),
        F.avg(F.coalesce(size, F.lit(0))).alias("avg_size"),
    )


def daily_report_compat(log: DataFrame) -> DataFrame:
    """Day-of-month report that merges months, as older reports grouped days."""
    timed = log.filter(F.col("event_time").isNotNull())
    return timed.groupBy(F.dayofmonth("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("page_views"),
        F.count_distinct("host").alias("unique_hosts"),
        F.count_if(F.col("status") == 404).alias("not_found"),
    )


# Sketch precision: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14


def daily_host_sketches(log: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Mergeable HyperLogLog sketch of the hosts of each day."""
    return _by_day(log).groupBy("day").agg(F.hll_sketch_agg("host", lg_k).alias("sketch"))


def merge_day_sketches(sketches: DataFrame) -> DataFrame:
    """Union sketches of separately summarised parts and estimate per day."""
    merged = sketches.groupBy("day").agg(F.hll_union_agg("sketch", True).alias("sketch"))
    return merged.select("day", F.hll_sketch_estimate("sketch").alias("unique_hosts_estimate"))


def approx_daily_unique_hosts(log: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct hosts per day with a bounded relative error."""
    return merge_day_sketches(daily_host_sketches(log, lg_k))
