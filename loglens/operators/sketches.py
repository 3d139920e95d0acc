"""Small summaries of a day's requests that can be stored, merged and compared.

Each is computed once from the parsed log. Summaries of separate parts of a log
merge into that of the whole, with the same error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^14 hashes for each day: estimates of common hosts are off by about 1% of the hosts of both days.
HASHES_LOG2 = 14
#: Size of a summary of response sizes. The share of smaller ones is off by less than half a percent.
ACCURACY = 800


def daily_visitors(log: DataFrame) -> DataFrame:
    """(day, visitors): a theta sketch of the hosts of each day, from ``event_time`` and ``host``."""
    seen = log.filter("event_time IS NOT NULL AND host IS NOT NULL")
    return seen.groupBy(F.to_date("event_time").alias("day")).agg(
        F.expr(f"theta_sketch_agg(host, {HASHES_LOG2})").alias("visitors"))


def merged_visitors(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("day").agg(F.expr(f"theta_union_agg(visitors, {HASHES_LOG2})").alias("visitors"))


def visitor_overlap(sketches: DataFrame) -> DataFrame:
    """(first_day, second_day, both_estimate, first_only_estimate, second_only_estimate) for all pairs of days."""
    first, second = (sketches.select(F.col("day").alias(f"{name}_day"), F.col("visitors").alias(name))
                     for name in ("first", "second"))
    estimate = lambda sketch, name: F.expr(f"theta_sketch_estimate({sketch})").alias(f"{name}_estimate")
    return first.join(second, F.col("first_day") < F.col("second_day")).select(
        "first_day", "second_day", estimate("theta_intersection(first, second)", "both"),
        estimate("theta_difference(first, second)", "first_only"), estimate("theta_difference(second, first)", "second_only"))


def response_sizes(log: DataFrame) -> DataFrame:
    """(day, path, request_count, sizes): a quantile summary for each day and path, from filled ``content_size``."""
    return log.filter("event_time IS NOT NULL").groupBy(F.to_date("event_time").alias("day"), "path").agg(
        F.count("*").alias("request_count"), F.expr(f"kll_sketch_agg_bigint(content_size, {ACCURACY})").alias("sizes"))


def merged_sizes(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("day", "path").agg(
        F.sum("request_count").alias("request_count"), F.expr(f"kll_merge_agg_bigint(sizes, {ACCURACY})").alias("sizes"))


def size_percentiles(summaries: DataFrame) -> DataFrame:
    """(day, path, request_count, p50_size, p95_size, p99_size), each a size that occurs."""
    at = lambda share: F.expr(f"kll_sketch_get_quantile_bigint(sizes, {share / 100}D)").alias(f"p{share}_size")
    return summaries.select("day", "path", "request_count", at(50), at(95), at(99))
