"""Streaming forms of metrics that Spark cannot run as written on a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.windows import WINDOW_COLS, region_devices


def distinct_devices_stream(log: DataFrame, by: str = "province", size: str = "1 hour") -> DataFrame:
    """Exact distinct devices per window and region on a watermarked stream.

    Streaming ``count_distinct`` is not supported, so rows are de-duplicated on
    (window, region, device), whose state the watermark evicts, and then
    counted. No region's device set is ever held in one state row.
    """
    keyed = region_devices(log, by).select(F.window("event_time", size).alias("w"), F.col(by).alias("region"),
                                           "mid_id", "event_time")
    counts = keyed.dropDuplicates(["w", "region", "mid_id"]).groupBy("w", "region").count()
    return counts.select(F.col("w.start").alias(WINDOW_COLS[0]), F.col("w.end").alias(WINDOW_COLS[1]),
                         "region", F.col("count").alias("device_count"))


def first_seen_devices_stream(log: DataFrame) -> DataFrame:
    """Earliest event time per device on a stream (update mode).

    The state is one row per device and keeps the minimum, so the result does
    not depend on arrival order; a device seen again never adds a row.
    """
    seen = log.filter(F.col("event_time").isNotNull() & F.col("mid_id").isNotNull())
    return seen.groupBy("mid_id").agg(F.min("event_time").alias("first_seen"))


def running_window_count_stream(log: DataFrame, size: str = "1 minute") -> DataFrame:
    """Running row count of each window on a stream.

    Window functions are not available on streams; in update mode every
    micro-batch re-emits the running total of each window it touched, and the
    count restarts with every new window.
    """
    timed_rows = log.filter(F.col("event_time").isNotNull())
    counts = timed_rows.groupBy(F.window("event_time", size).alias("w")).agg(F.count(F.lit(1)).alias("running_count"))
    return counts.select(F.col("w.start").alias(WINDOW_COLS[0]), F.col("w.end").alias(WINDOW_COLS[1]),
                         "running_count")
