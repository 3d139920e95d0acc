"""Event-time window metrics for access and behaviour logs.

Every function accepts a batch or a streaming DataFrame. Windows are
half-open and aligned to the epoch; empty windows give no row. Grouping is on
the window (and the real key), never on a constant, so each window's partial
aggregates are combined after a hash shuffle instead of funnelled to one task.
Watermarks, triggers and sinks are applied by the caller (see
``loglens.streaming``).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.operators.parse import timed
from loglens.session import checkpoint_root

WINDOW_COLS = ("window_start", "window_end")


def window_of(event_time: Column, size: str, slide: str | None = None) -> Column:
    return F.window(event_time, size, slide) if slide else F.window(event_time, size)


def _windowed(log: DataFrame, size: str, *keys: str, slide: str | None = None, aggs: list[Column]) -> DataFrame:
    grouped = log.groupBy(window_of(F.col("event_time"), size, slide).alias("w"), *keys).agg(*aggs)
    rest = [c for c in grouped.columns if c != "w"]
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *rest)


def _count(name: str) -> Column:
    return F.count(F.lit(1)).alias(name)


def _count_eq(column: str, value: str | int, name: str) -> Column:
    """Rows whose ``column`` equals ``value`` exactly (NULL never counts)."""
    return F.count_if(F.col(column) == value).alias(name)


def tumbling_page_views(log: DataFrame, size: str = "5 minutes") -> DataFrame:
    return _windowed(timed(log), size, aggs=[_count("page_views")])


def tumbling_not_found(log: DataFrame, size: str = "5 minutes") -> DataFrame:
    hits = timed(log).filter(F.col("status") == 404)
    return _windowed(hits, size, aggs=[_count("not_found")])


def traffic_counts(log: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Page views and 404s of each window from one aggregation."""
    return _windowed(timed(log), size, aggs=[_count("page_views"), _count_eq("status", 404, "not_found")])


def pane_of(size: str, slide: str) -> str:
    """The longest stretch that windows of this ``size`` and ``slide`` are all made of."""
    microseconds = [int(pd.Timedelta(length) / pd.Timedelta(microseconds=1)) for length in (size, slide)]
    return f"{math.gcd(*microseconds)} microseconds"


def sliding_page_views(log: DataFrame, size: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Rows in each of the overlapping windows.

    A table is counted once per pane, and only the panes are copied to the
    windows that cover them. A stream is counted by window at once, as Spark
    can't aggregate twice in update mode.
    """
    if log.isStreaming:
        return _windowed(timed(log), size, slide=slide, aggs=[_count("page_views")])
    panes = _windowed(timed(log), pane_of(size, slide), aggs=[_count("views")])
    return _windowed(panes.withColumnRenamed("window_start", "event_time"), size, slide=slide,
                     aggs=[F.sum("views").alias("page_views")])


def device_status_counts(log: DataFrame, size: str = "1 day") -> DataFrame:
    """Status events (not distinct devices) per window; total = sum of the three."""
    counted = _windowed(timed(log), size, aggs=[
        _count_eq("device_status", "online", "online_count"),
        _count_eq("device_status", "offline", "offline_count"),
        _count_eq("device_status", "warn", "warn_count"),
    ])
    total = F.col("online_count") + F.col("offline_count") + F.col("warn_count")
    return counted.select(*WINDOW_COLS, total.alias("ttl_count"), "online_count", "offline_count", "warn_count")


def user_event_counts(log: DataFrame, size: str = "1 day", compat: bool = False) -> DataFrame:
    """Follows, registrations, orders and everything else per window.

    By default the four counts are disjoint and sum to the window's rows.
    ``compat=True`` reproduces the old dashboard, where every recognised
    event also counted as a registration.
    """
    counted = _windowed(timed(log), size, aggs=[
        _count("rows"),
        _count_eq("user_event", "follow", "f"),
        _count_eq("user_event", "reg", "r"),
        _count_eq("user_event", "order", "o"),
    ])
    f, r, o, rows = F.col("f"), F.col("r"), F.col("o"), F.col("rows")
    if compat:
        cols = [(r + 2 * f + 2 * o), f, (r + f + o), o, F.lit(0).cast("bigint")]
    else:
        cols = [rows, f, r, o, rows - f - r - o]
    names = ["ttl_count", "follow_count", "reg_count", "order_count", "common_count"]
    return counted.select(*WINDOW_COLS, *[c.alias(n) for c, n in zip(cols, names)])


def user_event_share(log: DataFrame, size: str = "1 day") -> DataFrame:
    """Each event kind's percentage of its window (kinds: follow, reg, order, common)."""
    kind = F.when(F.col("user_event").isin("follow", "reg", "order"), F.col("user_event")).otherwise("common")
    counts = _windowed(timed(log).withColumn("kind", kind), size, "kind", aggs=[_count("event_count")])
    in_window = Window.partitionBy("window_start")
    pct = F.col("event_count") * 100.0 / F.sum("event_count").over(in_window)
    return counts.select(*WINDOW_COLS, F.col("kind").alias("user_event"), "event_count", pct.alias("pct"))


def region_devices(log: DataFrame, by: str = "province") -> DataFrame:
    """Rows that identify a device in a region: non-NULL time, region and device."""
    return timed(log).filter(F.col(by).isNotNull() & F.col("mid_id").isNotNull())


def distinct_devices_by_region(log: DataFrame, by: str = "province", size: str = "1 hour") -> DataFrame:
    """Exact distinct devices per window and region.

    Batch form: Spark's distinct aggregation first de-duplicates on
    (window, region, device), which spreads a hot region over all tasks.
    For streams use ``streaming.state.distinct_devices_stream``.
    """
    counted = _windowed(region_devices(log, by), size, by, aggs=[F.count_distinct("mid_id").alias("device_count")])
    return counted.select(*WINDOW_COLS, F.col(by).alias("region"), "device_count")


def approx_region_devices(log: DataFrame, by: str = "province", size: str = "1 hour",
                          lg_k: int = 14) -> DataFrame:
    """Estimated distinct devices per window and region from mergeable sketches."""
    sketched = _windowed(region_devices(log, by), size, by, aggs=[F.hll_sketch_agg("mid_id", lg_k).alias("sketch")])
    return sketched.select(*WINDOW_COLS, F.col(by).alias("region"),
                           F.hll_sketch_estimate("sketch").alias("device_estimate"))


def order_window_counts(log: DataFrame, size: str = "1 minute", compat: bool = False) -> DataFrame:
    """Orders per window with an always-zero cancellation count.

    ``compat=True`` counts every row of the window as an order, as the old
    job did.
    """
    orders = _count("order_count") if compat else _count_eq("user_event", "order", "order_count")
    counted = _windowed(timed(log), size, aggs=[orders])
    return counted.select(*WINDOW_COLS, "order_count", F.lit(0).cast("bigint").alias("cancel_count"))


def order_conversion(log: DataFrame, size: str = "1 minute") -> DataFrame:
    """Follows, orders and orders as a rounded (half up) percentage of all rows."""
    counted = _windowed(timed(log), size, aggs=[
        _count_eq("user_event", "follow", "follow_count"),
        _count_eq("user_event", "order", "order_count"),
        _count("rows"),
    ])
    prop = F.round(F.col("order_count") * 100.0 / F.col("rows")).cast("int")
    return counted.select(*WINDOW_COLS, "follow_count", "order_count", prop.alias("order_prop"))


def host_window_counts(log: DataFrame, size: str = "1 hour") -> DataFrame:
    """Per-host request counter per window; counts of parts add up."""
    return _windowed(timed(log), size, "host", aggs=[_count("request_count")])


def first_seen_devices(log: DataFrame) -> DataFrame:
    """Earliest event time of every device, independent of arrival order."""
    seen = timed(log).filter(F.col("mid_id").isNotNull())
    return seen.groupBy("mid_id").agg(F.min("event_time").alias("first_seen"))


def running_window_count(log: DataFrame, size: str = "1 minute",
                         keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Rows of the same window at or before each row's event time.

    Rows with equal event times share a count, so the result depends on event
    time only, never on arrival order. Instead of one window-function
    partition per time window (a burst minute would land in one task), rows
    are first counted per (window, event time), the running sum is taken over
    those few distinct times per window, and the sums are joined back to the
    rows; a hot event time is then an ordinary skewed join key that adaptive
    execution splits.
    """
    w = window_of(F.col("event_time"), size)
    checkpoint_root(log.sparkSession)
    rows = timed(log).select(*keep, w.start.alias("window_start"), w.end.alias("window_end"), "event_time").checkpoint()
    per_time = rows.groupBy("window_start", "event_time").agg(F.count(F.lit(1)).alias("_n"))
    frame = (Window.partitionBy("window_start").orderBy("event_time")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = per_time.select("window_start", "event_time", F.sum("_n").over(frame).alias("running_count"))
    joined = rows.join(running, ["window_start", "event_time"])
    return joined.select(*keep, "window_start", "window_end", "event_time", "running_count")
