"""Ranked regional lists and newest-first device feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.operators.parse import timed
from loglens.operators.windows import WINDOW_COLS, distinct_devices_by_region


def rank_regions(counts: DataFrame, n: int | None, name: str) -> DataFrame:
    """Rank (window_start, window_end, region, device_count) rows per window.

    Ties break by region name, so ranks are 1, 2, ... without gaps. The
    per-window limit is planned as a WindowGroupLimit before the sort.
    """
    order = Window.partitionBy("window_start").orderBy(F.col("device_count").desc(), F.col("region").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    if n is not None:
        ranked = ranked.filter(F.col("rank") <= n)
    return ranked.select(*WINDOW_COLS, F.col("rank").cast("int"), F.col("region").alias(name), "device_count")


def top_provinces(log: DataFrame, n: int | None = 11, size: str = "1 hour") -> DataFrame:
    return rank_regions(distinct_devices_by_region(log, "province", size), n, "province")


def top_cities(log: DataFrame, n: int | None = 8, size: str = "1 hour") -> DataFrame:
    """Cities by name alone, so namesakes in two provinces merge."""
    return rank_regions(distinct_devices_by_region(log, "city", size), n, "city")


def ratio_to_leader(ranked: DataFrame, value: str = "device_count") -> DataFrame:
    """Each value over the largest of its window; 0 when the largest is 0."""
    leader = F.max(value).over(Window.partitionBy("window_start"))
    ratio = F.coalesce(F.try_divide(F.col(value).cast("double"), leader), F.lit(0.0))
    return ranked.withColumn("ratio", ratio)


def _address():
    return F.nullif(F.concat_ws("/", F.col("province"), F.col("city")), F.lit(""))


def recent_device_events(log: DataFrame, n: int = 20) -> DataFrame:
    """Newest online/offline events with a ``province/city`` address."""
    rows = timed(log).filter(F.col("device_status").isin("online", "offline"))
    feed = rows.select("mid_id", "event_time", "device_status", _address().alias("address"))
    return feed.orderBy(F.col("event_time").desc(), F.col("mid_id").asc_nulls_first(),
                        F.col("device_status").asc_nulls_first(), F.col("address").asc_nulls_first()).limit(n)


def recent_alerts(log: DataFrame, n: int = 20) -> DataFrame:
    """Newest device warnings with a ``province/city`` address."""
    rows = timed(log).filter(F.col("device_status") == "warn")
    feed = rows.select("mid_id", "event_time", _address().alias("address"))
    return feed.orderBy(F.col("event_time").desc(), F.col("mid_id").asc_nulls_first(),
                        F.col("address").asc_nulls_first()).limit(n)
