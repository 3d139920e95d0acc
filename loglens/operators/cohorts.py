"""What becomes of users, devices and visitors over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def registration_funnel(log: DataFrame) -> DataFrame:
    """(cohort_day, registered, followed, ordered) from (user_id, user_event, event_instant).

    A user belongs to the UTC day of their first ``reg``. They have followed if a
    ``follow`` comes then or later, and ordered if an ``order`` comes at or after
    the first such ``follow``. Each step keeps one row per user before the next join.
    """
    steps = (log.filter("user_id IS NOT NULL AND event_instant IS NOT NULL AND user_event IN ('reg', 'follow', 'order')")
             .select("user_id", "user_event", "event_instant").distinct())

    def reached(event: str, name: str, since: DataFrame | None = None, after: str = "") -> DataFrame:
        rows = steps.filter(F.col("user_event") == event)
        if since is not None:
            rows = rows.join(since, "user_id").filter(F.col("event_instant") >= F.col(after))
        return rows.groupBy("user_id").agg(F.min("event_instant").alias(name))

    registered = reached("reg", "registered_at")
    followed = reached("follow", "followed_at", registered, "registered_at")
    ordered = reached("order", "ordered_at", followed, "followed_at")
    users = registered.join(followed, "user_id", "left").join(ordered, "user_id", "left")
    return users.groupBy(F.to_date("registered_at").alias("cohort_day")).agg(
        F.count("registered_at").alias("registered"), F.count("followed_at").alias("followed"),
        F.count("ordered_at").alias("ordered"))


def device_retention(log: DataFrame) -> DataFrame:
    """For the devices first seen on each day, how many are active again each number of days later."""
    active = (log.filter("mid_id IS NOT NULL AND event_time IS NOT NULL")
              .select("mid_id", F.to_date("event_time").alias("day")).distinct())
    first = active.groupBy("mid_id").agg(F.min("day").alias("cohort_day"))
    sizes = first.groupBy("cohort_day").agg(F.count("*").alias("cohort_size"))
    counts = (active.join(first, "mid_id")
              .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number"))
              .agg(F.count("*").alias("active_devices")))
    return counts.join(sizes, "cohort_day").select(
        "cohort_day", "day_number", "active_devices", "cohort_size",
        (F.col("active_devices") / F.col("cohort_size")).alias("retention"))


def visit_sessions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each host's visits from (host, event_instant, path): runs of requests with no pause over ``gap_minutes``.

    Visits are first built within each hour of a host, so the requests of a busy host are
    spread over many tasks; the few parts are then joined where the pause between
    them is short enough. Of several requests at the first or last moment, the
    smallest path is the entry or exit page.
    """
    at, path = F.col("event_instant"), F.col("path")
    micros, gap = F.unix_micros(at), gap_minutes * 60_000_000
    # A pause of exactly the gap still belongs to the visit.
    part = F.session_window(at, F.lit(f"{gap + 1} microseconds"))
    page = lambda time: F.min(F.struct(time.alias("t"), path.isNull().alias("no_path"), path.alias("path")))
    parts = log.filter("host IS NOT NULL AND event_instant IS NOT NULL").groupBy(
        "host", F.floor(micros / 3_600_000_000).alias("hour"), part.alias("part")).agg(
        F.min(at).alias("start"), F.max(at).alias("end"), F.count("*").alias("views"),
        page(micros).alias("entry"), page(-micros).alias("exit"))
    in_order = Window.partitionBy("host").orderBy("start")
    pause = F.unix_micros("start") - F.unix_micros(F.lag("end").over(in_order))
    visits = (parts.withColumn("begins", F.coalesce(pause > gap, F.lit(True)).cast("int"))
              .withColumn("visit", F.sum("begins").over(in_order))
              .groupBy("host", "visit").agg(
                  F.min("start").alias("visit_start"), F.max("end").alias("visit_end"), F.sum("views").alias("page_views"),
                  F.min("entry")["path"].alias("entry_path"), F.min("exit")["path"].alias("exit_path")))
    seconds = (F.unix_micros("visit_end") - F.unix_micros("visit_start")) / 1_000_000
    return visits.select("host", "visit_start", "visit_end", seconds.cast("bigint").alias("duration_seconds"),
                         "page_views", "entry_path", "exit_path")
