"""What follows what: the rows of a host or device in the order of time.

A busy host or device may have a large share of all rows, so its rows are put in
order hour by hour. Only the first or last row of each hour is carried to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(rows: DataFrame, key: str, time: str, order: list[str], carried: list[str], step: int = 1) -> DataFrame:
    """Adds ``neighbour``: the ``carried`` columns of the next row of the same ``key``, or the last one if ``step`` is -1.

    It is null where there is none. Rows are ordered by ``time``, then ``order``; neither key nor time may be null.
    """
    onwards = lambda column: F.col(column).asc() if step == 1 else F.col(column).desc()
    hour = Window.partitionBy(key, "_hour").orderBy(*map(onwards, [time, *order]))
    so_far = hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Columns are taken one by one: a struct of them would be shuffled beside them.
    following = F.struct(*(F.lead(c).over(hour).alias(c) for c in carried))
    first = F.struct(*(F.first(c).over(so_far).alias(c) for c in carried))
    ordered = rows.withColumn("_hour", F.date_trunc("hour", time)).select(
        "*", F.when(F.lead(time).over(hour).isNotNull(), following).alias("neighbour"), first.alias("_first"))
    beyond = F.lead("_first").over(Window.partitionBy(key).orderBy(onwards("_hour")))
    across = ordered.filter("neighbour IS NULL").withColumn("neighbour", beyond)
    return ordered.filter("neighbour IS NOT NULL").union(across).drop("_hour", "_first")


def page_transitions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(from_path, to_path, transitions, share) from (file_path, line_no, host, event_instant, path).

    How often one path comes directly after another within a visit, and its share
    of all that follow the same path. A missing path is a value like any other.
    """
    rows = log.filter("host IS NOT NULL AND event_instant IS NOT NULL")
    steps = with_neighbour(rows, "host", "event_instant", ["file_path", "line_no"], ["event_instant", "path"])
    pause = F.unix_micros("neighbour.event_instant") - F.unix_micros("event_instant")
    counts = (steps.filter(pause <= gap_minutes * 60_000_000)
              .groupBy(F.col("path").alias("from_path"), F.col("neighbour.path").alias("to_path"))
              .agg(F.count("*").alias("transitions")))
    total = F.sum("transitions").over(Window.partitionBy("from_path"))
    return counts.withColumn("share", F.col("transitions") / total)


def device_outages(log: DataFrame) -> DataFrame:
    """(mid_id, outage_start, outage_end, duration_seconds) from (partition, offset, timestamp, mid_id, event_instant, device_status).

    An outage lasts from a device's first ``offline`` row to its next ``online`` or
    ``warn`` row; it has no end if none has come yet. Of rows at the same time, the last to arrive counts.
    """
    arrival = F.struct("timestamp", "partition", "offset")
    rows = (log.filter("mid_id IS NOT NULL AND event_instant IS NOT NULL AND device_status IN ('online', 'offline', 'warn')")
            .groupBy("mid_id", "event_instant").agg(F.max_by("device_status", arrival).alias("status"))
            .select("mid_id", "event_instant", (F.col("status") == "offline").alias("offline")))
    before = with_neighbour(rows, "mid_id", "event_instant", [], ["offline"], step=-1)
    changes = before.filter("neighbour IS NULL OR neighbour.offline <> offline").drop("neighbour")
    outages = with_neighbour(changes, "mid_id", "event_instant", [], ["event_instant"]).filter("offline")
    end = F.col("neighbour.event_instant")
    return outages.select("mid_id", F.col("event_instant").alias("outage_start"), end.alias("outage_end"),
                          (F.unix_seconds(end) - F.unix_seconds("event_instant")).alias("duration_seconds"))


def active_users_trailing(log: DataFrame) -> DataFrame:
    """(day, daily_users, weekly_users, monthly_users) from (event_time, user_id).

    Exact numbers of distinct users on each date and on the 7 and 30 dates that end
    with it. A user counts from an active date until it is 7 or 30 days old or the next one
    takes over, so each active date adds one at one date and takes one off at another.
    """
    active = log.filter("event_time IS NOT NULL AND user_id IS NOT NULL").select("user_id", F.to_date("event_time").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    spans = active.withColumn("next", following)
    leaves = lambda days: F.struct(F.least("next", F.date_add("day", days)).alias("day"), F.lit(0).alias("daily"),
                                   F.lit(-1 if days == 7 else 0).alias("weekly"), F.lit(-1 if days == 30 else 0).alias("monthly"))
    comes = F.struct("day", F.lit(1).alias("daily"), F.lit(1).alias("weekly"), F.lit(1).alias("monthly"))
    changes = (spans.select(F.explode(F.array(comes, leaves(7), leaves(30))).alias("c")).select("c.*").groupBy("day")
               .agg(*(F.sum(name).alias(name) for name in ("daily", "weekly", "monthly"))))
    # One row for each date.
    so_far = Window.orderBy("day")
    return changes.select("day", F.col("daily").alias("daily_users"), F.sum("weekly").over(so_far).alias("weekly_users"),
                          F.sum("monthly").over(so_far).alias("monthly_users")).filter("daily_users > 0")


def failure_rate_watch(log: DataFrame) -> DataFrame:
    """(minute_start, requests, failures, failure_share, day_requests, day_failures, day_failure_share) from (event_instant, status).

    Each minute beside the 24 hours before it. Minutes are compared within their own
    date, to which those of the date before are copied.
    """
    failed = F.count_if(F.coalesce(F.col("status") != 200, F.lit(False)))
    minutes = (log.filter("event_instant IS NOT NULL").groupBy(F.date_trunc("minute", "event_instant").alias("minute_start"))
               .agg(F.count("*").alias("requests"), failed.alias("failures")))
    own = F.to_date("minute_start")
    copied = minutes.withColumn("date", F.explode(F.array(own, F.date_add(own, 1))))
    before = Window.partitionBy("date").orderBy(F.unix_seconds("minute_start")).rangeBetween(-86_400, -1)
    total = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"day_{name}")
    share = lambda of: F.try_divide(f"{of}failures", f"{of}requests").alias(f"{of}failure_share")
    rows = copied.select("*", total("requests"), total("failures")).filter(F.col("date") == own)
    return rows.select("minute_start", "requests", "failures", share(""), "day_requests", "day_failures", share("day_"))


def regional_event_report(log: DataFrame) -> DataFrame:
    """Events and distinct users per day and city, with subtotals per province and country.

    From (event_time, user_event, user_id, province, city). ``level`` tells a
    subtotal from a missing place. Rows are first reduced to one for each user and city of a day.
    """
    count = lambda event: F.count_if(F.col("user_event") == event).alias(f"{event}_count")
    users = (log.filter("event_time IS NOT NULL").groupBy(F.to_date("event_time").alias("day"), "province", "city", "user_id")
             .agg(*map(count, ("reg", "follow", "order"))))
    level: Column = (F.when(F.grouping("province") == 1, "country").when(F.grouping("city") == 1, "province").otherwise("city"))
    sums = [F.sum(f"{event}_count").alias(f"{event}_count") for event in ("reg", "follow", "order")]
    return (users.groupingSets([["day", "province", "city"], ["day", "province"], ["day"]], "day", "province", "city")
            .agg(level.alias("level"), *sums, F.count_distinct("user_id").alias("active_users"))
            .select("level", "day", "province", "city", "reg_count", "follow_count", "order_count", "active_users"))
