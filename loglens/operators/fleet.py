"""How many devices are in which status over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

STATUSES = ("online", "offline", "warn")
HOUR = "INTERVAL 1 HOUR"


def device_fleet_status(log: DataFrame) -> DataFrame:
    """Devices by their latest known status at the end of each UTC hour.

    ``log`` has the record's ``timestamp``, ``partition`` and ``offset``, and
    ``event_instant``, ``mid_id`` and ``device_status``. A status holds until the
    device's next row; of rows of one instant the last to arrive counts. Only
    changes of status are counted and then summed over the hours, so devices
    cost nothing in hours without a row.
    """
    as_of = F.date_trunc("hour", "event_instant") + F.expr(HOUR)
    newest = F.struct("event_instant", "timestamp", "partition", "offset")
    hourly = (log.filter("event_instant IS NOT NULL AND mid_id IS NOT NULL").filter(F.col("device_status").isin(*STATUSES))
              .groupBy("mid_id", as_of.alias("as_of")).agg(F.max_by("device_status", newest).alias("status")))
    before = F.lag("status").over(Window.partitionBy("mid_id").orderBy("as_of"))

    def change(status: str):
        is_now, was = F.col("status") == status, F.coalesce(F.col("before") == status, F.lit(False))
        return F.sum(is_now.cast("long") - was.cast("long")).alias(status)

    changes = hourly.withColumn("before", before).groupBy("as_of").agg(*map(change, STATUSES))
    # One row per hour is left, which a single window holds easily.
    hours = Window.orderBy("as_of")
    totals = changes.select("as_of", F.lead("as_of").over(hours).alias("next"),
                            *(F.sum(s).over(hours).alias(f"{s}_devices") for s in STATUSES))
    last = F.coalesce(F.col("next") - F.expr(HOUR), F.col("as_of"))
    counts = [f"{s}_devices" for s in STATUSES]
    return totals.select(F.explode(F.sequence("as_of", last, F.expr(HOUR))).alias("as_of"), *counts,
                         sum((F.col(c) for c in counts), F.lit(0)).alias("known_devices"))
