"""Correct the stored order figures of windows that late records belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.lateness import live_and_final_orders
from loglens.plans.behavior import behavior_log
from loglens.session import scratch_path

COLUMNS = ["window_start", "window_end", "live_rows", "late_rows", "final_rows", "live_orders", "final_orders"]


def _figures(windows: DataFrame, which: str) -> DataFrame:
    return windows.select("window_start", "window_end", F.col(f"{which}_rows").alias("rows"),
                          F.col(f"{which}_orders").alias("orders"), F.to_date("window_start").alias("day"))


def replace_windows(windows: DataFrame, table: str) -> None:
    """Put ``windows`` in the place of the stored rows of the same windows.

    Only the days that they touch are written again, with their other windows as they were.
    """
    stored = windows.sparkSession.read.schema(windows.schema).parquet(table)
    others = (stored.join(windows.select("day").distinct(), "day", "left_semi")
              .join(windows.select("window_start"), "window_start", "left_anti"))
    (others.unionByName(windows).checkpoint().repartition("day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table))


def order_window_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Store what a live job counts per minute, correct it, and return the corrected windows."""
    table = scratch_path(spark, "order_windows", fresh=True)
    log = behavior_log(spark, root, ("partition", "offset", "timestamp"), fields=("event_time", "user_event"))
    windows = live_and_final_orders(log).checkpoint()
    _figures(windows.filter("live_rows > 0"), "live").repartition("day").write.partitionBy("day").parquet(table)
    corrected = windows.filter("late_rows > 0")
    replace_windows(_figures(corrected, "final"), table)
    return corrected.select(*COLUMNS)
