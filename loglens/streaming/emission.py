"""The three ways a windowed metric reaches its readers, as runnable jobs.

* ``start_running_updates``: update mode; every trigger re-emits the running
  counts of the windows that changed, before they close.
* ``start_closed_windows``: append mode; each window is emitted once, after
  the allowed lateness has passed its end.
* ``start_snapshots``: complete mode; every trigger re-emits every window.
  The watermark cannot evict state in this mode, so it suits bounded
  dashboards only.

Every emitted row is stored with its batch id (replays replace their rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loglens.operators.parse import parse_behavior_log
from loglens.operators.windows import device_status_counts, order_window_counts
from loglens.sinks.batches import read_batches, snapshot_writer
from loglens.streaming.emit import emit_early, emit_on_close, emit_snapshots, with_lateness


def _log(records: DataFrame, delay: str | None) -> DataFrame:
    fields = ("event_time", "device_status", "user_event")
    return with_lateness(parse_behavior_log(records, keep=(), fields=fields), delay)


def start_running_updates(records: DataFrame, out: str, size: str = "1 hour", delay: str | None = "60 seconds",
                          every: str | None = "15 seconds") -> StreamingQuery:
    return emit_early(device_status_counts(_log(records, delay), size), f"{out}/checkpoints/updates",
                      snapshot_writer(f"{out}/updates"), every)


def start_closed_windows(records: DataFrame, out: str, size: str = "1 minute", delay: str = "60 seconds",
                         every: str | None = None) -> StreamingQuery:
    return emit_on_close(order_window_counts(_log(records, delay), size), f"{out}/checkpoints/closed",
                         snapshot_writer(f"{out}/closed"), every)


def start_snapshots(records: DataFrame, out: str, size: str = "1 day", every: str | None = None) -> StreamingQuery:
    return emit_snapshots(device_status_counts(_log(records, None), size), f"{out}/checkpoints/snapshots",
                          snapshot_writer(f"{out}/snapshots"), every)


def emitted(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Every row a job emitted, with the batch that emitted it."""
    return read_batches(spark, f"{out}/{name}")
