"""Restartable device-status stream with a replace-by-batch sink.

The query keeps its offsets and aggregation state in its checkpoint. Stopping
it and starting it again with the same checkpoint resumes after the last
committed batch; a batch that was running when it stopped is replayed and its
sink partition replaced, so no window is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loglens.operators.parse import parse_behavior_log
from loglens.operators.windows import device_status_counts
from loglens.sinks.batches import latest_per_key, read_batches, snapshot_writer
from loglens.streaming.emit import emit_early, with_lateness

COLUMNS = ("window_start", "window_end", "ttl_count", "online_count", "offline_count", "warn_count")


def start_device_status(records: DataFrame, out: str, size: str = "1 hour", delay: str | None = None,
                        every: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Device status counts per window; without ``delay`` no row is ever dropped."""
    log = with_lateness(parse_behavior_log(records, keep=(), fields=("event_time", "device_status")), delay)
    metric = device_status_counts(log, size)
    return emit_early(metric, f"{out}/checkpoints/device_status", snapshot_writer(f"{out}/device_status"), every,
                      state_partitions=state_partitions)


def device_status_table(spark: SparkSession, out: str) -> DataFrame:
    rows = latest_per_key(read_batches(spark, f"{out}/device_status"), ["window_start"])
    return rows.select(*COLUMNS)
