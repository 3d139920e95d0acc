"""How a metric is run as a stream: lateness, emission mode and trigger.

The metric functions themselves are plain DataFrame functions; these helpers
only decide when rows are final (watermark), which rows are emitted
(update, append or complete) and how often (trigger).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loglens.session import configure_streaming


def with_lateness(stream: DataFrame, delay: str | None, column: str = "event_time") -> DataFrame:
    """Set the watermark; rows behind it whose window has closed are dropped."""
    return stream.withWatermark(column, delay) if delay else stream


_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start(metric: DataFrame, mode: str, checkpoint: str, batch_fn: Callable[[DataFrame, int], None],
          every: str | None = None, name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start ``metric`` with one checkpoint; ``every`` None processes what is available and stops.

    A stateful query keeps the shuffle partition count it first started with
    (it is stored in the checkpoint), and every partition is a state store
    opened on every batch. The query is therefore started with
    ``state_partitions`` (default: the cluster's cores) rather than whatever
    the session uses for batch jobs; the session setting is restored after.
    """
    spark = metric.sparkSession
    configure_streaming(spark)
    writer = (metric.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(batch_fn))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return start_writer(spark, writer, state_partitions)


def start_writer(spark, writer, partitions: int | None = None) -> StreamingQuery:
    """Start a stream writer with ``partitions`` shuffle partitions (default:
    the cluster's cores) and restore the session setting afterwards.

    A query runs in a copy of the session taken when it starts, so the setting
    applies to its stateful operators and to the batch jobs its
    ``foreachBatch`` function runs, not to other work in the session.
    """
    previous = spark.conf.get(_SHUFFLE_PARTITIONS)
    spark.conf.set(_SHUFFLE_PARTITIONS, str(partitions or spark.sparkContext.defaultParallelism))
    try:
        return writer.start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS, previous)


def emit_early(metric: DataFrame, checkpoint: str, batch_fn, every: str | None = "15 seconds",
               name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Re-emit the running results of changed, still-open windows every ``every``."""
    return start(metric, "update", checkpoint, batch_fn, every, name, state_partitions)


def emit_on_close(metric: DataFrame, checkpoint: str, batch_fn, every: str | None = None,
                  name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Emit each window once, when the watermark passes its end."""
    return start(metric, "append", checkpoint, batch_fn, every, name, state_partitions)


def emit_snapshots(metric: DataFrame, checkpoint: str, batch_fn, every: str | None = None,
                   name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Re-emit every window on every batch (complete mode keeps all windows in state)."""
    return start(metric, "complete", checkpoint, batch_fn, every, name, state_partitions)
