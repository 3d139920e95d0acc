"""Forwarding log lines from a watched folder, and routing the dashboard topic.

Line forwarding reads a folder of log files (``stream_log_directory``) or landed
line records ``(file_path, line_no, value)`` with the file stream source, which
remembers processed files in its checkpoint across restarts. Partial uploads and backup copies are skipped by
path. Every line is forwarded once. Files arrive whole, so a line can only
repeat if its file was delivered before: each batch records the files it
carried in a small file index (one row per file), looks up the earlier
batches that carried the same files, and anti-joins its lines against those
batches only (usually none). A replayed batch rewrites its own partitions and
forwards nothing twice.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators.messages import metric_history, route_messages
from loglens.operators.parse import is_eligible_file
from loglens.sinks.batches import read_batches, table_exists, write_batch
from loglens.sinks.topics import write_kafka
from loglens.sources.logs import number_lines
from loglens.streaming.emit import start_writer

LINE_KEY = ["file_path", "line_no"]
#: Lines that one task sorts to find repeated ones, give or take.
TASK_LINES = 250_000


def _distinct_lines(batch: DataFrame) -> DataFrame:
    """One row for each line, in more tasks the larger the batch is."""
    tasks = max(batch.sparkSession.sparkContext.defaultParallelism, ceil(batch.count() / TASK_LINES))
    return batch.repartition(tasks, *LINE_KEY).dropDuplicates(LINE_KEY)


def forward_new_lines(batch: DataFrame, batch_id: int, out: str, servers: str | None = None,
                      topic: str | None = None) -> None:
    """Append the lines of ``batch`` not forwarded before to ``<out>/forwarded``.

    Lines read from text files get their numbers here and can't repeat within a batch.
    """
    spark = batch.sparkSession
    sink, index = f"{out}/forwarded", f"{out}/file_index"
    lines = (_distinct_lines(batch) if "line_no" in batch.columns else number_lines(batch)).persist()
    try:
        files = lines.select("file_path").distinct()
        new = lines
        if table_exists(spark, index) and table_exists(spark, sink):
            seen = read_batches(spark, index).filter(F.col("batch_id") != batch_id)
            again = seen.join(files, "file_path", "left_semi").select("batch_id").distinct()
            done = read_batches(spark, sink).join(again, "batch_id", "left_semi").select(*LINE_KEY)
            new = lines.join(done, LINE_KEY, "left_anti")
        write_batch(new, sink, batch_id)
        write_batch(files, index, batch_id, aggregated=True)
    finally:
        lines.unpersist()
    if servers:
        sent = read_batches(spark, sink).filter(F.col("batch_id") == batch_id)
        if not sent.isEmpty():  # a file delivered again has no new lines
            write_kafka(sent.select(F.col("file_path").alias("key"), F.col("line").alias("value")), servers, topic)


def start_line_forwarding(lines: DataFrame, out: str, every: str | None = None,
                          servers: str | None = None, topic: str | None = None) -> StreamingQuery:
    """Forward the lines of finished live files to ``<out>/forwarded`` (and a topic)."""
    place = "line_no" if "line_no" in lines.columns else "block_start"
    eligible = lines.filter(is_eligible_file(F.col("file_path"))).select(
        "file_path", place, F.col("value").alias("line"))
    writer = (eligible.writeStream.option("checkpointLocation", f"{out}/checkpoints/forward")
              .foreachBatch(lambda df, bid: forward_new_lines(df, bid, out, servers, topic)))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return start_writer(lines.sparkSession, writer)


def forwarded_lines(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/forwarded").select("file_path", "line_no", "line")


def start_feed_router(feed: DataFrame, out: str, every: str | None = None) -> StreamingQuery:
    """Route the dashboard topic to one folder per destination (rejected included).

    The file sink commits each batch atomically in its metadata log, so every
    record is delivered exactly once per destination.
    """
    routed = route_messages(feed)
    writer = (routed.writeStream.format("parquet").partitionBy("destination")
              .option("path", f"{out}/routed").option("checkpointLocation", f"{out}/checkpoints/router"))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return start_writer(feed.sparkSession, writer)


def routed_feed(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/routed").select("partition", "offset", "destination", "payload")


def start_metric_history(feed: DataFrame, out: str, every: str | None = None) -> StreamingQuery:
    """Add the values of new dashboard messages to the table ``<out>/metric_history``, a folder for each day and metric.

    Each message is unpacked once, also over restarts.
    """
    values = metric_history(feed).withColumn("day", F.to_date("sent_at"))
    writer = (values.writeStream.format("parquet").partitionBy("day", "metric")
              .option("path", f"{out}/metric_history").option("checkpointLocation", f"{out}/checkpoints/metric_history"))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return start_writer(feed.sparkSession, writer)


def stored_metric_history(spark: SparkSession, out: str) -> DataFrame:
    """The stored values; filters on ``day`` and ``metric`` read only their folders."""
    return spark.read.parquet(f"{out}/metric_history")
