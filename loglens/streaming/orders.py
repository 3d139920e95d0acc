"""Live order series: per closed one-minute window, the trailing order-count and
conversion series, published as dashboard messages.

The window counts run in append mode behind a watermark, so every window is
emitted exactly once, when the allowed lateness has passed its end. Each batch
stores its closed windows in a history table (one row per window) and builds
the series of the new windows from them plus the ``n - 1`` windows before
them, which the previous batch stored as its tail.

The topic is parsed once into a Parquet table (``loglens.streaming.parsed``)
that the window query streams from. When a bounded input ends, windows within
the last ``delay`` are still open; ``flush_open_windows`` closes them from a
batch read of the parsed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators import messages, series
from loglens.operators.windows import order_conversion
from loglens.sinks.batches import latest_per_key, read_batches, table_exists, write_batch
from loglens.sinks.topics import publish_batch
from loglens.streaming.emit import emit_on_close, with_lateness
from loglens.streaming.parsed import parsed_schema, read_parsed, start_parse_stage

ORDER_FIELDS = ("event_time", "user_event")
HISTORY_COLUMNS = ("window_start", "window_end", "order_count", "follow_count", "order_prop")


def order_windows(log: DataFrame, size: str = "1 minute") -> DataFrame:
    """Order count, follow count and order percentage of every window, one aggregation."""
    conv = order_conversion(log, size)
    return conv.select(*HISTORY_COLUMNS)


def _tail_path(out: str, batch_id: int) -> str:
    return f"{out}/tail/batch_id={batch_id}"


def _publish_series(spark: SparkSession, out: str, batch_id: int, n: int, servers: str | None = None,
                    topic: str | None = None) -> None:
    """Publish the series of the windows batch ``batch_id`` closed.

    The frame is the batch's new windows plus the tail (last ``n - 1``
    windows) stored by the previous batch, so a batch reads O(new + n) rows,
    never the whole history. Every batch stores its own tail under its id; a
    replayed batch reads the same previous tail and rewrites the same output.
    """
    prev = _tail_path(out, batch_id - 1)
    new_path = f"{out}/history/batch_id={batch_id}"
    parts = [spark.read.parquet(p) for p in (new_path, prev) if batch_id >= 0 and table_exists(spark, p)]
    if not parts:
        return
    frame = parts[0]
    for part in parts[1:]:
        frame = frame.unionByName(part)
    frame = frame.select(*HISTORY_COLUMNS)
    if table_exists(spark, new_path):
        new_ends = spark.read.parquet(new_path).select("window_end")
        trailing = series.trailing_series(frame, n, value_cols=series.CONVERSION_VALUES)
        trailing = trailing.join(new_ends, "window_end", "left_semi")
        msgs = messages.metric_feed(messages.order_series_messages(series.count_series_columns(trailing)),
                                    messages.conversion_series_messages(series.conversion_series_columns(trailing)))
        write_batch(msgs, f"{out}/messages", batch_id, ("key",), aggregated=True)
        publish_batch(spark, f"{out}/messages", batch_id, servers, topic)
    tail = frame.orderBy(F.col("window_end").desc()).limit(max(n - 1, 1))
    tail.coalesce(1).write.mode("overwrite").parquet(_tail_path(out, batch_id))


def _on_closed_windows(out: str, n: int, servers: str | None, topic: str | None):
    def on_batch(closed: DataFrame, batch_id: int) -> None:
        write_batch(closed, f"{out}/history", batch_id, aggregated=True)
        _publish_series(closed.sparkSession, out, batch_id, n, servers, topic)
    return on_batch


def start_order_series(records: DataFrame, out: str, delay: str = "60 seconds", size: str = "1 minute",
                       n: int = 6, every: str | None = None, servers: str | None = None,
                       topic: str | None = None) -> list[StreamingQuery]:
    """Start the parse stage and the window query (parse stage first unless ``every``).

    With ``servers``, each batch's messages also go to ``topic``.
    """
    parse = start_parse_stage(records, out, every)
    if every is None:
        parse.awaitTermination()
    log = with_lateness(read_parsed(records.sparkSession, out, parsed_schema(records)), delay)
    return [parse, emit_on_close(order_windows(log, size), f"{out}/checkpoints/order_series",
                                 _on_closed_windows(out, n, servers, topic), every)]


def _last_tail(spark: SparkSession, out: str) -> int | None:
    """Id of the newest batch that stored a tail."""
    if not table_exists(spark, f"{out}/tail"):
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{out}/tail")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = [int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(path)
           if st.getPath().getName().startswith("batch_id=")]
    return max(ids) if ids else None


def flush_open_windows(spark: SparkSession, out: str, size: str = "1 minute", n: int = 6,
                       servers: str | None = None, topic: str | None = None) -> None:
    """Close the windows a finished bounded input left open, as one more batch.

    The windows are recounted from the parsed table (two narrow columns), not
    from the raw topic.
    """
    windows = order_windows(read_parsed(spark, out, stream=False).select(*ORDER_FIELDS), size)
    last = _last_tail(spark, out)
    if last is None:
        remaining, batch_id = windows, 0
    else:
        last_end = spark.read.parquet(_tail_path(out, last)).agg(F.max("window_end")).first()[0]
        remaining = windows.filter(F.col("window_end") > F.lit(last_end)) if last_end is not None else windows
        batch_id = last + 1
    write_batch(remaining, f"{out}/history", batch_id, aggregated=True)
    _publish_series(spark, out, batch_id, n, servers, topic)


def order_series_messages(spark: SparkSession, out: str) -> DataFrame:
    rows = latest_per_key(read_batches(spark, f"{out}/messages"), ["key", "window_end"])
    return rows.select("key", "window_end", "value")


def order_history(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_batches(spark, f"{out}/history"), ["window_start"]).select(*HISTORY_COLUMNS)
