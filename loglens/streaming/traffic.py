"""Streaming page views and 404s per five-minute window, stored as snapshots.

Each micro-batch appends the windows it changed, tagged with its batch id,
to a snapshot table; a replayed batch replaces its own rows. The current
value of a window is its row of the newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.functions import clf
from loglens.operators.parse import access_fields, decode_records, parsed_once
from loglens.operators.windows import traffic_counts
from loglens.sinks.batches import latest_per_key, read_batches, snapshot_writer
from loglens.sinks.compacted import CompactedTable, newest
from loglens.sinks.reports import append_batch
from loglens.streaming.emit import emit_early, with_lateness


def records_as_access_log(records: DataFrame) -> DataFrame:
    """Every topic record read as an access line (invalid lines included)."""
    line = clf.strip(clf.strip_end(decode_records(records)))
    return parsed_once(records.select(line.alias("_line")), (), access_fields(F.col("_line"), ("event_time", "status")))


def start_traffic_windows(records: DataFrame, out: str, delay: str | None = "5 minutes",
                          size: str = "5 minutes", every: str | None = None, database: str | None = None,
                          jdbc_properties: dict[str, str] | None = None) -> StreamingQuery:
    """Start the traffic query; snapshots go to ``<out>/snapshots``.

    With ``database``, a ``jdbc:`` URL, each batch is also appended to the table ``snapshots`` there.
    """
    store = snapshot_writer(f"{out}/snapshots")

    def on_batch(counts: DataFrame, batch_id: int) -> None:
        store(counts, batch_id)
        append_batch(counts.sparkSession, f"{out}/snapshots", batch_id, database, "snapshots", jdbc_properties)

    log = with_lateness(records_as_access_log(records), delay)
    metric = traffic_counts(log, size)
    return emit_early(metric, f"{out}/checkpoints/traffic", on_batch, every, name=None)


def traffic_snapshots(spark: SparkSession, out: str) -> DataFrame:
    """Latest snapshot of every window."""
    rows = latest_per_key(read_batches(spark, f"{out}/snapshots"), ["window_start"])
    return rows.select("window_start", "window_end", "page_views", "not_found")


def traffic_history(out: str, slots: int = 16) -> CompactedTable:
    """The windows of a long-running traffic query, folded into day files."""
    return CompactedTable(f"{out}/traffic", F.to_date("window_start"), newest("window_start"), slots)


def start_traffic_history(records: DataFrame, out: str, size: str = "5 minutes", every: str | None = None,
                          slots: int = 16) -> StreamingQuery:
    """Like ``start_traffic_windows``, but the number of stored files does not grow with the number of batches.

    No row is dropped for lateness: a late one corrects its window, folded or not.
    """
    metric = traffic_counts(records_as_access_log(records), size)
    return emit_early(metric, f"{out}/checkpoints/traffic_history", traffic_history(out, slots).write, every, name=None)
