"""The busiest paths and hosts of each day on a live log, in bounded memory.

For each day the stream's state holds a summary of frequent paths and one of
frequent hosts, whatever the number of different ones. An estimated count is off
by less than 0.1% of the day's rows, and exact while no more items than
``TRACKED`` have been seen. Summaries of separate parts of a log can be combined
within the same bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators.parse import parse_access_log
from loglens.sinks.compacted import CompactedTable, newest
from loglens.streaming.emit import emit_early

TRACKED = 10_000


def frequent_items(log: DataFrame) -> DataFrame:
    """(day, kind, summary) of the paths and hosts of each day, for a table or a stream of ``event_time``, ``path``, ``host``."""
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("item")) for kind in ("path", "host")))
    items = (log.filter("event_time IS NOT NULL").select(F.to_date("event_time").alias("day"), F.explode(kinds).alias("of"))
             .select("day", "of.*").filter("item IS NOT NULL"))
    return items.groupBy("day", "kind").agg(F.expr(f"approx_top_k_accumulate(item, {TRACKED})").alias("summary"))


def combined(summaries: DataFrame) -> DataFrame:
    """Summaries of separate parts of a log, as one for each day and kind."""
    return summaries.groupBy("day", "kind").agg(F.expr(f"approx_top_k_combine(summary, {TRACKED})").alias("summary"))


def busiest(summaries: DataFrame, n: int = 20) -> DataFrame:
    """(day, kind, item, requests_estimate): the ``n`` most frequent items of each day and kind."""
    top = F.explode(F.expr(f"approx_top_k_estimate(summary, {n})")).alias("top")
    return summaries.select("day", "kind", top).select("day", "kind", "top.item", F.col("top.count").alias("requests_estimate"))


def top_table(out: str, slots: int = 16) -> CompactedTable:
    return CompactedTable(f"{out}/top_requests", F.col("day"), newest("day", "kind"), slots)


def start_top_requests(lines: DataFrame, out: str, every: str | None = "1 minute", slots: int = 16) -> StreamingQuery:
    """Keep the summaries of a stream of access-log lines (``value``) under ``out``."""
    log = parse_access_log(lines, fields=("event_time", "path", "host"))
    return emit_early(frequent_items(log), f"{out}/checkpoints/top_requests", top_table(out, slots).write, every)


def top_requests(spark: SparkSession, out: str, n: int = 20) -> DataFrame:
    return busiest(top_table(out).read(spark), n)
