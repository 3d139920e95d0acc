"""What live streams lost: rows that came after their window had closed.

Spark drops such rows without a trace in the results, but counts them in the
progress of each micro-batch. Rows of one window that a task has added up before
they are dropped count as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.sinks.batches import table_exists

DROPS = ("query_name string, query_id string, batch_id bigint, started_at string, watermark string, input_rows bigint, "
         "dropped_rows bigint")


def record_drops(spark: SparkSession, path: str, *queries: StreamingQuery) -> None:
    """Add the recent micro-batches of stateful ``queries`` to the table at ``path``.

    Spark remembers the last 100 batches of a query (``spark.sql.streaming.numRecentProgressUpdates``):
    call this at least as often. A batch recorded again does not count twice.
    """
    rows = [(query.name, str(query.id), batch["batchId"], batch["timestamp"], batch["eventTime"].get("watermark"),
             batch["numInputRows"], sum(state["numRowsDroppedByWatermark"] for state in batch["stateOperators"]))
            for query in queries for batch in query.recentProgress if batch["stateOperators"]]
    if rows:
        spark.createDataFrame(rows, DROPS).coalesce(1).write.mode("append").parquet(path)


def dropped_rows(spark: SparkSession, path: str) -> DataFrame:
    """(query_name, query_id, batch_id, started_at, watermark, input_rows, dropped_rows), a row for each batch.

    Spark may report a batch id more than once, as when it only moves the watermark on.
    """
    if not table_exists(spark, path):
        return spark.createDataFrame([], DROPS)
    times = [F.to_timestamp(name).alias(name) for name in ("started_at", "watermark")]
    return spark.read.schema(DROPS).parquet(path).distinct().select("query_name", "query_id", "batch_id", *times, "input_rows", "dropped_rows")
