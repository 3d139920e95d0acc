"""Audit which records a watermark would have dropped.

The watermark seen by a record is the largest event time of all records that
arrived strictly before it, minus the allowed delay: a running maximum in
arrival order. Rather than one unpartitioned window over the whole log, the
records are range-partitioned on arrival order into chunks of equal size
(range partitioning samples the keys, so a burst of arrivals is split like any
other stretch). Each chunk computes its own running maximum, and a prefix
maximum over the small table of per-chunk maxima carries the earlier chunks in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.operators.parse import timed
from loglens.session import checkpoint_root

ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def with_watermark(log: DataFrame, delay: str = "60 seconds", size: str = "1 minute", chunks: int | None = None,
                   keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Timed records with their window (start and end) and the watermark they met.

    ``log`` needs the record ``timestamp``, ``partition``, ``offset`` and the
    parsed ``event_time``. ``chunks`` defaults to the shuffle partition count.
    """
    spark = log.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    # Chunk ids come from the range partitioning; the few narrow columns are
    # checkpointed so both uses below see the same chunks, and a lost executor
    # re-reads them instead of re-parsing and re-sampling.
    rows = (timed(log).select(*dict.fromkeys((*ARRIVAL_ORDER, "event_time", *keep)))
            .repartitionByRange(n, *ARRIVAL_ORDER)
            .withColumn("_chunk", F.spark_partition_id())
            .checkpoint())

    chunk_max = rows.groupBy("_chunk").agg(F.max("event_time").alias("_chunk_max"))
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.select("_chunk", F.max("_chunk_max").over(earlier).alias("_before_chunk"))

    in_chunk = (Window.partitionBy("_chunk").orderBy(*ARRIVAL_ORDER)
                .rowsBetween(Window.unboundedPreceding, -1))
    running = rows.withColumn("_before_in_chunk", F.max("event_time").over(in_chunk))
    # At most ``n`` rows, one per chunk: a proven bound for broadcasting.
    joined = running.join(F.broadcast(carried), "_chunk")
    highest = F.greatest(F.col("_before_chunk"), F.col("_before_in_chunk"))
    watermark = highest - F.expr(f"INTERVAL {delay}")
    window = F.window("event_time", size)
    return joined.select(*keep, "event_time", window.start.alias("window_start"), window.end.alias("window_end"),
                         watermark.alias("watermark"))


def late_row_audit(log: DataFrame, delay: str = "60 seconds", size: str = "1 minute",
                   chunks: int | None = None) -> DataFrame:
    """Records whose watermark is at or after the end of their event-time window."""
    met = with_watermark(log, delay, size, chunks).drop("window_start")
    return met.filter(F.col("watermark") >= F.col("window_end"))


def live_and_final_orders(log: DataFrame, delay: str = "60 seconds", size: str = "1 minute") -> DataFrame:
    """Rows and orders of every window: as a live job counts them, without late records, and with them."""
    late = F.coalesce(F.col("watermark") >= F.col("window_end"), F.lit(False))
    is_order = F.coalesce(F.col("user_event") == "order", F.lit(False))
    return with_watermark(log, delay, size, keep=("user_event",)).groupBy("window_start", "window_end").agg(
        F.count_if(~late).alias("live_rows"), F.count_if(late).alias("late_rows"), F.count("*").alias("final_rows"),
        F.count_if(is_order & ~late).alias("live_orders"), F.count_if(is_order).alias("final_orders"))
