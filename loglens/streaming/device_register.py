"""A stored register with one row for each device, extended by every micro-batch.

The stream itself keeps no state: a batch is reduced to a row for each of its
devices and merged with the register. First sightings are minima and the latest
row is a maximum, so batches may come late, in any order or twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators.parse import parse_behavior_log
from loglens.sinks.batches import read_batches, table_exists, write_batch
from loglens.sinks.compacted import CompactedTable
from loglens.streaming.emit import start

ARRIVAL = ("timestamp", "partition", "offset")
LATEST = ("device_status", "province", "city")
BUCKETS = 64


def _merged(rows: DataFrame) -> DataFrame:
    """One row for each device from several. Of rows at its last time, the last to arrive gives status and place."""
    latest = F.max(F.struct("last_seen", *ARRIVAL, *LATEST)).alias("latest")
    merged = rows.groupBy("mid_id").agg(F.min("first_seen").alias("first_seen"), latest, F.max("batch_id").alias("batch_id"))
    return merged.select("mid_id", "first_seen", "latest.*", "batch_id")


def register(out: str, slots: int = 16) -> CompactedTable:
    bucket = F.coalesce(F.pmod(F.xxhash64("mid_id"), F.lit(BUCKETS)), F.lit(0))
    return CompactedTable(f"{out}/register", bucket.cast("int"), _merged, slots)


def start_device_register(records: DataFrame, out: str, every: str | None = None, slots: int = 16) -> StreamingQuery:
    """Extend the register under ``out`` by the behaviour records of a stream.

    The devices that a batch brings for the first time go to ``<out>/new_devices``.
    """
    log = parse_behavior_log(records, keep=ARRIVAL, fields=("event_time", "event_instant", "mid_id", *LATEST))
    sightings = log.filter("event_time IS NOT NULL AND mid_id IS NOT NULL").drop("event_time")
    table = register(out, slots)

    def extend(batch: DataFrame, batch_id: int) -> None:
        times = (F.col("event_instant").alias("first_seen"), F.col("event_instant").alias("last_seen"))
        seen = _merged(batch.select("mid_id", *times, *ARRIVAL, *LATEST, F.lit(batch_id).cast("bigint").alias("batch_id")))
        # Used three times; parsing again would cost more than keeping a row for each device.
        seen.persist()
        known = table.read_before(batch.sparkSession, batch_id)
        new = seen if known is None else seen.join(known.select("mid_id"), "mid_id", "left_anti")
        write_batch(new.select("mid_id", "first_seen"), f"{out}/new_devices", batch_id, aggregated=True)
        table.write(seen, batch_id)
        seen.unpersist()

    return start(sightings, "append", f"{out}/checkpoints/register", extend, every)


def devices(spark: SparkSession, out: str) -> DataFrame:
    """(mid_id, first_seen, last_seen, device_status, province, city) of every device seen so far."""
    return register(out).read(spark).select("mid_id", "first_seen", "last_seen", *LATEST)


def new_devices(spark: SparkSession, out: str) -> DataFrame | None:
    """(mid_id, first_seen, batch_id): the devices that each batch brought for the first time."""
    return read_batches(spark, f"{out}/new_devices") if table_exists(spark, f"{out}/new_devices") else None
