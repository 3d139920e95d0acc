"""Results of many micro-batches in few files, whole at any moment.

Each batch overwrites a slot of a ring with the rows it changed. Before slots are
used again, the rows of all slots are merged into the partitions they belong to (days, or
buckets of keys). A partition has two copies, written in turn, and every slot is
merged twice before it is overwritten. So whatever breaks off, the other copy and the
slots still hold everything. Readers merge slots and copies: merging the same row
again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sinks.batches import latest_per_key, table_exists


def newest(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Merges rows by keeping the one of the newest batch for each key."""
    return lambda rows: latest_per_key(rows, keys)


@dataclass(frozen=True)
class CompactedTable:
    """A table that micro-batches write and that stays small.

    ``part`` tells which partition a row belongs to, never null; rows with the same
    key belong to the same one. ``merge`` makes one row for each key from several
    and keeps all columns; ``batch_id`` is among them.
    """

    path: str
    part: Column
    merge: Callable[[DataFrame], DataFrame]
    slots: int = 16

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store what a micro-batch changed; a batch that runs again replaces its own rows."""
        if batch_id and batch_id % self.slots == 0:
            self.compact(rows.sparkSession, batch_id)
        slot = F.lit(batch_id % (2 * self.slots))
        self._store(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn("slot", slot), "recent", "slot")

    def compact(self, spark: SparkSession, next_batch: int) -> None:
        """Merge the slots into their partitions. May run between any two batches, and again after it broke off."""
        recent = self._rows(spark, "recent")
        if recent is None:
            return
        recent = recent.filter(F.col("batch_id") < next_batch).drop("slot").withColumn("part", self.part)
        touched = [row["part"] for row in recent.select("part").distinct().collect()]
        stored = self._rows(spark, "merged")
        if stored is not None:
            recent = recent.unionByName(stored.filter(F.col("part").isin(touched)).drop("copy"))
        turn = -(-next_batch // self.slots) % 2
        merged = self.merge(recent.drop("part")).withColumn("part", self.part).withColumn("copy", F.lit(turn))
        self._store(merged, "merged", "part", "copy")

    def read(self, spark: SparkSession) -> DataFrame | None:
        """One row for each key, or None if no batch stored any."""
        return self.read_before(spark, None)

    def read_before(self, spark: SparkSession, batch_id: int | None) -> DataFrame | None:
        """What the table held before a batch, also if that batch runs again."""
        recent, stored = self._rows(spark, "recent"), self._rows(spark, "merged")
        if recent is None:
            return None
        rows = recent.drop("slot") if stored is None else recent.drop("slot").unionByName(stored.drop("part", "copy"))
        return self.merge(rows if batch_id is None else rows.filter(F.col("batch_id") < batch_id))

    def _rows(self, spark: SparkSession, name: str) -> DataFrame | None:
        return spark.read.parquet(f"{self.path}/{name}") if table_exists(spark, f"{self.path}/{name}") else None

    def _store(self, rows: DataFrame, name: str, *partitions: str) -> None:
        (rows.repartition(*partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions).parquet(f"{self.path}/{name}"))
