"""Replay-safe micro-batch tables.

``foreachBatch`` is at-least-once: after a failure Spark may run the same
batch id again. Every batch is therefore written to its own
``batch_id=<id>`` partition with dynamic partition overwrite, so a replay
replaces its earlier rows instead of adding to them. Readers take the latest
batch per key and never sum snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = (),
                aggregated: bool = False) -> None:
    """Write one micro-batch under ``path``; a rerun of ``batch_id`` replaces it.

    ``aggregated`` marks rows whose number is bounded by windows and keys
    (metric results, messages) rather than by input volume; they are written
    as one file per partition value instead of one per task. They are shuffled
    for that, as coalescing would run the whole aggregation in one task.
    """
    if aggregated:
        df = df.repartition(*partition_cols) if partition_cols else df.repartition(1)
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols, "batch_id").parquet(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds data files (local or any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and any(
        not s.getPath().getName().startswith((".", "_")) for s in fs.listStatus(jpath))


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("basePath", path).parquet(path)


def latest_per_key(df: DataFrame, keys: list[str] | tuple[str, ...], order: str = "batch_id") -> DataFrame:
    """The row of the newest batch for every key."""
    newest = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") == 1).drop("_rn")


def snapshot_writer(path: str, partition_cols: tuple[str, ...] = ()):
    """A ``foreachBatch`` function that stores every batch's metric rows with its id."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id, partition_cols, aggregated=True)
    return write
