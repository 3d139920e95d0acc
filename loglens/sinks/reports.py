"""Report tables: Parquet folders by default, or a JDBC database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sinks.batches import read_batches, table_exists


def write_report(df: DataFrame, target: str, table: str, mode: str = "overwrite",
                 jdbc_properties: dict[str, str] | None = None) -> str:
    """Store ``df`` as ``table``.

    ``target`` is a folder (one Parquet table per report) or a ``jdbc:`` URL;
    connection settings come from the caller, never from the library. The
    default mode replaces the table, so reruns never add rows.
    """
    if target.startswith("jdbc:"):
        df.write.jdbc(target, table, mode=mode, properties=jdbc_properties or {})
        return f"{target}#{table}"
    path = f"{target.rstrip('/')}/{table}"
    df.write.mode(mode).parquet(path)
    return path


def append_batch(spark: SparkSession, path: str, batch_id: int, database: str | None, table: str,
                 jdbc_properties: dict[str, str] | None = None) -> None:
    """Append a stored micro-batch, with its ``batch_id``, to ``table`` of a ``jdbc:`` URL.

    Does nothing without ``database`` or if the batch stored no rows. After a
    failure a batch may be appended again: readers take one row of the newest
    batch for each key, as they do for the stored table.
    """
    if database and table_exists(spark, path):
        stored = read_batches(spark, path).filter(F.col("batch_id") == batch_id)
        if not stored.isEmpty():
            write_report(stored, database, table, "append", jdbc_properties)
