"""Parquet tables stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


SCAN_PARTITIONS_KEY = "spark.loglens.scanPartitions"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal the raw rows of a batch scan to as many partitions as the caller asks for.

    Parsing log text is CPU-bound, and a table written as one row group scans in
    one task. Setting ``spark.loglens.scanPartitions`` shuffles the column-pruned
    rows by their record key first. Unset, as for inputs of many files, nothing
    is shuffled. The plan depends on the setting only, never on the input's size.
    """
    wanted = df.sparkSession.conf.get(SCAN_PARTITIONS_KEY, None)
    return df if df.isStreaming or not wanted else df.repartition(int(wanted), *keys)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
