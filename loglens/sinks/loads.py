"""Tables that grow by whole log files, each read once.

A load writes its rows below a partition ``load=<id>`` and then adds its files to
the list ``<table>/files``. Only that makes it count: readers leave out what a
failed load left behind, and the next load takes those files up afresh.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.parse import eligible_lines
from loglens.sinks.batches import table_exists

FILES = "file_path string, load string"


def lines_of_new_files(lines: DataFrame, table: str) -> DataFrame:
    """Lines of finished files that ``table`` does not have yet."""
    new = eligible_lines(lines)
    if table_exists(lines.sparkSession, f"{table}/files"):
        known = lines.sparkSession.read.schema(FILES).parquet(f"{table}/files").select("file_path")
        new = new.join(known, "file_path", "left_anti")
    return new


def new_load() -> str:
    return uuid.uuid4().hex


def add_rows(rows: DataFrame, table: str, part: str, load: str, *partitions: str) -> None:
    """Store the rows of a load under ``<table>/<part>``. They count once the load is finished."""
    (rows.withColumn("load", F.lit(load)).write.mode("append").partitionBy(*partitions, "load").parquet(f"{table}/{part}"))


def finish_load(new: DataFrame, table: str, load: str) -> None:
    """Make the load of the lines ``new`` count."""
    files = new.select("file_path").distinct().select("file_path", F.lit(load).alias("load"))
    files.coalesce(1).write.mode("append").parquet(f"{table}/files")


def read_loads(spark: SparkSession, table: str, part: str, schema: str) -> DataFrame:
    """Rows of all finished loads under ``<table>/<part>``, without the load; none if there is no such part yet."""
    if not table_exists(spark, f"{table}/{part}") or not table_exists(spark, f"{table}/files"):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, load string").parquet(f"{table}/{part}")
    finished = spark.read.schema(FILES).parquet(f"{table}/files").select("load").distinct()
    return rows.join(F.broadcast(finished), "load", "left_semi").drop("load")
