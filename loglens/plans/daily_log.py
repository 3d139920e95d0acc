"""The parsed access log as a day-partitioned table that reports read by date.

Each load adds the lines of files that the table does not have yet, so a file is
parsed once. The list of files is written last and makes a load count: what a
failed load left behind is never read, and the next load starts afresh.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.parse import parse_access_log
from loglens.plans.access_logs import KEY, raw_lines
from loglens.session import configure, scratch_path
from loglens.sinks.loads import FILES, add_rows, finish_load, lines_of_new_files, new_load

LINES = ("file_path string, line_no bigint, host string, event_time timestamp, path string, status int, "
         "content_size bigint, day date, load string")
COLUMNS = ["file_path", "line_no", "day", "host", "event_time", "path", "status", "content_size"]


def load_files(lines: DataFrame, table: str) -> None:
    """Add the lines (``file_path``, ``line_no``, ``value``) of new, finished files to ``table``.

    Lines without a time are kept under the null day.
    """
    spark = configure(lines.sparkSession)
    new, load = lines_of_new_files(lines, table), new_load()
    parsed = parse_access_log(new, keep=KEY).select("*", F.to_date("event_time").alias("day"))
    # Rows of a day go to few files, while Spark splits a day that is too large for one task.
    add_rows(parsed.hint("rebalance", "day"), table, "lines", load, "day")
    finish_load(new, table, load)


def daily_log(spark: SparkSession, table: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """The stored lines, or those of the days from ``first`` to ``last``; other days are not read."""
    lines = spark.read.schema(LINES).parquet(f"{table}/lines")
    if first is not None:
        lines = lines.filter(F.col("day") >= F.lit(first))
    if last is not None:
        lines = lines.filter(F.col("day") <= F.lit(last))
    loads = spark.read.schema(FILES).parquet(f"{table}/files").select("load").distinct()
    return lines.join(loads, "load", "left_semi").select(*COLUMNS)


def access_log_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Load ``<root>/access_lines.parquet`` into a new table and return all of it."""
    table = scratch_path(spark, "access_log", fresh=True)
    load_files(raw_lines(spark, root), table)
    return daily_log(spark, table)
