"""Exact unique visitors for any range of hours, from stored bitmaps.

Every host gets a number when it first appears, kept in a stored dictionary. For
each hour the numbers of its hosts are stored as bits, in pieces of 32,768. The
visitors of a range are the bits set in any of its hours: pieces are combined with
OR and counted, whatever the number of requests behind them. New files add bits;
neither they nor a range read old log lines.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators.parse import parse_access_log
from loglens.plans.access_logs import raw_lines
from loglens.session import checkpoint_root, configure, scratch_path
from loglens.sinks.loads import add_rows, finish_load, lines_of_new_files, new_load, read_loads

HOSTS = "host string, id bigint"
HOURS = "hour timestamp, piece bigint, bits binary"
PERIODS = {"hour": F.col, "day": lambda hour: F.date_trunc("day", hour), "week": lambda hour: F.date_trunc("week", hour),
           "month": lambda hour: F.date_trunc("month", hour)}
_SHARES = 1024


def numbered(new: DataFrame, first: int) -> DataFrame:
    """(host, id): the distinct hosts of ``new`` with the numbers from ``first`` on, none left out.

    Hosts are numbered within shares by hash, then moved on by the size of the shares before, so no task sees all.
    """
    share = F.pmod(F.xxhash64("host"), F.lit(_SHARES))
    hosts = new.select("host", share.alias("share")).distinct()
    sizes = hosts.groupBy("share").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("share")) - F.col("size")
    within = F.row_number().over(Window.partitionBy("share").orderBy("host")) - 1
    placed = hosts.withColumn("within", within).join(F.broadcast(sizes.select("share", before.alias("before"))), "share")
    return placed.select("host", (F.col("within") + F.col("before") + first).alias("id"))


def add_visitors(lines: DataFrame, table: str) -> bool:
    """Add the hosts of the new files among ``lines`` (file_path, line_no, value); returns whether there were any new files."""
    spark = configure(lines.sparkSession)
    checkpoint_root(spark)
    new = lines_of_new_files(lines, table)
    if new.isEmpty():
        return False
    log = parse_access_log(new, fields=("host", "event_time")).filter("event_time IS NOT NULL")
    seen = log.select(F.date_trunc("hour", "event_time").alias("hour"), "host").distinct().checkpoint()
    known, load = read_loads(spark, table, "hosts", HOSTS), new_load()
    first = (known.agg(F.max("id")).first()[0] or 0) + 1
    unknown = seen.filter("host IS NOT NULL").select("host").distinct().join(known, "host", "left_anti")
    added = numbered(unknown, first).checkpoint()
    add_rows(added, table, "hosts", load)
    placed = seen.join(known.unionByName(added), "host", "left")
    # An hour whose requests all lack a host is kept as a piece without bits.
    bits = placed.groupBy("hour", F.coalesce(F.call_function("bitmap_bucket_number", "id"), F.lit(0)).alias("piece")).agg(
        F.call_function("bitmap_construct_agg", F.call_function("bitmap_bit_position", "id")).alias("bits"))
    add_rows(bits, table, "hours", load)
    finish_load(new, table, load)
    return True


def stored_hours(spark: SparkSession, table: str) -> DataFrame:
    return read_loads(spark, table, "hours", HOURS)


def count_visitors(hours: DataFrame, *by: Column) -> DataFrame:
    """Distinct hosts of all rows of ``hours``, or for each value of ``by``. One row for each piece is all that is shuffled."""
    pieces = hours.groupBy(*by, "piece").agg(F.call_function("bitmap_or_agg", "bits").alias("bits"))
    kept = [c for c in pieces.columns if c not in ("piece", "bits")]
    return pieces.groupBy(*kept).agg(F.coalesce(F.sum(F.call_function("bitmap_count", "bits")), F.lit(0)).alias("unique_hosts"))


def visitors_between(spark: SparkSession, table: str, first: datetime, end: datetime) -> int:
    """Distinct hosts from the hour ``first`` up to, but not including, the hour ``end``."""
    hours = stored_hours(spark, table).filter((F.col("hour") >= F.lit(first)) & (F.col("hour") < F.lit(end)))
    return count_visitors(hours).first()["unique_hosts"]


def visitor_periods(spark: SparkSession, table: str) -> DataFrame:
    """(period, period_start, unique_hosts) for every hour, day, week (from Monday), month and for the whole log."""
    hours = stored_hours(spark, table)
    starts = F.array(*(F.struct(F.lit(name).alias("period"), start("hour").alias("period_start"))
                       for name, start in PERIODS.items()))
    # Pieces of an hour from several loads are combined before they are copied to its periods.
    merged = hours.groupBy("hour", "piece").agg(F.call_function("bitmap_or_agg", "bits").alias("bits"))
    each = merged.select(F.explode(starts).alias("of"), "piece", "bits").select("of.*", "piece", "bits")
    whole = count_visitors(merged).crossJoin(merged.agg(F.min("hour").alias("period_start"))).filter("period_start IS NOT NULL")
    return count_visitors(each, F.col("period"), F.col("period_start")).unionByName(
        whole.select(F.lit("all").alias("period"), "period_start", "unique_hosts"))


def unique_hosts_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Store the visitors of ``<root>/access_lines.parquet`` in a new table and count them for every period."""
    table = scratch_path(spark, "unique_hosts", fresh=True)
    add_visitors(raw_lines(spark, root), table)
    return visitor_periods(spark, table)
