"""One day-partitioned history of behaviour lines from the topic and from legacy files.

A line that was sent several times is one row with its number of copies. Every
load skips records that an earlier one has taken, so loading the same input
again, or in another order, changes nothing. The list of records taken is
written last and makes a load count; what a failed load left behind is never read.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import clf
from loglens.operators.parse import BEHAVIOR_FIELDS, behavior_fields, parsed_once, split_valid_lines
from loglens.plans import behavior, legacy
from loglens.session import checkpoint_root, configure, scratch_path
from loglens.sinks.batches import table_exists

TAKEN = "origin string, position bigint, load string"
LINES = ("line string, source string, copies bigint, host string, event_time timestamp, path string, status int, "
         "content_size bigint, user_id string, mid_id string, user_event string, device_status string, province string, "
         "city string, day date, load string")
REJECTED = "origin string, position bigint, source string, state string, line string, load string"
#: Spark's name for the folder of rows without a day.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def topic_lines(records: DataFrame) -> DataFrame:
    """Topic records as input of a load: where each comes from, its line and whether it is valid."""
    state = F.when(F.col("valid"), "valid").otherwise("rejected")
    return split_valid_lines(records).select(
        F.concat(F.lit("topic/"), "partition").alias("origin"), F.col("offset").alias("position"),
        F.lit("topic").alias("source"), state.alias("state"), "line")


def legacy_lines(ingested: DataFrame) -> DataFrame:
    """The same for decoded lines of legacy files."""
    return ingested.select(F.col("file_path").alias("origin"), F.col("line_no").alias("position"),
                           F.lit("legacy").alias("source"), F.col("status").alias("state"), "line")


def load_history(lines: DataFrame, table: str) -> None:
    """Add the valid new lines to the history and the others to its quarantine."""
    spark = configure(lines.sparkSession)
    checkpoint_root(spark)
    if table_exists(spark, f"{table}/taken"):
        taken = spark.read.schema(TAKEN).parquet(f"{table}/taken").select("origin", "position")
        lines = lines.join(taken, ["origin", "position"], "left_anti")
    load = F.lit(uuid.uuid4().hex).alias("load")
    new = lines.select("*", load).checkpoint()
    # Copies are counted before the parse. Of the two sources, the later name counts: the topic.
    counted = new.filter("state = 'valid'").groupBy("line").agg(
        F.max("source").alias("source"), F.count("*").alias("copies"))
    # Lines go to their days with no field but their time: the others repeat what a line says.
    timed = parsed_once(counted, ("line", "source", "copies"), behavior_fields(F.col("line"), ("event_time",)))
    by_day = timed.withColumn("day", F.to_date("event_time")).hint("rebalance", "day").sortWithinPartitions("day")
    others = tuple(name for name in BEHAVIOR_FIELDS if name != "event_time")
    parsed = by_day.withColumn("rest", clf.behavior_rest(F.col("line"))).select(
        *by_day.columns, *behavior_fields(F.col("line"), others, F.col("rest")), load)
    parsed.write.mode("append").partitionBy("day", "load").parquet(f"{table}/lines")
    new.filter("state <> 'valid'").write.mode("append").partitionBy("load").parquet(f"{table}/quarantine")
    new.select("origin", "position", "load").write.mode("append").partitionBy("load").parquet(f"{table}/taken")


def _of_whole_loads(spark: SparkSession, table: str, part: str, schema: str) -> DataFrame:
    # Few loads hold all lines: joined by shuffle, each would go to a single task.
    loads = F.broadcast(spark.read.schema(TAKEN).parquet(f"{table}/taken").select("load").distinct())
    return spark.read.schema(schema).parquet(f"{table}/{part}").join(loads, "load", "left_semi")


def _in_several_loads(lines: DataFrame) -> Column:
    """Whether more than one load has written lines of a row's day, going by the folders of the table."""
    folders = {found.groups() for file in lines.inputFiles() if (found := re.search(r"/day=([^/]+)/load=([^/]+)/[^/]+$", file))}
    loads = Counter(day for day, _ in folders)
    return F.coalesce(F.col("day").cast("string"), F.lit(NO_DAY)).isin([day for day, n in loads.items() if n > 1])


def history(spark: SparkSession, table: str, first: date | None = None, last: date | None = None) -> DataFrame:
    """A row per distinct line, of all days or of those from ``first`` to ``last``. Impossible dates have a null day."""
    lines = _of_whole_loads(spark, table, "lines", LINES)
    if first is not None:
        lines = lines.filter(F.col("day") >= F.lit(first))
    if last is not None:
        lines = lines.filter(F.col("day") <= F.lit(last))
    # A load writes each line once: only days that several loads have written are shuffled to add up copies.
    several = _in_several_loads(lines)
    merged = lines.filter(several).groupBy("day", "line").agg(
        F.max("source").alias("source"), F.sum("copies").alias("copies"), F.any_value(F.struct(*BEHAVIOR_FIELDS)).alias("fields"))
    columns = ("line", "day", "source", "copies")
    return lines.filter(~several).select(*columns, *BEHAVIOR_FIELDS).union(merged.select(*columns, "fields.*"))


def quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Lines that were rejected or could not be decoded, with their origin."""
    return _of_whole_loads(spark, table, "quarantine", REJECTED).drop("load")


def behavior_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Load ``behavior_records`` and ``legacy_lines`` into a new history and return all of it."""
    table = scratch_path(spark, "behavior_history", fresh=True)
    load_history(topic_lines(behavior.records(spark, root)).unionByName(legacy_lines(legacy.legacy_log_ingest(spark, root))),
                 table)
    return history(spark, table)
