"""Jobs that keep rejected input apart instead of dropping it.

Each run stores its rows in one pass, in a new folder of its own: accepted and
quarantined rows lie in separate partitions (``accepted=true`` and ``false``).
The result of an earlier run stays readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.plans import behavior, legacy
from loglens.session import scratch_path


def store_split(df: DataFrame, accepted: F.Column, out: str) -> DataFrame:
    """Write ``df`` below ``out``, split by ``accepted``, and return what was stored with that column."""
    path = f"{out}/run={uuid.uuid4().hex}"
    df.withColumn("accepted", F.coalesce(accepted, F.lit(False))).write.partitionBy("accepted").parquet(path)
    schema = df.schema.add("accepted", "boolean")
    return df.sparkSession.read.schema(schema).parquet(path)


def run_line_validation(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Validate the behaviour topic; rejected lines are quarantined."""
    return store_split(behavior.line_validation_split(spark, root), F.col("valid"), out)


def run_legacy_ingest(spark: SparkSession, root: str, out: str, charset: str = "GB2312") -> DataFrame:
    """Decode and parse legacy files; undecodable and rejected lines are quarantined."""
    return store_split(legacy.legacy_log_ingest(spark, root, charset), F.col("status") == "valid", out)


def line_validation_job(spark: SparkSession, root: str) -> DataFrame:
    return run_line_validation(spark, root, scratch_path(spark, "line_validation")).drop("accepted")


def legacy_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return run_legacy_ingest(spark, root, scratch_path(spark, "legacy_ingest")).drop("accepted")
