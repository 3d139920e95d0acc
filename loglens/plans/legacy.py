"""Legacy-encoded behaviour-log files: decode, parse and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.session import configure
from loglens.sources.legacy import legacy_log_ingest as ingest_lines
from loglens.sources.tables import read_table, spread


def legacy_log_ingest(spark: SparkSession, root: str, charset: str = "GB2312") -> DataFrame:
    configure(spark)
    return ingest_lines(spread(read_table(spark, root, "legacy_lines"), "file_path", "line_no"), charset)
