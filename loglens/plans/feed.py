"""Dashboard-topic queries over ``<root>/metric_feed.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import messages
from loglens.session import configure
from loglens.sources.tables import read_table, spread


def feed(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return spread(read_table(spark, root, "metric_feed"), "partition", "offset")


def metric_feed_json_read(spark: SparkSession, root: str) -> DataFrame:
    return messages.read_messages(feed(spark, root))


def numeric_readings(spark: SparkSession, root: str) -> DataFrame:
    return messages.numeric_readings(feed(spark, root))


def routed_messages(spark: SparkSession, root: str) -> DataFrame:
    return messages.route_messages(feed(spark, root))


def dashboard_metric_history(spark: SparkSession, root: str) -> DataFrame:
    return messages.metric_history(feed(spark, root))
