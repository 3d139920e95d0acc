"""Region list and map-feature queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import geo
from loglens.session import configure
from loglens.sources.tables import read_table


def region_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return geo.region_hierarchy(read_table(spark, root, "regions"))


def map_centroids(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return geo.map_centroids(read_table(spark, root, "map_features"))
