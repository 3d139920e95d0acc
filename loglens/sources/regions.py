"""Region lists (CSV with a header) and map features (GeoJSON files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REGION_SCHEMA = "id INT, code INT, parent_code INT, name STRING, level INT"

# Only the feature properties are read; geometry is left out of the schema so
# polygon coordinates are never parsed.
GEOJSON_SCHEMA = ("features ARRAY<STRUCT<properties: STRUCT<adcode: BIGINT, name: STRING, "
                  "center: ARRAY<DOUBLE>, centroid: ARRAY<DOUBLE>>>>")


def read_regions(spark: SparkSession, path: str) -> DataFrame:
    """The region list: columns by position, header skipped, names as written."""
    return (spark.read.schema(REGION_SCHEMA).option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_map_features(spark: SparkSession, path: str) -> DataFrame:
    """One row per GeoJSON feature below ``path`` with the file it came from.

    Each file is one JSON document, read whole (a map file is bounded by the
    number of regions it draws).
    """
    docs = (spark.read.schema(GEOJSON_SCHEMA).option("multiLine", "true")
            .option("recursiveFileLookup", "true").json(path)
            .select(F.col("_metadata.file_path").alias("map_file"), F.explode("features").alias("f")))
    return docs.select(F.col("f.properties.adcode").alias("adcode"), F.col("f.properties.name").alias("name"),
                       F.col("f.properties.center").alias("center"), F.col("f.properties.centroid").alias("centroid"),
                       "map_file")
