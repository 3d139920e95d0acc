"""Region hierarchy, map display points and map-side regional counts.

The region list and map features are fixed-size dimensions (a few hundred
rows); joins against them are left to Spark's size-based join selection,
which broadcasts them when their measured size is under the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import clf
from loglens.operators.windows import distinct_devices_by_region

# Map legend bands for regional device counts: (label, lowest count in band).
COUNT_BANDS = (("0-9", 0), ("10-49", 10), ("50-199", 50), ("200-599", 200), ("600-999", 600), ("1000+", 1000))

COUNTRY_MAP = "maps/country.json"


def clean_regions(regions: DataFrame) -> DataFrame:
    """Exact repeats count once; ids that occur with differing contents are dropped."""
    unique = regions.distinct()
    conflicts = unique.groupBy("id").count().filter(F.col("count") > 1).select("id")
    return unique.join(conflicts, "id", "left_anti").withColumn("name", clf.strip(F.col("name")))


def region_hierarchy(regions: DataFrame) -> DataFrame:
    """Province-city pairs linked by code; childless provinces keep one row."""
    clean = clean_regions(regions)
    provinces = clean.filter(F.col("level") == 1).select(
        F.col("code").alias("province_code"), F.col("name").alias("province"))
    cities = clean.filter(F.col("level") == 2).select(
        F.col("parent_code"), F.col("code").alias("city_code"), F.col("name").alias("city"))
    linked = provinces.join(cities, provinces.province_code == cities.parent_code, "left")
    return linked.select("province_code", "province", "city_code", "city")


def _point(arr: str):
    c = F.col(arr)
    return F.when(F.size(c) == 2, c)


def map_centroids(features: DataFrame) -> DataFrame:
    """One display point per feature: its centroid, else its center."""
    point = F.coalesce(_point("centroid"), _point("center"))
    pts = features.select("map_file", "adcode", "name", point.alias("p")).filter(F.col("p").isNotNull())
    return pts.select("map_file", "adcode", "name",
                      F.col("p")[0].alias("lon"), F.col("p")[1].alias("lat"))


def attach_centroids(counts: DataFrame, centroids: DataFrame, name_col: str = "region",
                     value_col: str = "device_count") -> DataFrame:
    """Put regional counts on the map by exact name; unmatched names drop out."""
    joined = counts.join(centroids, counts[name_col] == centroids["name"], "inner")
    return joined.select("window_start", "window_end", "adcode", centroids["name"], "lon", "lat",
                         F.col(value_col).alias("value"))


def region_centroid_counts(log: DataFrame, features: DataFrame, map_file: str = COUNTRY_MAP) -> DataFrame:
    counts = distinct_devices_by_region(log, "province", "1 hour")
    centroids = map_centroids(features.filter(F.col("map_file") == map_file))
    return attach_centroids(counts, centroids)


def province_city_drilldown(log: DataFrame, regions: DataFrame, code: int, size: str = "1 hour") -> DataFrame:
    """Distinct devices per city and window for the province with region ``code``."""
    province = (regions.filter((F.col("level") == 1) & (F.col("code") == code))
                .select(clf.strip(F.col("name")).alias("_province")).distinct())
    rows = log.join(province, log["province"] == province["_province"], "left_semi")
    counts = distinct_devices_by_region(rows, "city", size)
    return counts.select("window_start", "window_end", F.col("region").alias("city"), "device_count")


def region_drilldown(log: DataFrame, regions: DataFrame, size: str = "1 hour") -> DataFrame:
    """Distinct devices per city and window for every province, keyed by its region code.

    Devices are counted per province name first; a name with several codes
    appears under each of them.
    """
    named = log.filter("city IS NOT NULL AND mid_id IS NOT NULL AND event_time IS NOT NULL AND province IS NOT NULL")
    w = F.window("event_time", size)
    counts = (named.select(w.alias("w"), "province", "city", "mid_id").distinct()
              .groupBy("w", "province", "city").agg(F.count("*").alias("device_count")))
    codes = (regions.filter("level = 1").select(F.col("code").alias("province_code"),
                                                clf.strip(F.col("name")).alias("province")).distinct())
    return counts.join(codes, "province").select(
        "province_code", "province", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "city", "device_count")


def band_counts(counts: DataFrame, value_col: str = "device_count") -> DataFrame:
    """Add the legend band of each count."""
    value = F.col(value_col)
    band = F.lit(None).cast("string")
    for label, low in COUNT_BANDS:
        band = F.when(value >= low, F.lit(label)).otherwise(band)
    return counts.withColumn("band", band)
