"""Behaviour-topic queries over ``<root>/behavior_records.parquet``.

The topic records are decoded, checked and parsed once per query with
built-in expressions; the metric functions are the same ones the streaming
jobs run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import cohorts, fleet, geo, messages, ranking, sequences, series, windows
from loglens.operators.lateness import late_row_audit as audit_late_rows
from loglens.operators.parse import BEHAVIOR_FIELDS, parse_behavior_lines, split_valid_lines
from loglens.session import checkpoint_root, configure
from loglens.sources.tables import read_table, spread
from loglens.sources.topics import decode_lines

KEY = ("partition", "offset")

# Fields each query reads; only these are parsed.
STATUS = ("event_time", "device_status")
EVENTS = ("event_time", "user_event")
PROVINCE_DEVICES = ("event_time", "province", "mid_id")
CITY_DEVICES = ("event_time", "city", "mid_id")
FEED = ("event_time", "mid_id", "device_status", "province", "city")


def records(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return spread(read_table(spark, root, "behavior_records"), "partition", "offset")


def behavior_log(spark: SparkSession, root: str, keep: tuple[str, ...] = KEY, compat: bool = False,
                 fields: tuple[str, ...] = BEHAVIOR_FIELDS) -> DataFrame:
    """Valid parsed records; ``fields`` limits parsing to the columns a query reads."""
    checked = split_valid_lines(records(spark, root), keep=keep)
    return parse_behavior_lines(checked, keep=keep, compat=compat, fields=fields)


def topic_line_decode(spark: SparkSession, root: str) -> DataFrame:
    return decode_lines(records(spark, root))


def line_validation_split(spark: SparkSession, root: str) -> DataFrame:
    return split_valid_lines(records(spark, root))


def behavior_log_parse(spark: SparkSession, root: str) -> DataFrame:
    return behavior_log(spark, root)


def behavior_log_parse_compat(spark: SparkSession, root: str) -> DataFrame:
    return behavior_log(spark, root, compat=True)


def device_status_counts(spark: SparkSession, root: str, size: str = "1 day") -> DataFrame:
    return windows.device_status_counts(behavior_log(spark, root, (), fields=STATUS), size)


def user_event_counts(spark: SparkSession, root: str, size: str = "1 day") -> DataFrame:
    return windows.user_event_counts(behavior_log(spark, root, (), fields=EVENTS), size)


def user_event_counts_compat(spark: SparkSession, root: str, size: str = "1 day") -> DataFrame:
    return windows.user_event_counts(behavior_log(spark, root, (), compat=True, fields=EVENTS), size, compat=True)


def user_event_share(spark: SparkSession, root: str, size: str = "1 day") -> DataFrame:
    return windows.user_event_share(behavior_log(spark, root, (), fields=EVENTS), size)


def distinct_devices_by_region(spark: SparkSession, root: str, by: str = "province",
                               size: str = "1 hour") -> DataFrame:
    return windows.distinct_devices_by_region(behavior_log(spark, root, (), fields=("event_time", by, "mid_id")), by, size)


def approx_region_devices_hourly(spark: SparkSession, root: str) -> DataFrame:
    return windows.approx_region_devices(behavior_log(spark, root, (), fields=PROVINCE_DEVICES), "province", "1 hour")


def order_window_counts(spark: SparkSession, root: str, size: str = "1 minute") -> DataFrame:
    return windows.order_window_counts(behavior_log(spark, root, (), fields=EVENTS), size)


def order_window_counts_compat(spark: SparkSession, root: str, size: str = "1 minute") -> DataFrame:
    return windows.order_window_counts(behavior_log(spark, root, (), fields=EVENTS), size, compat=True)


def order_conversion(spark: SparkSession, root: str, size: str = "1 minute") -> DataFrame:
    return windows.order_conversion(behavior_log(spark, root, (), fields=EVENTS), size)


def host_window_counts(spark: SparkSession, root: str, size: str = "1 hour") -> DataFrame:
    return windows.host_window_counts(behavior_log(spark, root, (), fields=("event_time", "host")), size)


def first_seen_devices(spark: SparkSession, root: str) -> DataFrame:
    return windows.first_seen_devices(behavior_log(spark, root, (), fields=("event_time", "mid_id")))


def running_window_count(spark: SparkSession, root: str, size: str = "1 minute") -> DataFrame:
    return windows.running_window_count(behavior_log(spark, root, fields=("event_time",)), size)


def top_provinces_hourly(spark: SparkSession, root: str, n: int | None = 11, size: str = "1 hour") -> DataFrame:
    return ranking.top_provinces(behavior_log(spark, root, (), fields=PROVINCE_DEVICES), n, size)


def top_cities_hourly(spark: SparkSession, root: str, n: int | None = 8, size: str = "1 hour") -> DataFrame:
    return ranking.top_cities(behavior_log(spark, root, (), fields=CITY_DEVICES), n, size)


def ratio_to_leader(spark: SparkSession, root: str) -> DataFrame:
    return ranking.ratio_to_leader(top_provinces_hourly(spark, root))


def recent_device_events(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return ranking.recent_device_events(behavior_log(spark, root, (), fields=FEED), n)


def recent_alerts(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return ranking.recent_alerts(behavior_log(spark, root, (), fields=FEED), n)


def order_count_series(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    return series.order_count_series(order_window_counts(spark, root), n)


def conversion_series(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    return series.conversion_series(order_conversion(spark, root), n)


def series_peak(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    return series.series_peak(order_window_counts(spark, root), n)


def late_row_audit(spark: SparkSession, root: str, delay: str = "60 seconds", size: str = "1 minute") -> DataFrame:
    log = behavior_log(spark, root, ("partition", "offset", "timestamp"), fields=("event_time",))
    return audit_late_rows(log, delay, size)


def metric_messages(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    # Stored once: both messages aggregate the same few parsed columns.
    log = behavior_log(spark, root, (), fields=("event_time", "device_status", "user_event")).checkpoint()
    return messages.metric_feed(
        messages.device_count_messages(windows.device_status_counts(log)),
        messages.user_count_messages(windows.user_event_counts(log)),
    )


def region_count_bands(spark: SparkSession, root: str) -> DataFrame:
    return geo.band_counts(distinct_devices_by_region(spark, root))


def region_centroid_counts(spark: SparkSession, root: str) -> DataFrame:
    features = read_table(spark, root, "map_features")
    return geo.region_centroid_counts(behavior_log(spark, root, (), fields=PROVINCE_DEVICES), features)


def province_city_drilldown(spark: SparkSession, root: str, code: int) -> DataFrame:
    """Distinct devices per city and hour of the province with this level-1 region code."""
    log = behavior_log(spark, root, (), fields=("event_time", "province", "city", "mid_id"))
    return geo.province_city_drilldown(log, read_table(spark, root, "regions"), code)


def region_drilldown_all(spark: SparkSession, root: str) -> DataFrame:
    log = behavior_log(spark, root, (), fields=("event_time", "province", "city", "mid_id"))
    return geo.region_drilldown(log, read_table(spark, root, "regions"))


def registration_funnel(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    # Three steps read the same events, which are parsed once.
    return cohorts.registration_funnel(
        behavior_log(spark, root, (), fields=("event_instant", "event_time", "user_id", "user_event"))
        .filter("event_time IS NOT NULL").checkpoint())


def device_retention(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.device_retention(behavior_log(spark, root, (), fields=("event_time", "mid_id")))


def device_fleet_status(spark: SparkSession, root: str) -> DataFrame:
    log = behavior_log(spark, root, ("partition", "offset", "timestamp"),
                       fields=("event_time", "event_instant", "mid_id", "device_status"))
    return fleet.device_fleet_status(log.filter("event_time IS NOT NULL"))


def device_outages(spark: SparkSession, root: str) -> DataFrame:
    log = behavior_log(spark, root, ("partition", "offset", "timestamp"),
                       fields=("event_time", "event_instant", "mid_id", "device_status"))
    return sequences.device_outages(log.filter("event_time IS NOT NULL"))


def active_users_trailing(spark: SparkSession, root: str) -> DataFrame:
    return sequences.active_users_trailing(behavior_log(spark, root, (), fields=("event_time", "user_id")))


def regional_event_report(spark: SparkSession, root: str) -> DataFrame:
    return sequences.regional_event_report(
        behavior_log(spark, root, (), fields=("event_time", "user_event", "user_id", "province", "city")))
