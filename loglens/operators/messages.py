"""Dashboard messages: building them from metrics and reading, routing them back.

A message is ``{"key": K, "value": {"code": 0, "message": M, "data": D}}``
with ``D`` shaped by ``K``. Messages are built with ``to_json(struct(...))``
and read with the VARIANT type, so member types are checked exactly and no
Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import clf
from loglens.functions.labels import endwindow

# Fixed success text of dashboard messages ("query succeeded").
SUCCESS_MESSAGE = "查询成功"

# Metric key -> dashboard destination suffix.
DESTINATIONS = {
    "device_count": "deviceCount",
    "user_count": "userCount",
    "device_area": "deviceArea",
    "device_city": "deviceCityCount",
    "order_window_count": "orderWindowCount",
    "order_window_ttl_count": "orderTtlWindowCount",
}
DESTINATION_PREFIX = "/topic/live-msg-"
NUMERIC_DESTINATION = "/topic/temperature"
REJECTED_DESTINATION = "rejected"

# A bare decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent.
BARE_NUMBER = r"^[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?$"
# Older producers wrote axis labels such as 0905 as unquoted numbers. A match starts where the
# previous one ended and skips quoted strings whole, so digits inside a text stay as they are.
LEADING_ZERO_NUMBER = (r'\G((?:[^"\[,:]|"(?:[^"\\]|\\.)*+"|[\[,:](?!\s*-?0[0-9]))*+[\[,:]\s*)'
                       r'(-?0[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,\]}])')

DEVICE_COUNT_COLUMNS = ("ttl_count", "online_count", "offline_count", "warn_count")
# Lists that label the entries of the other lists in a trailing series.
AXES = ("dateList", "category")
USER_COUNT_COLUMNS = ("ttl_count", "follow_count", "reg_count", "order_count", "common_count")


def envelope(key: Column, data: Column, message: str = SUCCESS_MESSAGE) -> Column:
    """The JSON text of a message."""
    return F.to_json(F.struct(
        key.alias("key"),
        F.struct(F.lit(0).alias("code"), F.lit(message).alias("message"), data.alias("data")).alias("value"),
    ))


def count_messages(counts: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Window counts as messages whose data holds ``endwindow`` and the counts."""
    data = F.struct(endwindow(F.col("window_end")).alias("endwindow"), *[F.col(c) for c in columns])
    return counts.select(F.lit(key).alias("key"), "window_end", envelope(F.lit(key), data).alias("value"))


def device_count_messages(counts: DataFrame) -> DataFrame:
    return count_messages(counts, "device_count", DEVICE_COUNT_COLUMNS)


def user_count_messages(counts: DataFrame) -> DataFrame:
    return count_messages(counts, "user_count", USER_COUNT_COLUMNS)


def _ranked_list(ranked: DataFrame, name_col: str) -> DataFrame:
    """Per window, ``[{name, value}]`` in rank order (at most n entries a window)."""
    per_window = ranked.groupBy("window_end").agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col(name_col).alias("name"),
                                             F.col("device_count").alias("value")))).alias("items"))
    return per_window.select("window_end", F.transform("items", lambda x: F.struct(
        x["name"].alias("name"), x["value"].alias("value"))).alias("items"))


def device_area_messages(top_provinces: DataFrame) -> DataFrame:
    lists = _ranked_list(top_provinces, "province")
    data = F.struct(F.lit("china").alias("regionCode"), F.col("items").alias("dataList"))
    return lists.select(F.lit("device_area").alias("key"), "window_end",
                        envelope(F.lit("device_area"), data).alias("value"))


def device_city_messages(top_cities: DataFrame) -> DataFrame:
    lists = _ranked_list(top_cities, "city")
    return lists.select(F.lit("device_city").alias("key"), "window_end",
                        envelope(F.lit("device_city"), F.col("items")).alias("value"))


def order_series_messages(count_series: DataFrame) -> DataFrame:
    data = F.struct("numList2", "dateList", "numList")
    return count_series.select(F.lit("order_window_count").alias("key"), "window_end",
                               envelope(F.lit("order_window_count"), data).alias("value"))


def conversion_series_messages(conv_series: DataFrame) -> DataFrame:
    data = F.struct("barData", "category", "rateData", "lineData")
    return conv_series.select(F.lit("order_window_ttl_count").alias("key"), "window_end",
                              envelope(F.lit("order_window_ttl_count"), data).alias("value"))


def metric_feed(*messages: DataFrame) -> DataFrame:
    """All metric messages as one feed (``key, window_end, value``)."""
    feed = messages[0]
    for m in messages[1:]:
        feed = feed.unionByName(m)
    return feed


# ---- reading the feed -------------------------------------------------------

def is_bare_number(value: Column) -> Column:
    return F.coalesce(clf.strip(value).rlike(BARE_NUMBER), F.lit(False))


def parse_message(value: Column) -> Column:
    """The message as VARIANT; leading-zero numbers become strings; NULL if not JSON."""
    quoted = F.regexp_replace(value, LEADING_ZERO_NUMBER, '$1"$2"')
    return F.try_parse_json(quoted)


def _typed(v: Column, path: str, kinds: tuple[str, ...], as_type: str) -> Column:
    member = F.try_variant_get(v, path, "variant")
    kind = F.schema_of_variant(member)
    return F.when(kind.isin(*kinds), F.try_variant_get(v, path, as_type))


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def read_messages(feed: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Typed message fields: key, code, message and data (as JSON text).

    Values that are not JSON objects give NULL in all four fields.
    """
    parsed = feed.select(*keep, parse_message(F.col("value")).alias("_v"))
    v = F.when(_is_object(F.col("_v")), F.col("_v"))
    data = F.try_variant_get(v, "$.value.data", "variant")
    return parsed.select(
        *keep,
        _typed(v, "$.key", ("STRING",), "string").alias("key"),
        _typed(v, "$.value.code", ("BIGINT", "INT", "SMALLINT", "TINYINT"), "int").alias("code"),
        _typed(v, "$.value.message", ("STRING",), "string").alias("message"),
        F.when(~F.is_variant_null(data), F.to_json(data)).alias("data"),
    )


def route_messages(feed: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Destination and payload of every feed record.

    Bare numbers go to the numeric series as given; known metric keys to their
    destination with the unwrapped ``value``; everything else is rejected with
    its original text.
    """
    value = F.col("value")
    v = F.when(_is_object(parse_message(value)), parse_message(value))
    key = _typed(v, "$.key", ("STRING",), "string")
    lookup = F.create_map(*[F.lit(x) for kv in DESTINATIONS.items() for x in kv])
    suffix = F.try_element_at(lookup, key)
    payload = F.to_json(F.try_variant_get(v, "$.value", "variant"))
    routed = F.when(is_bare_number(value), F.struct(F.lit(NUMERIC_DESTINATION).alias("d"), value.alias("p"))) \
        .when(suffix.isNotNull(), F.struct(F.concat(F.lit(DESTINATION_PREFIX), suffix).alias("d"), payload.alias("p"))) \
        .otherwise(F.struct(F.lit(REJECTED_DESTINATION).alias("d"), value.alias("p")))
    return feed.select(*keep, routed.alias("_r")).select(
        *keep, F.col("_r.d").alias("destination"), F.col("_r.p").alias("payload"))


def numeric_readings(feed: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Bare numbers on the feed as their own series, stamped on arrival."""
    numbers = feed.filter(is_bare_number(F.col("value")))
    return numbers.select(*keep, F.col("timestamp").alias("received_at"),
                          clf.strip(F.col("value")).try_cast("double").alias("reading"))


def _members(v: Column) -> Column:
    """Names and values of a JSON object; NULL for anything else."""
    return F.map_entries(F.try_variant_get(v, "$", "map<string,variant>"))


def _items(v: Column) -> Column:
    """Entries of a JSON list; NULL for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")


def _entry(series: Column, position: Column, label: Column, value: Column) -> Column:
    return F.struct(series.alias("series"), position.alias("position"), label.cast("string").alias("label"),
                    F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)").alias("is_number"),
                    F.try_variant_get(value, "$", "double").alias("value"))


def metric_history(feed: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Every number that dashboard messages carry, as one row of a long table.

    Counts are named by their member. Rankings give the series ``value``, with the
    place in the list and the region as label. Each list of a trailing series is a
    series of its own, labelled by the entries of its axis. A message sent again is
    listed again; entries that are not JSON numbers, and data of another shape than its key
    promises, have no row.
    """
    v = parse_message(F.col("value"))
    data = F.try_variant_get(v, "$.value.data", "variant")
    parsed = feed.select(*keep, F.col("timestamp").alias("sent_at"), _typed(v, "$.key", ("STRING",), "string").alias("metric"),
                         data.alias("_data"))
    metric, data = F.col("metric"), F.col("_data")
    counts = F.transform(_members(data), lambda m: _entry(m["key"], F.lit(1), F.lit(None), m["value"]))
    ranking = F.when(metric == "device_area", F.try_variant_get(data, "$.dataList", "variant")).otherwise(data)
    ranked = F.transform(_items(ranking), lambda x, i: _entry(
        F.lit("value"), i + 1, F.try_variant_get(x, "$.name", "string"), F.try_variant_get(x, "$.value", "variant")))
    axis = F.coalesce(*(F.try_variant_get(data, f"$.{name}", "array<string>") for name in AXES))
    lists = F.filter(_members(data), lambda m: ~m["key"].isin(*AXES) & _items(m["value"]).isNotNull())
    series = F.flatten(F.transform(lists, lambda m: F.transform(
        _items(m["value"]), lambda x, i: _entry(m["key"], i + 1, F.get(axis, i), x))))
    entries = (F.when(metric.isin("device_count", "user_count"), counts)
               .when(metric.isin("device_area", "device_city"), ranked)
               .when(metric.isin("order_window_count", "order_window_ttl_count"), series))
    return (parsed.select(*keep, "sent_at", "metric", F.inline(entries)).filter("is_number").drop("is_number"))
