"""The long table of dashboard values, against a plain reading of the messages."""

import json
import re

from loglens.operators import messages
from loglens.session import configure
from loglens.sources.tables import read_table
from loglens.streaming import ingest

COLUMNS = ["partition", "offset", "metric", "series", "position", "label", "value"]


def _is_number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _plain(value):
    """Rows (metric, series, position, label, value) of one message."""
    try:
        body = json.loads(re.sub(r"(?<=[\[,:])(\s*)(0\d+)(?=\s*[,\]}])", r'\1"\2"', value or ""))
    except ValueError:
        return []
    content = body.get("value") if isinstance(body, dict) else None
    data, metric = content.get("data") if isinstance(content, dict) else None, body.get("key") if content else None
    rows = []
    if metric in ("device_count", "user_count") and isinstance(data, dict):
        rows = [(name, 1, None, x) for name, x in data.items()]
    elif metric in ("device_area", "device_city"):
        if metric == "device_area":
            data = data.get("dataList") if isinstance(data, dict) else None
        if isinstance(data, list):
            rows = [("value", i, x.get("name"), x.get("value")) for i, x in enumerate(data, 1) if isinstance(x, dict)]
    elif metric in ("order_window_count", "order_window_ttl_count") and isinstance(data, dict):
        axis = data.get("dateList", data.get("category")) or []
        rows = [(name, i, str(axis[i - 1]) if i <= len(axis) else None, x) for name, items in data.items()
                if name not in ("dateList", "category") and isinstance(items, list) for i, x in enumerate(items, 1)]
    return [(metric, *row[:3], float(row[3])) for row in rows if _is_number(row[3])]


def _rows(df):
    return sorted((tuple(r) for r in df.select(*COLUMNS).collect()), key=repr)


def test_history_of_stored_messages(spark, small):
    feed = read_table(spark, small, "metric_feed")
    expected = [(r.partition, r.offset, *row) for r in feed.collect() for row in _plain(r.value)]
    assert len({row[2] for row in expected}) > 1
    assert _rows(messages.metric_history(feed)) == sorted(expected, key=repr)


def test_history_of_odd_messages(spark):
    """Made-up messages: leading zeros, short axes, texts and nulls among numbers, data of another shape."""
    configure(spark)
    message = lambda key, data: f'{{"key": "{key}", "value": {{"code": 0, "message": "m", "data": {data}}}}}'
    values = [
        message("device_count", '{"endwindow": "2026-03-01", "ttl_count": 3, "warn_count": "4", "online_count": 1.5}'),
        message("device_area", '{"regionCode": "china", "dataList": [{"name": "a", "value": 7}, 5, {"value": 2e1}, {"name": "c"}]}'),
        message("device_city", '[{"name": "x", "value": 1}, {"name": "y", "value": null}, {"name": "z", "value": true}]'),
        message("order_window_count", '{"dateList": [0905, 1004], "numList": [1, null, 3], "numList2": 4}'),
        message("order_window_ttl_count", '{"category": ["09:05"], "barData": [12345678901234567890], "rateData": []}'),
        message("device_count", "[1, 2]"), message("device_city", '{"a": 1}'), message("order_window_count", "null"),
        message("other", '{"a": 1}'), '{"key": "user_count"}', "[1]", "21.5", "{", "", None]
    feed = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)],
                                 "partition int, offset long, timestamp timestamp, value string")
    assert _rows(messages.metric_history(feed)) == sorted([
        (0, 0, "device_count", "ttl_count", 1, None, 3.0), (0, 0, "device_count", "online_count", 1, None, 1.5),
        (0, 1, "device_area", "value", 1, "a", 7.0), (0, 1, "device_area", "value", 3, None, 20.0),
        (0, 2, "device_city", "value", 1, "x", 1.0),
        (0, 3, "order_window_count", "numList", 1, "0905", 1.0), (0, 3, "order_window_count", "numList", 3, None, 3.0),
        (0, 4, "order_window_ttl_count", "barData", 1, "09:05", 12345678901234567890.0)], key=repr)
    assert messages.metric_history(feed.limit(0)).count() == 0


def test_stored_history_equals_batch(spark, small, tmp_path):
    """Two runs, the second of which finds new messages only."""
    feed = read_table(spark, small, "metric_feed")
    halves = feed.filter("offset % 2 = 0"), feed.filter("offset % 2 = 1")
    for half in halves:
        half.write.mode("append").parquet(f"{tmp_path}/in")
        arriving = spark.readStream.schema(feed.schema).parquet(f"{tmp_path}/in")
        ingest.start_metric_history(arriving, str(tmp_path)).awaitTermination()
    assert _rows(ingest.stored_metric_history(spark, str(tmp_path))) == _rows(messages.metric_history(feed))
