"""Dashboard messages, feed routing, regions and map points."""

import json

import pandas as pd
import pytest

from loglens.operators import geo, messages
from loglens.operators.lateness import late_row_audit
from loglens.plans import behavior
from loglens.session import configure

# Invented dashboard-topic values, including broken ones.
FEED = [
    '{"key": "device_count", "value": {"code": 0, "message": "ok", "data": {"ttl_count": 3}}}',
    ' 21.5',
    '-3.25e2',
    '{"key": "order_window_count", "value": {"code": 0, "message": "ok", "data": '
    '{"dateList": [0905, 0904], "numList": [1, 2]}}}',
    '{"key": "DEVICE_COUNT", "value": {"code": 0}}',
    '{"key": "device_count", "value',
    '{"value": {"code": 0}}',
    '7.',
    None,
]


@pytest.fixture(scope="module")
def feed(spark):
    configure(spark)
    rows = [(0, i, (pd.Timestamp("2026-03-01 00:00:00") + pd.Timedelta(seconds=i)).to_pydatetime(), v) for i, v in enumerate(FEED)]
    return spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value string")


def test_route_messages(feed):
    got = {r.offset: r for r in messages.route_messages(feed).collect()}
    assert got[0].destination == "/topic/live-msg-deviceCount"
    assert json.loads(got[0].payload) == {"code": 0, "message": "ok", "data": {"ttl_count": 3}}
    assert (got[1].destination, got[1].payload) == ("/topic/temperature", " 21.5")
    assert got[2].destination == "/topic/temperature"
    assert got[3].destination == "/topic/live-msg-orderWindowCount"
    assert json.loads(got[3].payload)["data"]["dateList"] == ["0905", "0904"]
    for i in (4, 5, 6, 7, 8):
        assert got[i].destination == "rejected" and got[i].payload == FEED[i]


def test_read_messages_and_numbers(feed):
    got = {r.offset: r for r in messages.read_messages(feed).collect()}
    assert (got[0].key, got[0].code, got[0].message) == ("device_count", 0, "ok")
    assert json.loads(got[0].data) == {"ttl_count": 3}
    assert json.loads(got[3].data)["dateList"] == ["0905", "0904"]
    assert got[4].key == "DEVICE_COUNT" and got[4].data is None
    for i in (1, 2, 5, 7, 8):
        assert (got[i].key, got[i].code, got[i].message, got[i].data) == (None, None, None, None)
    nums = {r.offset: r.reading for r in messages.numeric_readings(feed).collect()}
    assert nums == {1: 21.5, 2: -325.0}


def test_metric_messages_shape(spark, small):
    msgs = behavior.metric_messages(spark, small).collect()
    for r in msgs:
        body = json.loads(r.value)
        assert body["key"] == r.key and body["value"]["code"] == 0
        assert body["value"]["data"]["endwindow"] == r.window_end.strftime("%Y-%m-%d %H:%M:%S")
        if r.key == "device_count":
            d = body["value"]["data"]
            assert d["ttl_count"] == d["online_count"] + d["offline_count"] + d["warn_count"]


def test_region_hierarchy(spark):
    # Made-up region rows: a conflict, a repeat, an orphan and a level-3 row.
    rows = [
        (1, 100000, 0, " A省 ", 1), (2, 100100, 100000, "A1市", 2), (3, 100200, 100000, "A2市", 2),
        (4, 200000, 0, "B省", 1), (5, 300100, 300000, "orphan", 2), (6, 100101, 100100, "dist", 3),
        (7, 400000, 0, "C省", 1), (7, 400100, 400000, "C1市", 2), (3, 100200, 100000, "A2市", 2),
        (8, 500000, 0, None, 1),
    ]
    regions = spark.createDataFrame(rows, "id int, code int, parent_code int, name string, level int")
    got = sorted(tuple(r) for r in geo.region_hierarchy(regions).collect())
    assert got == sorted([(100000, "A省", 100100, "A1市"), (100000, "A省", 100200, "A2市"),
                          (200000, "B省", None, None), (500000, None, None, None)])


def test_map_centroids_and_bands(spark):
    rows = [(1, "a", [1.0, 2.0], [3.0, 4.0], "maps/country.json"), (2, "b", [5.0, 6.0], None, "maps/x.json"),
            (3, "c", None, None, "maps/x.json")]
    features = spark.createDataFrame(rows, "adcode long, name string, center array<double>, "
                                           "centroid array<double>, map_file string")
    got = sorted(tuple(r) for r in geo.map_centroids(features).collect())
    assert got == [("maps/country.json", 1, "a", 3.0, 4.0), ("maps/x.json", 2, "b", 5.0, 6.0)]
    counts = spark.createDataFrame([(c,) for c in (0, 9, 10, 49, 50, 199, 200, 599, 600, 999, 1000, 5000)],
                                   "device_count long")
    bands = [r.band for r in geo.band_counts(counts).collect()]
    assert bands == ["0-9", "0-9", "10-49", "10-49", "50-199", "50-199", "200-599", "200-599",
                     "600-999", "600-999", "1000+", "1000+"]


def test_late_row_audit_matches_brute_force(spark, small):
    log = behavior.behavior_log(spark, small, ("partition", "offset", "timestamp"))
    pdf = log.toPandas()
    pdf = pdf[pdf.event_time.notna()].sort_values(["timestamp", "partition", "offset"]).reset_index(drop=True)
    running = pdf.event_time.cummax().shift(1)
    watermark = running - pd.Timedelta(seconds=60)
    window_end = pd.to_datetime(pdf.event_time).dt.floor("min") + pd.Timedelta(minutes=1)
    late = pdf[watermark >= window_end]
    got = {(r.partition, r.offset) for r in late_row_audit(log).collect()}
    assert got == set(zip(late.partition, late.offset))


def test_leading_zeros_outside_texts_only(spark):
    """Digits inside a quoted text stay; signed and decimal numbers are accepted like plain ones."""
    rows = ['{"key":"user_count","value":{"code":0,"message":"at 1, 0905, 2","data":[0905, 0904]}}',
            '{"key":"user_count","value":{"code":0,"message":"m","data":[-05, 00.5, 0.5, 10]}}']
    feed = spark.createDataFrame([(0, i, v) for i, v in enumerate(rows)], "partition int, offset long, value string")
    read = {r.offset: r for r in messages.read_messages(feed).collect()}
    assert read[0].message == "at 1, 0905, 2" and read[0].data == '["0905","0904"]'
    assert read[1].key == "user_count" and read[1].data == '["-05","00.5",0.5,10]'
    assert {r.destination for r in messages.route_messages(feed).collect()} == {"/topic/live-msg-userCount"}
