"""Window metrics, rankings and trailing series on hand-computed cases."""

import datetime as dt

import pandas as pd
import pytest

from loglens.operators import ranking, series, windows
from loglens.operators.parse import parse_behavior_log
from loglens.plans import behavior
from loglens.session import configure

T = dt.datetime

# Invented behaviour lines with known answers.
LINES = [
    '192.0.2.1 - - [05/Mar/2024:09:04:01 +0800] "GET / HTTP/1.1" 200 100 mid_1 user_1 reg online 广东省 深圳市',
    '192.0.2.1 - - [05/Mar/2024:09:04:20 +0800] "GET /a HTTP/1.1" 200 200 mid_1 user_1 follow online 广东省 深圳市',
    '192.0.2.2 - - [05/Mar/2024:09:04:59 +0800] "POST /a HTTP/1.1" 404 300 mid_2 user_2 order warn 广东省 广州市',
    '192.0.2.3 - - [05/Mar/2024:09:05:00 +0800] "GET /b HTTP/1.1" 503 400 mid_3 user_3 other offline 四川省 成都市',
    '192.0.2.3 - - [05/Mar/2024:09:07:30 +0800] "PUT /b HTTP/1.1" 200 500 mid_3 user_3 order online 四川省 成都市',
    "not a log line",
]


@pytest.fixture(scope="module")
def log(spark):
    configure(spark)
    rows = [(0, i, bytearray(v.encode())) for i, v in enumerate(LINES)]
    return parse_behavior_log(spark.createDataFrame(rows, "partition int, offset long, value binary"))


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_tumbling_and_sliding(log):
    assert _rows(windows.tumbling_page_views(log), "window_start", "page_views") == [
        (T(2024, 3, 5, 9, 0), 3), (T(2024, 3, 5, 9, 5), 2)]
    assert _rows(windows.sliding_page_views(log), "window_start", "page_views") == [
        (T(2024, 3, 5, 8, 55), 3), (T(2024, 3, 5, 9, 0), 5), (T(2024, 3, 5, 9, 5), 2)]


def test_status_and_event_counts(log):
    r = windows.device_status_counts(log).first()
    assert (r.ttl_count, r.online_count, r.offline_count, r.warn_count) == (5, 3, 1, 1)
    r = windows.user_event_counts(log).first()
    assert (r.ttl_count, r.follow_count, r.reg_count, r.order_count, r.common_count) == (5, 1, 1, 2, 1)
    r = windows.user_event_counts(log, compat=True).first()
    assert (r.ttl_count, r.follow_count, r.reg_count, r.order_count, r.common_count) == (7, 1, 4, 2, 0)
    shares = {r.user_event: r.pct for r in windows.user_event_share(log).collect()}
    assert shares == {"reg": 20.0, "follow": 20.0, "order": 40.0, "common": 20.0}


def test_top_regions(log):
    assert _rows(ranking.top_provinces(log), "rank", "province", "device_count") == [
        (1, "广东省", 2), (2, "四川省", 1)]
    assert _rows(ranking.top_cities(log), "rank", "city", "device_count") == [
        (1, "广州市", 1), (2, "成都市", 1), (3, "深圳市", 1)]
    ratios = _rows(ranking.ratio_to_leader(ranking.top_provinces(log)), "rank", "ratio")
    assert ratios == [(1, 1.0), (2, 0.5)]


def test_order_windows_and_series(log):
    counts = windows.order_window_counts(log)
    assert _rows(counts, "window_end", "order_count", "cancel_count") == [
        (T(2024, 3, 5, 9, 5), 1, 0), (T(2024, 3, 5, 9, 6), 0, 0), (T(2024, 3, 5, 9, 8), 1, 0)]
    last = series.order_count_series(counts).orderBy("window_end").collect()[-1]
    assert (last.dateList, last.numList, last.numList2) == (["0908", "0906", "0905"], [1, 0, 1], [0, 0, 0])
    compat = series.order_count_series(windows.order_window_counts(log, compat=True)).orderBy("window_end")
    assert compat.collect()[-1].numList == [1, 1, 3]
    conv = series.conversion_series(windows.order_conversion(log)).orderBy("window_end").collect()[-1]
    assert (conv.barData, conv.lineData, conv.rateData) == ([1, 0, 1], [0, 0, 1], [100, 0, 33])


def test_order_prop_rounds_half_up(spark):
    configure(spark)
    base = '10.0.0.1 - - [05/Mar/2024:09:04:0{i} +0800] "GET / HTTP/1.1" 200 1 mid_{i} user_1 {e} online p c'
    rows = [(0, i, bytearray(base.format(i=i, e="order" if i == 0 else "other").encode())) for i in range(8)]
    df = parse_behavior_log(spark.createDataFrame(rows, "partition int, offset long, value binary"))
    assert windows.order_conversion(df).first().order_prop == 13


def _brute_series(counts, n):
    pdf = counts.toPandas().sort_values("window_end").reset_index(drop=True)
    out = {}
    for i in range(len(pdf)):
        frame = pdf.iloc[max(0, i - n + 1): i + 1].iloc[::-1]
        out[pdf.window_end[i]] = list(frame.order_count)
    return out


@pytest.mark.parametrize("n", [1, 3, 6])
def test_trailing_series_matches_brute_force(spark, small, n):
    counts = behavior.order_window_counts(spark, small)
    got = {pd.Timestamp(r.window_end): r.numList for r in series.order_count_series(counts, n).collect()}
    assert got == {pd.Timestamp(k): v for k, v in _brute_series(counts, n).items()}


def test_series_peak_prefers_newest(spark, small):
    counts = behavior.order_window_counts(spark, small)
    brute = _brute_series(counts, 6)
    pdf = counts.toPandas().set_index("window_end")
    for r in series.series_peak(counts).collect():
        values = brute[pd.Timestamp(r.window_end)]
        assert r.peak_count == max(values)
        newest_peak = next(i for i, v in enumerate(values) if v == max(values))
        ends = sorted(pdf.index[pdf.index <= pd.Timestamp(r.window_end)])[::-1]
        assert pd.Timestamp(r.peak_end) == ends[newest_peak]


def test_running_count_uses_event_time(spark, small):
    got = behavior.running_window_count(spark, small).toPandas()
    for _, g in got.groupby("window_start"):
        for _, row in g.iterrows():
            assert row.running_count == (g.event_time <= row.event_time).sum()


def test_distinct_devices_match_brute_force(spark, small):
    log = behavior.behavior_log(spark, small, ())
    pdf = log.toPandas()
    pdf = pdf[pdf.event_time.notna() & pdf.province.notna() & pdf.mid_id.notna()]
    pdf["hour"] = pd.to_datetime(pdf.event_time).dt.floor("h")
    expected = pdf.groupby(["hour", "province"]).mid_id.nunique().to_dict()
    got = {(pd.Timestamp(r.window_start), r.region): r.device_count
           for r in windows.distinct_devices_by_region(log).collect()}
    assert got == {(pd.Timestamp(h), p): v for (h, p), v in expected.items()}
