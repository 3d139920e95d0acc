"""Line parsing on hand-written lines, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from loglens.operators.parse import parse_access_log, parse_behavior_log, split_valid_lines
from loglens.session import configure
from loglens.sources.legacy import legacy_log_ingest

T = dt.datetime


def _access(spark, lines):
    configure(spark)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no long, value string")
    return {r["line_no"]: r for r in parse_access_log(df, keep=("line_no",)).collect()}


def test_access_fields_of_a_regular_line(spark):
    rows = _access(spark, ['192.0.2.1 - - [05/Mar/2026:09:04:01 +0800] "GET /a?b=1 HTTP/1.1" 200 100'])
    r = rows[0]
    assert (r.host, r.event_time, r.path, r.status, r.content_size) == (
        "192.0.2.1", T(2026, 3, 5, 9, 4, 1), "/a?b=1", 200, 100)


def test_access_malformed_parts_are_null(spark):
    rows = _access(spark, [
        '10.0.0.1 - - [05/Mar/2026:23:30:00 -0400] "GET / HTTP/1.1" 304 -',
        "",
        "   ",
        None,
        '10.0.0.2 - - [31/Feb/2026:10:00:00 +0800] "GET /x HTTP/1.1" 200 5',
        '10.0.0.3 - - [24/Feb/2026:16:56:47 +0800] "-" 400 0',
        '10.0.0.4 - - [07/Apr/2026:10:54:19 +0800] "G',
        "crawler-01.",
        '10.0.0.5 - - [06/Mar/2026:14:11:11 +0800] "get /About HTTP/1.1" 000 12  \t',
    ])
    assert rows[0].content_size is None and rows[0].status == 304
    assert rows[0].event_time == T(2026, 3, 5, 23, 30, 0)
    for i in (1, 2, 3):
        assert all(rows[i][c] is None for c in ("host", "event_time", "path", "status", "content_size"))
    assert rows[4].event_time is None and rows[4].path == "/x"
    assert rows[5].path is None and rows[5].status == 400 and rows[5].content_size == 0
    assert rows[6].path is None and rows[6].status is None and rows[6].host == "10.0.0.4"
    assert rows[7].host is None
    assert (rows[8].path, rows[8].status, rows[8].content_size) == ("/About", 0, 12)


def test_event_instant_honours_offset(spark):
    from loglens.functions import clf
    df = spark.createDataFrame([("x [05/Mar/2026:23:30:00 -0400] y",)], "value string")
    r = df.select(clf.event_time(F.col("value")).alias("t"), clf.event_instant(F.col("value")).alias("i")).first()
    assert r.t == T(2026, 3, 5, 23, 30) and r.i == T(2026, 3, 6, 3, 30)


# Invented behaviour lines for the tests, including a bad one.
BEHAVIOR = [
    '192.0.2.1 - - [05/Mar/2024:09:04:01 +0800] "GET / HTTP/1.1" 200 100 mid_1 user_1 reg online 广东省 深圳市',
    '192.0.2.1 - - [05/Mar/2024:09:04:20 +0800] "GET /a HTTP/1.1" 200 200 mid_1 user_1 follow online 广东省 深圳市\r\n',
    '192.0.2.2 - - [05/Mar/2024:09:04:59 +0800] "POST /a HTTP/1.1" 404 300 mid_2 user_2 order warn 广东省 广州市',
    '192.0.2.3 - - [05/Mar/2024:09:05:00 +0800] "GET /register HTTP/1.1" 503 400 mid_3 user_3 other offline Sichuan  Chengdu',
    '192.0.2.3 - - [05/Mar/2024:09:07:30 +0800] "PUT /b HTTP/1.1" 200 500 mid_3 user_3 order online 四川省',
    "not a log line",
    '192.0.2.4 - ops7 [05/Mar/2024:09:07:30 +0800] "PUT /b HTTP/1.1" 200 500 mid_4 user_4 order online a b',
    '192.0.2.5 - - [05/Mar/2024:09:07:30 +0800] "PUT /b HTTP/1.1" 000 500 mid_5 user_5 order online a b',
    None,
]


def _records(spark):
    configure(spark)
    rows = [(0, i, None if v is None else bytearray(v.encode())) for i, v in enumerate(BEHAVIOR)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


def test_validation_keeps_rejected_lines(spark):
    checked = {r.offset: r for r in split_valid_lines(_records(spark)).collect()}
    assert [checked[i].valid for i in range(len(BEHAVIOR))] == [True] * 5 + [False] * 4
    assert checked[1].line.endswith("深圳市")


def test_behavior_fields_by_position(spark):
    rows = {r.offset: r for r in parse_behavior_log(_records(spark)).collect()}
    assert len(rows) == 5
    r = rows[0]
    assert (r.mid_id, r.user_id, r.user_event, r.device_status, r.province, r.city, r.content_size) == (
        "mid_1", "user_1", "reg", "online", "广东省", "深圳市", 100)
    assert rows[1].city == "深圳市"
    assert (rows[3].user_event, rows[3].province, rows[3].city) == ("other", "Sichuan", "Chengdu")
    assert rows[4].province == "四川省" and rows[4].city is None


def test_behavior_compat_searches_the_line(spark):
    rows = {r.offset: r for r in parse_behavior_log(_records(spark), compat=True).collect()}
    assert rows[3].user_event == "reg"
    assert rows[3].province is None and rows[3].city is None
    assert rows[4].province == "四川省" and rows[4].city == "四川省"


def test_legacy_lines_decode_or_quarantine(spark):
    configure(spark)
    good = BEHAVIOR[0].encode("gb2312") + b"\r\n"
    utf8 = BEHAVIOR[2].encode("utf-8") + b"\n"
    junk = b"not a log line\n"
    df = spark.createDataFrame([("f", 1, bytearray(good)), ("f", 2, bytearray(utf8)), ("f", 3, bytearray(junk))],
                               "file_path string, line_no long, raw binary")
    rows = {r.line_no: r for r in legacy_log_ingest(df).collect()}
    assert rows[1].status == "valid" and rows[1].city == "深圳市" and rows[1].http_status == 200
    assert rows[2].status == "undecodable" and rows[2].line is None
    assert rows[3].status == "rejected" and rows[3].line == "not a log line" and rows[3].host is None


def test_trailing_fields_are_found_by_one_search(spark):
    """Checking a line and reading its fields takes one search for its prefix, not one each."""
    log = parse_behavior_log(_records(spark), fields=("event_time", "mid_id", "device_status", "content_size"))
    plan = log._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("HTTP") == 1


def test_behavior_line_with_broken_bytes_and_odd_blanks(spark):
    """Made-up lines: a host that ends in half a character, a size that runs into text, blanks of all kinds."""
    configure(spark)
    line = b'h\xe6 - - [05/Mar/2024:09:04:01 +0800] "GET /"a HTTP/1.1" 200 12ab\t\x0bmid_1 \x0c user_1 reg " 7'
    df = spark.createDataFrame([(0, 0, bytearray(line))], "partition int, offset long, value binary")
    r = parse_behavior_log(df, fields=("host", "event_time", "event_instant", "status", "content_size", "mid_id",
                                       "user_id", "user_event", "device_status", "province")).first()
    assert (r.host, r.event_time, r.event_instant) == ("h�", T(2024, 3, 5, 9, 4, 1), T(2024, 3, 5, 1, 4, 1))
    assert (r.status, r.content_size, r.mid_id, r.user_id, r.user_event) == (7, 12, "ab", "mid_1", "user_1")
    assert (r.device_status, r.province) == ("reg", '"')
