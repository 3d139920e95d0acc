"""Funnel, retention and visits on small hand-made logs."""

import random
from datetime import date, datetime, timedelta

from loglens.operators.cohorts import device_retention, registration_funnel, visit_sessions


def at(day, hour=0, minute=0, second=0):
    return datetime(2026, 3, day, hour, minute, second)


def test_registration_funnel_honours_the_order_of_steps(spark):
    log = spark.createDataFrame([
        ("a", "follow", at(1)), ("a", "reg", at(1, 1)), ("a", "order", at(1, 2)), ("a", "follow", at(2)), ("a", "order", at(2)),
        ("b", "reg", at(1, 5)), ("b", "reg", at(3)), ("b", "order", at(4)),
        ("c", "order", at(1)), ("c", "follow", at(1)), (None, "reg", at(1)), ("d", "reg", at(2)), ("d", "follow", at(2)),
    ], "user_id string, user_event string, event_instant timestamp")
    got = {r.cohort_day: tuple(r)[1:] for r in registration_funnel(log).collect()}
    assert got == {date(2026, 3, 1): (2, 1, 1), date(2026, 3, 2): (1, 1, 0)}


def test_device_retention(spark):
    log = spark.createDataFrame([("x", at(1)), ("x", at(1, 3)), ("x", at(3)), ("y", at(1)), ("z", at(3)), (None, at(1))],
                                "mid_id string, event_time timestamp")
    got = sorted(tuple(r) for r in device_retention(log).collect())
    assert got == [(date(2026, 3, 1), 0, 2, 2, 1.0), (date(2026, 3, 1), 2, 1, 2, 0.5), (date(2026, 3, 3), 0, 1, 1, 1.0)]


def test_visits_end_after_a_pause_longer_than_the_gap(spark):
    log = spark.createDataFrame([
        ("h", at(1, 0, 0), "/b"), ("h", at(1, 0, 0), "/a"), ("h", at(1, 0, 0), None), ("h", at(1, 0, 30), "/c"),
        ("h", at(1, 1, 0, 1), None), ("i", at(1), "/x"), (None, at(1), "/x"),
    ], "host string, event_instant timestamp, path string")
    got = sorted((tuple(r) for r in visit_sessions(log).collect()), key=str)
    assert got == [("h", at(1), at(1, 0, 30), 1800, 4, "/a", "/c"), ("h", at(1, 1, 0, 1), at(1, 1, 0, 1), 0, 1, None, None),
                   ("i", at(1), at(1), 0, 1, "/x", "/x")]


def test_visits_of_a_busy_host_equal_a_plain_reading(spark):
    random.seed(4)
    seconds = sorted(random.randrange(5 * 86400) for _ in range(600)) + [7200, 7200 + 1800, 7200 + 3600]
    rows = [("busy" if random.random() < 0.8 else f"h{i % 5}", at(1) + timedelta(seconds=s), random.choice(["/a", "/b", None]))
            for i, s in enumerate(seconds)]
    expected = []
    for host in {r[0] for r in rows}:
        visit = []
        for row in [*sorted((r for r in rows if r[0] == host), key=lambda r: r[1]), None]:
            if visit and (row is None or row[1] - visit[-1][1] > timedelta(minutes=30)):
                first, last = visit[0][1], visit[-1][1]
                page = lambda t: min((r[2] for r in visit if r[1] == t), key=lambda p: (p is None, p or ""))
                expected.append((host, first, last, int((last - first).total_seconds()), len(visit), page(first), page(last)))
                visit = []
            visit.append(row)
    log = spark.createDataFrame(rows, "host string, event_instant timestamp, path string")
    assert sorted((tuple(r) for r in visit_sessions(log).collect()), key=str) == sorted(expected, key=str)
