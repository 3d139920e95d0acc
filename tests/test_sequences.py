"""Transitions, outages, trailing users and failure shares against plain Python."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from loglens.operators import fleet, sequences
from loglens.plans import access_logs, behavior


def test_transitions_follow_visits(spark, small):
    rows = access_logs.access_log(spark, small, access_logs.KEY, ("host", "event_instant", "path")).collect()
    hosts = defaultdict(list)
    for r in rows:
        if r.host is not None and r.event_instant is not None:
            hosts[r.host].append((r.event_instant, r.file_path, r.line_no, r.path))
    want = Counter()
    for own in hosts.values():
        own.sort(key=lambda r: r[:3])
        want.update((a[3], b[3]) for a, b in zip(own, own[1:]) if b[0] - a[0] <= timedelta(minutes=30))
    found = access_logs.page_transitions(spark, small).collect()
    assert {(r.from_path, r.to_path): r.transitions for r in found} == want
    total = Counter()
    for (path, _), n in want.items():
        total[path] += n
    assert all(r.share == r.transitions / total[r.from_path] for r in found)
    visits = access_logs.visit_sessions(spark, small).agg(F.sum(F.col("page_views") - 1)).first()[0]
    assert sum(want.values()) == visits


@pytest.mark.parametrize("step", [1, -1])
def test_neighbours_are_found_across_hours_in_one_pass(spark, step):
    start = datetime(2024, 5, 1, 10)
    minutes = {"a": [0, 5, 5, 59, 60, 61, 300, 2000], "b": [30], "c": [59, 119, 179], "": [10, 70]}
    rows = [(key, start + timedelta(minutes=m), n, None if n % 3 == 0 else f"/{key}{n}")
            for key, own in minutes.items() for n, m in enumerate(own)]
    log = spark.createDataFrame(rows[::-1], "host string, at timestamp, n int, path string")
    found = sequences.with_neighbour(log, "host", "at", ["n"], ["at", "path"], step)
    want = set()
    for key in minutes:
        own = [r for r in rows if r[0] == key][::step]
        want |= {(*r, after and (after[1], after[3])) for r, after in zip(own, [*own[1:], None])}
    got = found.collect()
    assert {(*r[:4], r.neighbour and tuple(r.neighbour)) for r in got} == want and len(got) == len(rows)
    plan = found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("Scan ExistingRDD") == 1  # the rows are computed and shuffled once


def test_outages(spark, small):
    log = behavior.behavior_log(spark, small, ("partition", "offset", "timestamp"),
                                fields=("event_time", "event_instant", "mid_id", "device_status")).filter("event_time IS NOT NULL").cache()
    devices = defaultdict(dict)
    for r in sorted(log.collect(), key=lambda r: (r.timestamp, r.partition, r.offset)):
        if r.mid_id and r.device_status in ("online", "offline", "warn"):
            devices[r.mid_id][r.event_instant] = r.device_status
    want = set()
    for device, own in devices.items():
        start = None
        for time, status in sorted(own.items()):
            if status == "offline":
                start = start or time
            elif start:
                want.add((device, start, time, int((time - start).total_seconds())))
                start = None
        if start:
            want.add((device, start, None, None))
    found = behavior.device_outages(spark, small).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    for r in fleet.device_fleet_status(log).orderBy(F.rand(1)).limit(20).collect():
        assert r.offline_devices == sum(s < r.as_of and (e is None or e >= r.as_of) for _, s, e, _ in want)


def test_users_of_the_last_days(spark, small):
    seen = defaultdict(set)
    for r in behavior.behavior_log(spark, small, (), fields=("event_time", "user_id")).collect():
        if r.event_time and r.user_id:
            seen[r.event_time.date()].add(r.user_id)
    users = lambda day, n: len(set().union(*(seen.get(day - timedelta(days=i), ()) for i in range(n))))
    assert {tuple(r) for r in behavior.active_users_trailing(spark, small).collect()} == {
        (day, users(day, 1), users(day, 7), users(day, 30)) for day in seen}


def test_minutes_beside_the_day_before(spark, small):
    minutes = defaultdict(lambda: [0, 0])
    for r in access_logs.access_log(spark, small, (), ("event_instant", "status")).collect():
        if r.event_instant:
            own = minutes[r.event_instant.replace(second=0, microsecond=0)]
            own[0] += 1
            own[1] += r.status is not None and r.status != 200
    found = {r.minute_start: r for r in access_logs.failure_rate_watch(spark, small).collect()}
    assert found.keys() == minutes.keys()
    for minute in sorted(minutes)[::17]:
        before = [n for m, n in minutes.items() if timedelta(0) < minute - m <= timedelta(days=1)]
        n, failed = sum(x[0] for x in before), sum(x[1] for x in before)
        r = found[minute]
        assert [r.requests, r.failures, r.day_requests, r.day_failures] == [*minutes[minute], n, failed]
        assert r.failure_share == r.failures / r.requests and r.day_failure_share == (failed / n if n else None)


def test_regions_add_up(spark, small):
    want = defaultdict(lambda: [0, 0, 0, set()])
    for r in behavior.behavior_log(spark, small, (), fields=("event_time", "user_event", "user_id", "province", "city")).collect():
        if r.event_time:
            day = r.event_time.date()
            for key in (("city", day, r.province, r.city), ("province", day, r.province, None), ("country", day, None, None)):
                for i, event in enumerate(("reg", "follow", "order")):
                    want[key][i] += r.user_event == event
                want[key][3] |= {r.user_id} - {None}
    found = behavior.regional_event_report(spark, small).collect()
    assert {tuple(r) for r in found} == {(*k, *v[:3], len(v[3])) for k, v in want.items()} and len(found) == len(want)
