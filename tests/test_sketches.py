"""Panes and summaries against exact figures, also when merged from parts."""

import pytest
from pyspark.sql import functions as F

from loglens.operators import sketches, windows
from loglens.plans import access_logs


@pytest.fixture(scope="module")
def log(spark, small):
    return access_logs.cleaned_log(spark, small).withColumn("part", F.pmod(F.hash("host", "path"), F.lit(2))).cache()


@pytest.mark.parametrize("size, slide", [("10 minutes", "5 minutes"), ("1 day", "1 hour"), ("10 minutes", "4 minutes"),
                                         ("5 minutes", "5 minutes"), ("90 seconds", "1 minute")])
def test_windows_from_panes_equal_those_from_rows(log, size, slide):
    direct = log.filter("event_time IS NOT NULL").groupBy(F.window("event_time", size, slide).alias("w")).count()
    want = {(r.w.start, r.w.end, r["count"]) for r in direct.collect()}
    assert {tuple(r) for r in windows.sliding_page_views(log, size, slide).collect()} == want


def test_overlap_of_any_two_days(log):
    hosts = {}
    for r in log.filter("event_time IS NOT NULL AND host IS NOT NULL").select(F.to_date("event_time").alias("d"), "host").distinct().collect():
        hosts.setdefault(r.d, set()).add(r.host)
    parts = [sketches.daily_visitors(log.filter(F.col("part") == i)) for i in (0, 1)]
    for summaries in (sketches.daily_visitors(log), sketches.merged_visitors(parts[0].unionAll(parts[1]))):
        found = sketches.visitor_overlap(summaries).collect()
        assert len(found) == len(hosts) * (len(hosts) - 1) // 2
        for r in found:
            a, b = hosts[r.first_day], hosts[r.second_day]
            slack = max(2, 0.05 * len(a | b))
            for got, want in zip(r[2:], (a & b, a - b, b - a)):
                assert r.first_day < r.second_day and got >= 0 and abs(got - len(want)) <= slack


def test_percentiles_have_the_right_rank(spark, log):
    many = spark.range(60_000).select(F.lit("2026-03-01").cast("timestamp").alias("event_time"), F.lit("/many").alias("path"),
                                      (F.xxhash64("id") % 9000).alias("content_size"), (F.col("id") % 2).cast("int").alias("part"))
    rows = log.select("event_time", "path", "content_size", "part").unionAll(many).cache()
    sizes = {}
    for r in rows.filter("event_time IS NOT NULL").select(F.to_date("event_time").alias("d"), "path", "content_size").collect():
        sizes.setdefault((r.d, r.path), []).append(r.content_size)
    parts = [sketches.response_sizes(rows.filter(F.col("part") == i)) for i in (0, 1)]
    for summaries in (sketches.response_sizes(rows), sketches.merged_sizes(parts[0].unionAll(parts[1]))):
        found = sketches.size_percentiles(summaries).collect()
        assert {(r.day, r.path): r.request_count for r in found} == {key: len(own) for key, own in sizes.items()}
        for r in found:
            own = sizes[r.day, r.path]
            for share, size in zip((0.5, 0.95, 0.99), r[3:]):
                assert size in own and sum(s < size for s in own) <= (share + 0.02) * len(own)
                assert sum(s <= size for s in own) >= (share - 0.02) * len(own)
            assert r.p50_size <= r.p95_size <= r.p99_size
