"""Tables that grow file by file equal those computed from all files at once."""

import datetime

import pytest
from pyspark.sql import functions as F

from loglens.operators import report
from loglens.plans import access_logs, incremental_report, report_job, unique_hosts
from loglens.sources.tables import read_table


@pytest.fixture(scope="module")
def lines(spark, small):
    return read_table(spark, small, "access_lines").cache()


def whole_reports(spark, small):
    log = access_logs.cleaned_log(spark, small)
    return {name: {tuple(r) for r in build(log).collect()} for name, build in report_job.REPORTS.items()}


def stored_reports(spark, table):
    return {name: {tuple(r) for r in spark.read.parquet(f"{table}/reports/{name}").collect()} for name in report_job.REPORTS}


def test_reports_follow_new_files_only(spark, small, lines, tmp_path, monkeypatch):
    table, share = str(tmp_path / "report"), F.pmod(F.xxhash64("file_path"), F.lit(3))
    assert incremental_report.add_log_files(lines.filter(share == 2), table)
    read = []
    parse = incremental_report.parse_access_log
    monkeypatch.setattr(incremental_report, "parse_access_log",
                        lambda new, **kw: read.append({r[0] for r in new.select("file_path").distinct().collect()}) or parse(new, **kw))
    assert incremental_report.add_log_files(lines.filter(share != 1), table)
    assert not incremental_report.add_log_files(lines.filter(share != 1), table)
    assert incremental_report.add_log_files(lines, table)
    assert len(read) == 2 and not read[0] & read[1]
    assert stored_reports(spark, table) == whole_reports(spark, small)
    items = incremental_report.report_items(spark, table)
    assert items.count() == sum(map(len, stored_reports(spark, table).values()))
    assert items.groupBy("report", "item").count().filter("count > 1").isEmpty()


def test_a_load_that_broke_off_does_not_count(spark, small, lines, tmp_path, monkeypatch):
    table = str(tmp_path / "report")

    def broken(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch:
        patch.setattr(incremental_report, "finish_load", broken)
        with pytest.raises(OSError):
            incremental_report.add_log_files(lines, table)
    assert incremental_report.add_log_files(lines, table)
    assert stored_reports(spark, table) == whole_reports(spark, small)


def test_hosts_over_the_threshold_in_all_files_together():
    assert report.frequent_hosts.__defaults__ == incremental_report.reports_from_counts.__defaults__


def test_visitors_of_any_range_are_exact(spark, small, lines, tmp_path):
    table, share = str(tmp_path / "visitors"), F.pmod(F.xxhash64("file_path"), F.lit(2))
    for part in (lines.filter(share == 1), lines, lines):
        unique_hosts.add_visitors(part, table)
    log = access_logs.access_log(spark, small).filter("event_time IS NOT NULL").cache()
    ids = unique_hosts.read_loads(spark, table, "hosts", unique_hosts.HOSTS)
    n = log.select("host").distinct().filter("host IS NOT NULL").count()
    assert ids.agg(F.min("id"), F.max("id"), F.count_distinct("id"), F.count_distinct("host")).first() == (1, n, n, n)
    got = {(r.period, r.period_start): r.unique_hosts for r in unique_hosts.visitor_periods(spark, table).collect()}
    want = {}
    for period in ("hour", "day", "week", "month"):
        for r in log.groupBy(F.date_trunc(period, "event_time").alias("t")).agg(F.count_distinct("host").alias("n")).collect():
            want[period, r.t] = r.n
    first = log.agg(F.date_trunc("hour", F.min("event_time"))).first()[0]
    want["all", first] = n
    assert got == want
    start, end = datetime.datetime(2026, 3, 1, 7), datetime.datetime(2026, 3, 9, 19)
    between = log.filter((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(end)))
    assert unique_hosts.visitors_between(spark, table, start, end) == between.agg(F.count_distinct("host")).first()[0]


def test_no_lines_give_no_periods(spark, lines, tmp_path):
    assert not unique_hosts.add_visitors(lines.limit(0), str(tmp_path))
    assert unique_hosts.visitor_periods(spark, str(tmp_path)).isEmpty()
