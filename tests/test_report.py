"""Report aggregates against brute-force pandas over the parsed sample logs."""

import pandas as pd
import pytest

from loglens.operators import quality, report
from loglens.plans import access_logs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def parsed(request, spark, data_root):
    root = f"{data_root}/{request.param}"
    log = access_logs.access_log(spark, root, ())
    return log, log.toPandas()


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_status_counts_in_order(parsed):
    log, pdf = parsed
    expected = pdf.groupby("status", dropna=False).size()
    got = _rows(report.status_counts(log))
    assert sum(n for _, n in got) == len(pdf)
    assert got[0][0] is None or pdf.status.notna().all()
    assert {(None if pd.isna(k) else int(k)): int(v) for k, v in expected.items()} == dict(got)


def test_host_counts_ranked(parsed):
    log, pdf = parsed
    got = _rows(report.host_counts(log))
    expected = pdf.groupby("host", dropna=False).size()
    assert dict(got) == {(None if pd.isna(k) else k): int(v) for k, v in expected.items()}
    keys = [(-n, h is not None, h or "") for h, n in got]
    assert keys == sorted(keys)


def test_daily_uniques_and_views(parsed):
    log, pdf = parsed
    timed = pdf[pdf.event_time.notna()].assign(day=lambda d: pd.to_datetime(d.event_time).dt.date)
    uv = timed.groupby("day").host.nunique()
    pv = timed.groupby("day").size()
    assert dict(_rows(report.daily_unique_hosts(log))) == uv.to_dict()
    assert dict(_rows(report.daily_page_views(log))) == pv.to_dict()
    ratio = dict(_rows(report.daily_requests_per_host(log)))
    assert ratio.keys() == {d for d, n in uv.items() if n > 0}
    for d, v in ratio.items():
        assert v == pytest.approx(pv[d] / uv[d])


def test_not_found_by_hour_and_day(parsed):
    log, pdf = parsed
    nf = pdf[(pdf.status == 404) & pdf.event_time.notna()]
    by_hour = nf.groupby(pd.to_datetime(nf.event_time).dt.hour).size()
    got = _rows(report.not_found_by_hour(log))
    assert dict(got) == by_hour.to_dict()
    assert [(-n, h) for h, n in got] == sorted((-n, h) for h, n in got)
    assert _rows(report.not_found_total(log)) == [(int((pdf.status == 404).sum()),)]


def test_size_summary_after_fill(parsed):
    log, pdf = parsed
    sizes = pdf.content_size.fillna(0)
    r = report.content_size_summary(quality.fill_content_size(log)).first()
    assert r.size_count == len(pdf) and r.min_size == sizes.min() and r.max_size == sizes.max()
    assert r.mean_size == pytest.approx(sizes.mean()) and r.stddev_size == pytest.approx(sizes.std(ddof=1))


def test_null_profile_before_and_after(parsed):
    log, pdf = parsed
    got = {(s, c): n for s, c, n in _rows(quality.null_profile(log))}
    for c in ("host", "event_time", "path", "status", "content_size"):
        assert got[("before_fill", c)] == pdf[c].isna().sum()
        assert got[("after_fill", c)] == (0 if c == "content_size" else pdf[c].isna().sum())


def test_top_failed_paths_unlimited(parsed):
    log, pdf = parsed
    failed = pdf[pdf.status.notna() & (pdf.status != 200)]
    got = _rows(report.top_failed_paths(log, None))
    assert dict(got) == {(None if pd.isna(k) else k): int(v)
                         for k, v in failed.groupby("path", dropna=False).size().items()}
    assert len(_rows(report.top_failed_paths(log, 3))) == min(3, len(got))


def test_traffic_overview_agrees_with_parts(parsed):
    log, _ = parsed
    overview = {r.day: r for r in report.daily_traffic_overview(log).collect()}
    views = dict(_rows(report.daily_page_views(log)))
    nf = dict(_rows(report.not_found_by_day(log)))
    assert {d: r.page_views for d, r in overview.items()} == views
    assert {d: r.not_found for d, r in overview.items() if r.not_found} == nf


def test_sketch_estimates_within_bound(parsed):
    log, _ = parsed
    exact = dict(_rows(report.daily_unique_hosts(log)))
    approx = dict(_rows(report.approx_daily_unique_hosts(log)))
    assert approx.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(approx[d] - n) <= max(0.05 * n, 2)
    halves = [log.filter("hour(event_time) < 12"), log.filter("hour(event_time) >= 12")]
    merged = dict(_rows(report.merge_day_sketches(
        report.daily_host_sketches(halves[0]).unionByName(report.daily_host_sketches(halves[1])))))
    for d, n in exact.items():
        assert abs(merged[d] - n) <= max(0.05 * n, 2)


def test_line_quality(spark, data_root):
    lines = access_logs.raw_lines(spark, f"{data_root}/odd")
    pdf = lines.toPandas()
    r = quality.line_quality(lines).first()
    tail_ok = pdf.value.dropna().str.contains(r"[0-9]$")
    assert (r.total_lines, r.null_lines, r.non_numeric_tail) == (len(pdf), pdf.value.isna().sum(), (~tail_ok).sum())


def test_line_quality_counts_terminators(spark):
    # Made-up lines: a trailing newline or blank means the line does not end in a digit.
    lines = spark.createDataFrame([("a 1",), ("a 1\n",), ("a 1 ",), ("",), (None,)], "value string")
    r = quality.line_quality(lines).first()
    assert (r.total_lines, r.null_lines, r.non_numeric_tail) == (5, 1, 3)
