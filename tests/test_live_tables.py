"""Live tables against the same results computed from all rows at once."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from loglens.operators import windows
from loglens.sinks.compacted import CompactedTable, newest
from loglens.sources.tables import read_table
from loglens.streaming import device_register, drops, emit, top_requests, traffic


@pytest.fixture(scope="module")
def records(spark, small):
    return read_table(spark, small, "behavior_records")


def landed(df, folder, pieces, key):
    """A stream that brings the rows in as many micro-batches, dealt by a hash."""
    for piece in range(pieces):
        df.filter(F.pmod(F.xxhash64(*key), F.lit(pieces)) == piece).coalesce(1).write.mode("append").parquet(folder)
    return df.sparkSession.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def files_below(path):
    return sum(name.endswith(".parquet") for _, _, names in os.walk(path) for name in names)


def batch_rows(spark, batch):
    """Batch ``n`` counts up the windows of the day ``n // 7`` and corrects one of the first day."""
    days = [datetime.datetime(2026, 3, 1 + batch // 7), datetime.datetime(2026, 3, 1)]
    return spark.createDataFrame([(day, batch) for day in dict.fromkeys(days)], "window_start timestamp, views long").coalesce(1)


def test_many_batches_stay_in_few_files_and_survive_a_broken_fold(spark, tmp_path, monkeypatch):
    table = CompactedTable(str(tmp_path), F.to_date("window_start"), newest("window_start"), slots=4)
    want, most = {}, 0
    for batch in range(42):
        rows = batch_rows(spark, batch)
        if batch in (12, 16, 32):
            # The fold breaks off after it has removed the copies that it was about to replace.
            store = CompactedTable._store

            def broken(self, rows, name, *partitions):
                if name != "merged":
                    return store(self, rows, name, *partitions)
                for part, copy in rows.select("part", "copy").distinct().collect():
                    folder = tmp_path / "merged" / f"part={part}" / f"copy={copy}"
                    for file in folder.iterdir() if folder.exists() else []:
                        file.unlink()
                raise OSError("connection lost")

            with monkeypatch.context() as patch:
                patch.setattr(CompactedTable, "_store", broken)
                with pytest.raises(OSError):
                    table.write(rows, batch)
            assert {r.window_start: r.views for r in table.read(spark).collect()} == want
        if batch == 9:
            table.compact(spark, batch)
        table.write(rows, batch)
        want |= {r.window_start: r.views for r in rows.collect()}
        if batch % 6 == 0 or batch == 41:
            assert {r.window_start: r.views for r in table.read(spark).collect()} == want
    assert files_below(tmp_path) <= 2 * 6 + 2 * 4 * 2


def test_traffic_history_equals_one_batch(spark, records, tmp_path):
    stream = landed(records, str(tmp_path / "in"), 5, ("partition", "offset"))
    traffic.start_traffic_history(stream, str(tmp_path), slots=2).awaitTermination()
    got = traffic.traffic_history(str(tmp_path), slots=2).read(spark).drop("batch_id")
    want = windows.traffic_counts(traffic.records_as_access_log(records))
    assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())


def test_register_equals_one_built_at_once_and_replays_change_nothing(spark, records, tmp_path):
    out = str(tmp_path)
    stream = landed(records, f"{out}/in", 4, ("offset",))
    device_register.start_device_register(stream, out, slots=2).awaitTermination()
    got = {r.mid_id: tuple(r)[1:] for r in device_register.devices(spark, out).collect()}
    log = device_register.parse_behavior_log(records, keep=device_register.ARRIVAL, fields=(
        "event_time", "event_instant", "mid_id", "device_status", "province", "city"))
    want = {}
    for r in log.filter("event_time IS NOT NULL AND mid_id IS NOT NULL").collect():
        first, last = want.get(r.mid_id, (r.event_instant, None))
        row = (r.event_instant, r.timestamp, r.partition, r.offset, r.device_status, r.province, r.city)
        want[r.mid_id] = min(first, r.event_instant), row if last is None or row[:4] > last[:4] else last
    assert got == {device: (first, last[0], *last[4:]) for device, (first, last) in want.items()}
    new = device_register.new_devices(spark, out)
    assert new.count() == new.select("mid_id").distinct().count() == len(want)
    # Every device once more, as a later batch.
    table = device_register.register(out, slots=2)
    before = table.read(spark).drop("batch_id")
    rows = before.collect()
    table.write(spark.createDataFrame(rows, before.schema), 7)
    assert sorted(map(str, table.read(spark).drop("batch_id").collect())) == sorted(map(str, rows))


def test_top_requests_are_within_their_bound(spark, small, tmp_path):
    lines = read_table(spark, small, "access_lines")
    stream = landed(lines, str(tmp_path / "in"), 3, ("file_path", "line_no"))
    top_requests.start_top_requests(stream, str(tmp_path), every=None, slots=2).awaitTermination()
    log = top_requests.parse_access_log(lines).cache()
    parts = [top_requests.frequent_items(log.filter(f"pmod(hash(host, path), 2) = {i}")) for i in (0, 1)]
    merged = top_requests.busiest(top_requests.combined(parts[0].unionAll(parts[1])))
    for found in (top_requests.top_requests(spark, str(tmp_path)), merged):
        found = found.collect()
        for kind in ("path", "host"):
            exact = {}
            for r in log.filter(f"event_time IS NOT NULL AND {kind} IS NOT NULL").groupBy(
                    F.to_date("event_time").alias("day"), kind).count().collect():
                exact.setdefault(r.day, {})[r[kind]] = r["count"]
            for day, counts in exact.items():
                top = {r["item"]: r.requests_estimate for r in found if (r.day, r.kind) == (day, kind)}
                slack = 0.001 * sum(counts.values())
                assert len(top) == min(20, len(counts))
                assert all(abs(counts[item] - n) <= slack for item, n in top.items())
                assert max((n for item, n in counts.items() if item not in top), default=0) <= min(top.values()) + slack


def test_dropped_rows_are_reported(spark, tmp_path):
    schema = "event_time timestamp, k int"
    at = datetime.datetime(2026, 3, 1, 12)
    # A batch drops rows by the watermark that the batch before it began with.
    for i, minutes in enumerate([[0, 1], [60, 61], [62], [2, 3, 63], [120]]):
        rows = [(at + datetime.timedelta(minutes=m), i) for m in minutes]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    counts = windows.tumbling_page_views(emit.with_lateness(stream, "1 minute"), "1 minute")
    query = emit.emit_on_close(counts, str(tmp_path / "checkpoint"), lambda batch, _: batch.collect(), name="views")
    query.awaitTermination()
    path = str(tmp_path / "drops")
    assert drops.dropped_rows(spark, path).isEmpty()
    for _ in range(2):
        drops.record_drops(spark, path, query)
    found = drops.dropped_rows(spark, path).filter("dropped_rows > 0").collect()
    assert [(r.query_name, r.batch_id, r.input_rows, r.dropped_rows) for r in found] == [("views", 3, 3, 2)]
