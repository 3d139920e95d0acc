"""Streaming jobs: replays agree with batch, restarts neither lose nor double rows."""

import json
import re
import uuid

import pytest
from pyspark.sql import functions as F

from loglens.operators import messages, ranking, series, windows
from loglens.operators.parse import parse_behavior_log
from loglens.session import configure, scratch_path
from loglens.sources.tables import read_table
from loglens.sources.topics import read_landed_records
from loglens.streaming import dashboard, device_status, ingest, orders, traffic

ARRIVAL = ("timestamp", "partition", "offset")


def _run(spark):
    configure(spark)
    return scratch_path(spark, "test-runs", uuid.uuid4().hex)


def _land(df, path, pieces):
    df.repartitionByRange(pieces, *ARRIVAL).sortWithinPartitions(*ARRIVAL).write.mode("append").parquet(path)


@pytest.fixture(scope="module")
def records(spark, small):
    configure(spark)
    return read_table(spark, small, "behavior_records")


def _stream(spark, path, schema, per_trigger=None):
    return read_landed_records(spark, path, schema, stream=True, max_files_per_trigger=per_trigger)


def _set(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_traffic_replay_equals_batch(spark, records):
    run = _run(spark)
    _land(records, f"{run}/in", 3)
    traffic.start_traffic_windows(_stream(spark, f"{run}/in", records.schema, 1), run, delay=None).awaitTermination()
    cols = ["window_start", "page_views", "not_found"]
    expected = windows.traffic_counts(traffic.records_as_access_log(records))
    assert _set(traffic.traffic_snapshots(spark, run), cols) == _set(expected, cols)


def test_restart_from_checkpoint(spark, records):
    run = _run(spark)
    first = records.filter(F.col("offset") < 150)
    rest = records.filter(F.col("offset") >= 150)
    _land(first, f"{run}/in", 2)
    device_status.start_device_status(_stream(spark, f"{run}/in", records.schema, 1), run).awaitTermination()
    _land(rest, f"{run}/in", 2)
    device_status.start_device_status(_stream(spark, f"{run}/in", records.schema, 1), run).awaitTermination()
    # A third start finds nothing new and must not change the table.
    device_status.start_device_status(_stream(spark, f"{run}/in", records.schema, 1), run).awaitTermination()
    got = device_status.device_status_table(spark, run)
    expected = windows.device_status_counts(parse_behavior_log(records, keep=()), "1 hour")
    cols = list(device_status.COLUMNS)
    assert got.count() == got.select("window_start").distinct().count()
    assert _set(got, cols) == _set(expected, cols)


def test_dashboard_messages_equal_batch(spark, records):
    run = _run(spark)
    _land(records, f"{run}/in", 2)
    for q in dashboard.start_dashboard(_stream(spark, f"{run}/in", records.schema, 1), run, delay=None):
        q.awaitTermination()
    got = {(r.key, r.window_end): json.loads(r.value)["value"]["data"]
           for r in dashboard.dashboard_messages(spark, run).collect()}
    log = parse_behavior_log(records, keep=())
    expected_msgs = messages.metric_feed(
        messages.device_count_messages(windows.device_status_counts(log)),
        messages.user_count_messages(windows.user_event_counts(log)),
        messages.device_area_messages(ranking.top_provinces(log)),
        messages.device_city_messages(ranking.top_cities(log)))
    expected = {(r.key, r.window_end): json.loads(r.value)["value"]["data"] for r in expected_msgs.collect()}
    assert got == expected
    from loglens.streaming.parsed import parsed_schema, rejected_lines
    rejected = rejected_lines(spark, run, parsed_schema(records))
    assert rejected.count() == records.count() - log.count()


def test_order_series_stream_equals_batch(spark, records):
    run = _run(spark)
    # One batch: every row counts; the flush closes the windows left open at the end.
    _land(records, f"{run}/in", 1)
    for q in orders.start_order_series(_stream(spark, f"{run}/in", records.schema), run):
        q.awaitTermination()
    orders.flush_open_windows(spark, run)
    got = {(r.key, r.window_end): json.loads(r.value)["value"]["data"]
           for r in orders.order_series_messages(spark, run).collect()}
    log = parse_behavior_log(records, keep=())
    exp = messages.metric_feed(
        messages.order_series_messages(series.order_count_series(windows.order_window_counts(log))),
        messages.conversion_series_messages(series.conversion_series(windows.order_conversion(log))))
    expected = {(r.key, r.window_end): json.loads(r.value)["value"]["data"] for r in exp.collect()}
    assert got == expected


def test_lines_forwarded_once(spark, small):
    run = _run(spark)
    lines = read_table(spark, small, "access_lines")
    lines.write.parquet(f"{run}/in/a")
    lines.write.parquet(f"{run}/in/b")  # the same lines delivered a second time
    stream = spark.readStream.schema(lines.schema).option("recursiveFileLookup", "true") \
        .option("maxFilesPerTrigger", 1).parquet(f"{run}/in")
    ingest.start_line_forwarding(stream, run).awaitTermination()
    got = ingest.forwarded_lines(spark, run)
    live = lines.filter(~F.col("file_path").endswith(".filepart") & ~F.col("file_path").contains("/backup/"))
    assert got.count() == live.select("file_path", "line_no").distinct().count()
    assert _set(got, ["file_path", "line_no", "line"]) == _set(
        live.dropDuplicates(["file_path", "line_no"]).withColumnRenamed("value", "line"),
        ["file_path", "line_no", "line"])


def test_feed_router_stream_equals_batch(spark, small):
    run = _run(spark)
    feed = read_table(spark, small, "metric_feed")
    feed.write.parquet(f"{run}/in")
    ingest.start_feed_router(spark.readStream.schema(feed.schema).parquet(f"{run}/in"), run).awaitTermination()
    cols = ["partition", "offset", "destination", "payload"]
    assert _set(ingest.routed_feed(spark, run), cols) == _set(messages.route_messages(feed), cols)


def test_first_seen_stream_equals_batch(spark, records):
    from loglens.streaming.state import first_seen_devices_stream
    run = _run(spark)
    _land(records, f"{run}/in", 3)
    log = parse_behavior_log(_stream(spark, f"{run}/in", records.schema, 1), keep=())
    q = (first_seen_devices_stream(log).writeStream.outputMode("update").format("memory")
         .queryName("first_seen_test").option("checkpointLocation", f"{run}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.sql("SELECT mid_id, min(first_seen) AS first_seen FROM first_seen_test GROUP BY mid_id")
    expected = windows.first_seen_devices(parse_behavior_log(records, keep=()))
    assert _set(got, ["mid_id", "first_seen"]) == _set(expected, ["mid_id", "first_seen"])


def test_running_count_stream_ends_at_window_totals(spark, records):
    from loglens.streaming.state import running_window_count_stream
    run = _run(spark)
    _land(records, f"{run}/in", 2)
    log = parse_behavior_log(_stream(spark, f"{run}/in", records.schema, 1), keep=())
    q = (running_window_count_stream(log).writeStream.outputMode("update").format("memory")
         .queryName("running_test").option("checkpointLocation", f"{run}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.sql("SELECT window_start, max(running_count) AS n FROM running_test GROUP BY window_start")
    expected = windows.order_window_counts(parse_behavior_log(records, keep=()), compat=True)
    assert _set(got, ["window_start", "n"]) == _set(expected.withColumnRenamed("order_count", "n"), ["window_start", "n"])


def test_sketch_estimates_on_a_stream(spark, records):
    run = _run(spark)
    _land(records, f"{run}/in", 3)
    log = parse_behavior_log(_stream(spark, f"{run}/in", records.schema, 1), keep=())
    q = (windows.approx_region_devices(log).writeStream.outputMode("complete").format("memory")
         .queryName("sketch_test").option("checkpointLocation", f"{run}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    got = {(r.window_start, r.region): r.device_estimate for r in spark.sql("SELECT * FROM sketch_test").collect()}
    exact = {(r.window_start, r.region): r.device_count
             for r in windows.distinct_devices_by_region(parse_behavior_log(records, keep=())).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 2)


def test_stream_start_keeps_session_partitions(spark, records):
    run = _run(spark)
    _land(records, f"{run}/in", 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        q = device_status.start_device_status(_stream(spark, f"{run}/in", records.schema), run, state_partitions=2)
        q.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        assert q.lastProgress["stateOperators"][0]["numShufflePartitions"] == 2
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_large_batch_of_lines_is_forwarded_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ingest, "TASK_LINES", 100)
    run = _run(spark)
    lines = spark.range(2000).selectExpr("concat('logs/', id % 3) AS file_path", "id AS line_no", "'text' AS line")
    for batch_id in (0, 1):  # the second brings the same files again
        ingest.forward_new_lines(lines.unionByName(lines), batch_id, run)
    files = spark.read.parquet(f"{run}/forwarded").groupBy(F.input_file_name()).count()
    assert files.agg(F.sum("count"), F.max("count") < 200).first() == (2000, True)


def test_fields_of_a_record_are_not_parsed_under_a_condition(spark, records):
    from loglens.streaming.parsed import checked_records
    plan = checked_records(records)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"CASE WHEN valid#\d+ THEN (?!line#)", plan) is None


def test_writing_state_does_not_look_rows_up_to_count_them(spark):
    from loglens.session import configure_streaming
    key = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    assert configure_streaming(spark.newSession()).conf.get(key) == "false"
