"""Fleet status, restated order windows and the day-partitioned access log."""

from datetime import date, datetime

from pyspark.sql import functions as F

from loglens.operators.fleet import device_fleet_status
from loglens.operators.lateness import live_and_final_orders
from loglens.plans import access_logs, behavior, daily_log, restatement
from loglens.session import scratch_path


def at(hour, minute=0, second=0):
    return datetime(2026, 3, 1, hour, minute, second)


def test_a_status_holds_until_the_next_row(spark):
    log = spark.createDataFrame([
        (at(9), 0, 1, at(0, 10), "a", "online"), (at(9), 0, 2, at(0, 10), "a", "warn"), (at(9), 0, 3, at(0), "b", "online"),
        (at(9), 0, 4, at(3), "a", "offline"), (at(9), 0, 5, at(3), "b", "other"), (at(9), 0, 6, at(3), None, "warn"),
        (at(9), 0, 7, None, "c", "warn"), (at(9), 0, 8, at(3, 59), "c", "warn"),
    ], "timestamp timestamp, partition int, offset long, event_instant timestamp, mid_id string, device_status string")
    got = sorted(tuple(r) for r in device_fleet_status(log).collect())
    assert got == [(at(1), 1, 0, 1, 2), (at(2), 1, 0, 1, 2), (at(3), 1, 0, 1, 2), (at(4), 1, 1, 1, 3)]
    assert device_fleet_status(log.limit(0)).count() == 0


def test_late_rows_change_the_final_figures_only(spark):
    log = spark.createDataFrame([
        (at(1, 0, 1), 0, 1, at(0, 0, 5), "order"), (at(1, 0, 2), 0, 2, at(0, 5), "order"),
        (at(1, 0, 3), 0, 3, at(0, 0, 30), "order"), (at(1, 0, 4), 0, 4, at(0, 0, 40), None), (at(1, 0, 5), 0, 5, at(0, 2), "reg"),
    ], "timestamp timestamp, partition int, offset long, event_time timestamp, user_event string")
    got = sorted(tuple(r)[0:1] + tuple(r)[2:] for r in live_and_final_orders(log).collect())
    assert got == [(at(0), 1, 2, 3, 1, 2), (at(0, 2), 0, 1, 1, 0, 0), (at(0, 5), 1, 0, 1, 1, 1)]


def test_restatement_agrees_with_the_audit_and_the_order_counts(spark, small):
    got = restatement.order_window_restatement(spark, small)
    assert got.agg(F.sum("late_rows")).first()[0] == behavior.late_row_audit(spark, small).count() > 0
    orders = behavior.order_window_counts(spark, small)
    both = got.join(orders, "window_start")
    assert both.count() == got.count()
    assert both.filter("final_orders <> order_count OR final_rows <> live_rows + late_rows").count() == 0


def test_replaced_windows_leave_the_others_alone(spark):
    table = scratch_path(spark, "test-windows", fresh=True)
    schema = "window_start timestamp, rows long, day date"
    first, second = date(2026, 3, 1), date(2026, 3, 2)
    stored = [(at(1), 1, first), (at(2), 2, first), (datetime(2026, 3, 2), 3, second)]
    spark.createDataFrame(stored, schema).write.partitionBy("day").parquet(table)
    restatement.replace_windows(spark.createDataFrame([(at(2), 20, first), (at(3), 30, first)], schema), table)
    got = sorted(tuple(r) for r in spark.read.schema(schema).parquet(table).collect())
    assert got == [(at(1), 1, first), (at(2), 20, first), (at(3), 30, first), stored[2]]


def test_files_are_stored_once_and_read_by_day(spark, small):
    table = scratch_path(spark, "test-access-log", fresh=True)
    lines = access_logs.raw_lines(spark, small)
    half = F.pmod(F.xxhash64("file_path"), F.lit(2)) == 0
    for part in (lines.filter(~half), lines.filter(half), lines):
        daily_log.load_files(part, table)
    expected = access_logs.access_log_parse(spark, small).withColumn("day", F.to_date("event_time")).select(*daily_log.COLUMNS)
    stored = daily_log.daily_log(spark, table)
    assert stored.exceptAll(expected).count() == expected.exceptAll(stored).count() == 0
    day = expected.agg(F.max("day")).first()[0]
    one = daily_log.daily_log(spark, table, day, day)
    assert one.count() == expected.filter(F.col("day") == day).count()
    assert "PartitionFilters: [isnotnull(day" in one._jdf.queryExecution().toString()


def test_a_load_that_failed_before_its_end_is_not_read(spark, small):
    table = scratch_path(spark, "test-access-log", fresh=True)
    lines = access_logs.raw_lines(spark, small)
    daily_log.load_files(lines, table)
    before = daily_log.daily_log(spark, table).count()
    left = spark.read.schema(daily_log.LINES).parquet(f"{table}/lines").limit(5).withColumn("load", F.lit("unfinished"))
    left.checkpoint().write.mode("append").partitionBy("day", "load").parquet(f"{table}/lines")
    assert daily_log.daily_log(spark, table).count() == before
