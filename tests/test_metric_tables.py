"""The six stored metric tables hold what the batch metrics give, in their own layouts."""

from pyspark.sql import functions as F

from loglens.functions.labels import endwindow
from loglens.plans import behavior
from loglens.session import scratch_path
from loglens.sources.tables import read_table
from loglens.sources.topics import read_landed_records
from loglens.streaming import metric_tables


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_final_rows_equal_the_batch_metrics(spark, small):
    run = scratch_path(spark, "test-metric-tables", fresh=True)
    records = read_table(spark, small, "behavior_records")
    records.repartition(2).write.parquet(f"{run}/in")
    stream = read_landed_records(spark, f"{run}/in", records.schema, stream=True, max_files_per_trigger=1)
    for query in metric_tables.start_metric_tables(stream, run, delay=None):
        query.awaitTermination()
    got = metric_tables.final_rows(spark, run).cache()
    of = lambda table: got.filter(F.col("table_name") == table)
    end = endwindow(F.col("window_end"))
    counts = ("ttl_count", "online_count", "offline_count", "warn_count")
    assert rows(of("t_device"), "endwindow", *counts) == rows(behavior.device_status_counts(spark, small), end, *counts)
    counts = ("ttl_count", "follow_count", "reg_count", "order_count", "common_count")
    assert rows(of("t_user"), "endwindow", *counts) == rows(behavior.user_event_counts(spark, small), end, *counts)
    assert rows(of("t_device_area"), "endwindow", "area", "device_count") == rows(
        behavior.top_provinces_hourly(spark, small), end, "province", "device_count")
    assert rows(of("t_order_city"), "process_ts", "city", "order_count") == rows(
        behavior.top_cities_hourly(spark, small), end, "city", "device_count")
    span = F.format_string("[%d, %d]", F.unix_millis("window_start"), F.unix_millis("window_end"))
    minute = F.date_format("window_end", "HHmm")
    assert rows(of("t_order_count"), "endwindow", "window", "count", "cancel_count") == rows(
        behavior.order_window_counts(spark, small), minute, span, "order_count", "cancel_count")
    assert rows(of("t_order_ttl"), "endwindow", "window", "follow_count", "order_count", "order_prop") == rows(
        behavior.order_conversion(spark, small), minute, span, "follow_count", "order_count", "order_prop")
    assert got.filter("batch_id IS NULL").count() == 0
