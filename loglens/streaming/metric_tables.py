"""Store the live behaviour metrics in six fixed table layouts.

Layouts (every row carries the micro-batch id that produced it)::

    t_device       batch_id, endwindow, ttl_count, online_count, offline_count, warn_count
    t_user         batch_id, endwindow, ttl_count, follow_count, reg_count, order_count, common_count
    t_device_area  batch_id, endwindow, area, device_count
    t_order_count  batch_id, endwindow, window, count, cancel_count
    t_order_city   batch_id, process_ts, city, order_count   (window end; distinct devices per city)
    t_order_ttl    batch_id, endwindow, window, follow_count, order_count, order_prop

Each table is written per batch with ``write_batch``, so a replayed batch
replaces its rows instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from loglens.functions.labels import axis_label, endwindow, millis_range
from loglens.operators.windows import (device_status_counts, order_conversion, order_window_counts,
                                       user_event_counts)
from loglens.sinks.batches import latest_per_key, read_batches, table_exists, write_batch
from loglens.sinks.reports import append_batch
from loglens.streaming.emit import emit_early, emit_on_close, with_lateness
from loglens.streaming.parsed import parsed_schema, read_parsed, start_parse_stage
from loglens.streaming.state import distinct_devices_stream

LAYOUTS = {
    "t_device": ["endwindow", "ttl_count", "online_count", "offline_count", "warn_count"],
    "t_user": ["endwindow", "ttl_count", "follow_count", "reg_count", "order_count", "common_count"],
    "t_device_area": ["endwindow", "area", "device_count"],
    "t_order_count": ["endwindow", "window", "count", "cancel_count"],
    "t_order_city": ["process_ts", "city", "order_count"],
    "t_order_ttl": ["endwindow", "window", "follow_count", "order_count", "order_prop"],
}
# What tells a table's final rows apart, and how many regions its ranked tables show for each window.
KEYS = {"t_device": ["endwindow"], "t_user": ["endwindow"], "t_device_area": ["endwindow", "area"],
        "t_order_count": ["window"], "t_order_city": ["process_ts", "city"], "t_order_ttl": ["window"]}
SHOWN = {"t_device_area": ("device_count", 11), "t_order_city": ("order_count", 8)}
ALL_COLUMNS = {
    "batch_id": "bigint", "endwindow": "string", "process_ts": "string", "window": "string", "area": "string",
    "city": "string", "ttl_count": "bigint", "online_count": "bigint", "offline_count": "bigint", "warn_count": "bigint",
    "follow_count": "bigint", "reg_count": "bigint", "order_count": "bigint", "common_count": "bigint",
    "device_count": "bigint", "count": "bigint", "cancel_count": "bigint", "order_prop": "int",
}


def layout(table: str, metric: DataFrame) -> DataFrame:
    """Project a metric onto its table layout."""
    labels = {
        # The minute tables feed a time axis.
        "endwindow": (axis_label if "window" in LAYOUTS[table] else endwindow)(F.col("window_end")),
        "window": millis_range(F.col("window_start"), F.col("window_end")),
    }
    renames = {"area": F.col("region"), "count": F.col("order_count"), "process_ts": endwindow(F.col("window_end")),
               "city": F.col("region")}
    if table == "t_order_city":
        renames["order_count"] = F.col("device_count")
    cols = []
    for name in LAYOUTS[table]:
        expr = labels.get(name, renames.get(name, F.col(name)))
        cols.append(expr.alias(name))
    return metric.select(*cols)


def _table_writer(out: str, table: str, database: str | None, jdbc_properties: dict[str, str] | None):
    def on_batch(metric: DataFrame, batch_id: int) -> None:
        write_batch(layout(table, metric), f"{out}/{table}", batch_id, aggregated=True)
        append_batch(metric.sparkSession, f"{out}/{table}", batch_id, database, table, jdbc_properties)
    return on_batch


def start_metric_tables(records: DataFrame, out: str, delay: str | None = "60 seconds",
                        every: str | None = None, database: str | None = None,
                        jdbc_properties: dict[str, str] | None = None) -> list[StreamingQuery]:
    """A parse stage and one streaming query per table, each with its own checkpoint.

    The topic is parsed once (``loglens.streaming.parsed``) and the six table
    queries read the parsed rows. Without a ``delay`` no row is late and no window
    ever closes, so the minute tables get running results as well.
    With ``database``, a ``jdbc:`` URL, each batch is also appended to its table there.
    """
    parse = start_parse_stage(records, out, every)
    if every is None:
        parse.awaitTermination()
    log = with_lateness(read_parsed(records.sparkSession, out, parsed_schema(records)), delay)
    ck = f"{out}/checkpoints"
    store = lambda table: _table_writer(out, table, database, jdbc_properties)
    emit_minutes = emit_on_close if delay else emit_early
    return [
        parse,
        emit_early(device_status_counts(log), f"{ck}/t_device", store("t_device"), every),
        emit_early(user_event_counts(log), f"{ck}/t_user", store("t_user"), every),
        emit_early(distinct_devices_stream(log, "province"), f"{ck}/t_device_area",
                   store("t_device_area"), every),
        emit_minutes(order_window_counts(log), f"{ck}/t_order_count", store("t_order_count"), every),
        emit_early(distinct_devices_stream(log, "city"), f"{ck}/t_order_city",
                   store("t_order_city"), every),
        emit_minutes(order_conversion(log), f"{ck}/t_order_ttl", store("t_order_ttl"), every),
    ]


def stored_row_counts(spark: SparkSession, out: str) -> DataFrame:
    """Rows stored per table and batch."""
    parts = []
    for table in LAYOUTS:
        if not table_exists(spark, f"{out}/{table}"):
            continue
        rows = read_batches(spark, f"{out}/{table}")
        parts.append(rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), "batch_id", "rows"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def final_rows(spark: SparkSession, out: str) -> DataFrame:
    """The newest row of every window and key in all six tables; columns that a table lacks are null.

    Ranked tables store every region's count, of which each window's largest are shown.
    """
    result = spark.createDataFrame([], "table_name string, " + ", ".join(f"`{c}` {t}" for c, t in ALL_COLUMNS.items()))
    for table, keys in KEYS.items():
        if not table_exists(spark, f"{out}/{table}"):
            continue
        rows = latest_per_key(read_batches(spark, f"{out}/{table}"), keys)
        if table in SHOWN:
            count, most = SHOWN[table]
            largest = Window.partitionBy(keys[0]).orderBy(F.col(count).desc(), keys[1])
            rows = rows.withColumn("_rank", F.row_number().over(largest)).filter(F.col("_rank") <= most)
        result = result.unionByName(rows.select(F.lit(table).alias("table_name"), *(
            (F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in ALL_COLUMNS.items())))
    return result
