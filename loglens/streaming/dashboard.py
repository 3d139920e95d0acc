"""Live behaviour dashboard: device status, user events, top provinces and cities.

Four streaming queries fan out from one parsed behaviour table (the topic is
parsed once, see ``loglens.streaming.parsed``), each with its own checkpoint. They run in update mode, so open windows are re-emitted as
they change, and publish dashboard messages tagged with the batch id.

Ranked lists need care on a stream: update mode delivers only the regions
whose count changed, so ranking a micro-batch alone would be wrong. Each batch
therefore merges its changed counts into a table of current counts
(partitioned by window day) and ranks the windows it touched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loglens.operators import messages
from loglens.operators.ranking import rank_regions
from loglens.operators.windows import device_status_counts, user_event_counts
from loglens.session import checkpoint_root
from loglens.sinks.batches import latest_per_key, read_batches, table_exists, write_batch
from loglens.sinks.topics import publish_batch
from loglens.streaming.emit import emit_early, with_lateness
from loglens.streaming.parsed import parsed_schema, read_parsed, start_parse_stage
from loglens.streaming.state import distinct_devices_stream

# Refresh intervals of the live panels.
DEVICE_REFRESH = "15 seconds"
USER_REFRESH = "60 seconds"
REGION_REFRESH = "5 seconds"


class MessagePublisher:
    """Stores each batch's messages of one metric under ``<out>/messages/key=K``
    (one folder per query, so concurrent queries never share a write) and, when
    ``servers`` is given, publishes them to ``topic`` as well."""

    def __init__(self, out: str, servers: str | None = None, topic: str | None = None):
        self.path = f"{out}/messages"
        self.servers, self.topic = servers, topic

    def __call__(self, msgs: DataFrame, batch_id: int, key: str) -> None:
        path = f"{self.path}/key={key}"
        write_batch(msgs.drop("key"), path, batch_id, aggregated=True)
        publish_batch(msgs.sparkSession, path, batch_id, self.servers, self.topic, key)


def _count_publisher(to_messages, key: str, publish: MessagePublisher):
    def on_batch(counts: DataFrame, batch_id: int) -> None:
        publish(to_messages(counts), batch_id, key)
    return on_batch


def _ranking_publisher(counts_path: str, n: int, name: str, to_messages, key: str, publish: MessagePublisher):
    """Merge a batch's changed counts into the current counts and re-rank the
    windows it touched.

    ``<counts_path>/current`` holds the newest count of every (window, region),
    partitioned by window day; each batch rewrites only the days it touched,
    so a batch reads and writes at most a few days of windows x regions, not
    the history of all batches. Update mode emits whole counts, so a changed
    count simply replaces the stored one and a replayed batch merges to the
    same result.
    """
    current_path = f"{counts_path}/current"

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        # Store the micro-batch once and read it back, rather than evaluating
        # the stateful plan again for every use below.
        batch_path = f"{counts_path}/changes/batch_id={batch_id}"
        changed.withColumn("window_day", F.to_date("window_start")).repartition(1).write.mode("overwrite").parquet(
            batch_path)
        mine = spark.read.parquet(batch_path)
        days = [r["window_day"] for r in mine.select("window_day").distinct().collect()]
        if not days:
            return
        incoming = mine.withColumn("_newer", F.lit(1))
        if table_exists(spark, current_path):
            stored = (spark.read.parquet(current_path).filter(F.col("window_day").isin(days))
                      .withColumn("_newer", F.lit(0)))
            incoming = incoming.unionByName(stored)
        merged = latest_per_key(incoming, ["window_start", "region"], order="_newer").drop("_newer")
        checkpoint_root(spark)
        merged = merged.checkpoint()
        (merged.repartition("window_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("window_day").parquet(current_path))
        touched = mine.select("window_start").distinct()
        current = merged.join(touched, "window_start", "left_semi")
        publish(to_messages(rank_regions(current, n, name)), batch_id, key)
    return on_batch


def start_dashboard(records: DataFrame, out: str, delay: str | None = "60 seconds",
                    top_provinces: int = 11, top_cities: int = 8, realtime: bool = False,
                    servers: str | None = None, topic: str | None = None) -> list[StreamingQuery]:
    """Start the parse stage and the four metric queries.

    The topic is checked and parsed once (``loglens.streaming.parsed``); the
    metric queries read the parsed rows. ``realtime`` uses the panels' refresh
    intervals as processing-time triggers; otherwise each query processes what
    is available and stops, the parse stage first.
    """
    publish = MessagePublisher(out, servers, topic)
    schema = parsed_schema(records)
    parse = start_parse_stage(records, out, REGION_REFRESH if realtime else None)
    if not realtime:
        parse.awaitTermination()
    log = with_lateness(read_parsed(records.sparkSession, out, schema), delay)
    every = (lambda e: e) if realtime else (lambda e: None)
    ck = f"{out}/checkpoints"
    return [
        parse,
        emit_early(device_status_counts(log, "1 day"), f"{ck}/device_count",
                   _count_publisher(messages.device_count_messages, "device_count", publish), every(DEVICE_REFRESH)),
        emit_early(user_event_counts(log, "1 day"), f"{ck}/user_count",
                   _count_publisher(messages.user_count_messages, "user_count", publish), every(USER_REFRESH)),
        emit_early(distinct_devices_stream(log, "province", "1 hour"), f"{ck}/device_area",
                   _ranking_publisher(f"{out}/province_counts", top_provinces, "province",
                                      messages.device_area_messages, "device_area", publish), every(REGION_REFRESH)),
        emit_early(distinct_devices_stream(log, "city", "1 hour"), f"{ck}/device_city",
                   _ranking_publisher(f"{out}/city_counts", top_cities, "city",
                                      messages.device_city_messages, "device_city", publish), every(REGION_REFRESH)),
    ]


def dashboard_messages(spark: SparkSession, out: str) -> DataFrame:
    """The final message of every metric and window."""
    rows = latest_per_key(read_batches(spark, f"{out}/messages"), ["key", "window_end"])
    return rows.select("key", "window_end", "value")
