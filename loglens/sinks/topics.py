"""Publishing lines and metric messages to a message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.sinks.batches import read_batches, table_exists


def to_topic_records(messages: DataFrame, key_col: str | None = "key", value_col: str = "value") -> DataFrame:
    """``key``/``value`` columns as the Kafka sink expects them, and ``topic`` if ``messages`` has it."""
    key = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
    routed = ["topic"] if "topic" in messages.columns else []
    return messages.select(key.alias("key"), F.col(value_col).cast("string").alias("value"), *routed)


def write_kafka(messages: DataFrame, servers: str, topic: str | None = None) -> None:
    """Publish a batch of messages (needs the spark-sql-kafka package).

    Without ``topic`` the DataFrame must carry a ``topic`` column, which routes
    each record to its own topic. Delivery is at least once; consumers must
    tolerate repeats.
    """
    records = to_topic_records(messages)
    if topic is not None:
        records = records.withColumn("topic", F.lit(topic))
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def publish_batch(spark: SparkSession, path: str, batch_id: int, servers: str | None, topic: str | None,
                  key: str | None = None) -> None:
    """Publish a stored micro-batch, so that nothing is computed again for the topic.

    Does nothing without ``servers`` or if the batch stored no rows. ``key`` is
    for tables that hold one key's messages and don't store it.
    """
    if not servers or not table_exists(spark, path):
        return
    stored = read_batches(spark, path).filter(F.col("batch_id") == batch_id)
    if not stored.isEmpty():
        write_kafka(stored.withColumn("key", F.lit(key)) if key else stored, servers, topic)


def preview(df: DataFrame, n: int = 20, checkpoint: str | None = None):
    """Print the first rows of a batch result, or start a console stream."""
    if not df.isStreaming:
        df.show(n, truncate=False)
        return None
    writer = df.writeStream.format("console").option("numRows", n).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.outputMode("update").start()
