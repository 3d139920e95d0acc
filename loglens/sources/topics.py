"""Message-topic records: decoding values and reading topics.

Records have the Kafka source layout (``key, value, topic, partition, offset,
timestamp, timestampType``). The same decoding applies to a live Kafka stream,
to a batch read of a topic, and to topic records landed as Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def decode_lines(records: DataFrame) -> DataFrame:
    """partition, offset, timestamp and the value as UTF-8 text, nothing removed."""
    return records.select("partition", "offset", "timestamp", F.col("value").cast("string").alias("line"))


def read_kafka_records(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                       stream: bool = True) -> DataFrame:
    """A topic's records as they are, the input of every streaming job (needs the spark-sql-kafka package)."""
    reader = spark.readStream if stream else spark.read
    return (reader.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", starting_offsets).load())


def read_kafka_lines(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                     stream: bool = True) -> DataFrame:
    """A topic's records with their values as text."""
    return decode_lines(read_kafka_records(spark, servers, topic, starting_offsets, stream))


def read_kafka_json(spark: SparkSession, servers: str, topic: str, schema: str,
                    starting_offsets: str = "latest", stream: bool = True) -> DataFrame:
    """A JSON topic as a table of typed columns under a fixed ``schema``.

    Older producers wrote numbers with leading zeros, which the reader accepts.
    """
    lines = read_kafka_lines(spark, servers, topic, starting_offsets, stream)
    parsed = F.from_json("line", schema, {"allowNumericLeadingZeros": "true"})
    return lines.select("partition", "offset", "timestamp", parsed.alias("message")).select(
        "partition", "offset", "timestamp", "message.*")


def read_landed_records(spark: SparkSession, path: str, schema, stream: bool = False,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records landed as Parquet files below ``path``."""
    if not stream:
        return spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
