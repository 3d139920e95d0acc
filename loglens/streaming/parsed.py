"""Parse the behaviour topic once for all live metric queries.

Structured Streaming queries do not share a scan: four metric queries over the
raw topic would decode, validate and parse every record four times. Instead
one query checks and parses the records into a Parquet file sink partitioned
by ``valid`` (the ``valid=false`` partition is the quarantine of rejected
lines), and the metric queries read the ``valid=true`` rows as a stream. The
file sink commits each batch atomically in its metadata log and the file
source reads only committed files, so every record reaches the metrics once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from loglens.operators.parse import behavior_fields, split_valid_lines, with_rest
from loglens.streaming.emit import start_writer

RECORD_KEY = ("partition", "offset", "timestamp")


def checked_records(records: DataFrame) -> DataFrame:
    """Record key, ``valid``, the rejected line (NULL when valid) and the parsed
    fields (NULL when rejected).

    One search checks a record and finds its fields. They are read from a line that is NULL
    when rejected, not under a condition, where Spark would repeat what they share."""
    line, rest = F.col("line"), F.col("rest")
    valid = rest.isNotNull()
    fields = behavior_fields(F.when(valid, line), rest=rest)
    return with_rest(split_valid_lines(records, keep=RECORD_KEY), RECORD_KEY).select(
        *RECORD_KEY, valid.alias("valid"), F.when(~valid, line).alias("line"), *fields)


def start_parse_stage(records: DataFrame, out: str, every: str | None = None) -> StreamingQuery:
    """Write checked records to ``<out>/parsed`` (partitioned by ``valid``)."""
    writer = (checked_records(records).writeStream.format("parquet").partitionBy("valid")
              .option("path", f"{out}/parsed").option("checkpointLocation", f"{out}/checkpoints/parse"))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return start_writer(records.sparkSession, writer)


def parsed_schema(records: DataFrame) -> StructType:
    """Schema of the parsed table, with ``valid`` as the partition column last."""
    fields = [f for f in checked_records(records).schema.fields if f.name != "valid"]
    return StructType(fields + [StructField("valid", BooleanType())])


def read_parsed(spark: SparkSession, out: str, schema: StructType | None = None, stream: bool = True) -> DataFrame:
    """Valid parsed records from the parse stage, as a stream or a table.

    A stream needs the ``schema``; a table read may infer it from the files.
    """
    reader = spark.readStream if stream else spark.read
    if schema is not None:
        reader = reader.schema(schema)
    # Read without a schema, the partition value is inferred as text.
    return reader.parquet(f"{out}/parsed").filter(F.col("valid").cast("boolean")).drop("valid", "line")


def rejected_lines(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The quarantine: records whose line did not validate."""
    rows = spark.read.schema(schema).parquet(f"{out}/parsed").filter(~F.col("valid"))
    return rows.select(*RECORD_KEY, "line")
