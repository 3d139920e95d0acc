"""Log lines from folders of text files or from line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.operators.parse import is_eligible_file
from loglens.session import checkpoint_root

#: File, start of the file block that holds the line, and the line, for ``number_lines``.
PLACED_LINE = ("_metadata.file_path AS file_path", "_metadata.file_block_start AS block_start", "value")


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files below ``path`` with the file it came from.

    Partial uploads and backup folders are skipped by their path.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(path)
             .select(F.col("_metadata.file_path").alias("file_path"), "value"))
    return lines.filter(is_eligible_file(F.col("file_path")))


def stream_log_directory(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Finished log files arriving anywhere below ``path``, as a stream of lines: file_path, block_start, value.

    The file source records processed files in the query checkpoint, so a
    restarted query picks up only new files. Producers must move or rename
    finished files into the folder; appends to a file already read are not
    followed. ``start_line_forwarding`` takes the stream as it is and numbers
    the lines of each batch.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).selectExpr(*PLACED_LINE).filter(is_eligible_file(F.col("file_path")))


def number_lines(lines: DataFrame) -> DataFrame:
    """Replaces ``block_start`` with ``line_no``, from 1 in each file.

    ``lines`` come straight from a text source and hold whole files. Large files
    are read in blocks, by different tasks: lines are numbered within their
    block, then moved on by the number of lines in the file's earlier blocks.
    Only those counts are shuffled. The rows are stored in the shared checkpoint folder first,
    so that a task that runs again finds the same numbers.
    """
    checkpoint_root(lines.sparkSession)
    placed = lines.withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    blocks = placed.groupBy("file_path", "block_start").agg(F.min("_id").alias("first"), F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("file_path").orderBy("block_start"))
    shifts = blocks.select("file_path", "block_start", (upto - F.col("n") + 1 - F.col("first")).alias("_shift"))
    return (placed.join(shifts, ["file_path", "block_start"])
            .withColumn("line_no", F.col("_id") + F.col("_shift")).drop("_id", "_shift", "block_start"))
