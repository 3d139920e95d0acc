"""Legacy behaviour-log files written in a non-UTF-8 charset (GB2312 by default)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions import clf
from loglens.operators.parse import BEHAVIOR_FIELDS, behavior_field_map
from loglens.sources.logs import PLACED_LINE, number_lines

REPLACEMENT_CHAR = "�"


def decode_bytes(raw: Column, charset: str = "GB2312") -> Column:
    """Decode with ``charset``; NULL when the bytes are not valid in it.

    Needs ``loglens.session.configure`` (Java charsets on, malformed input
    replaced by U+FFFD). The charsets in use have no U+FFFD of their own, so
    its presence marks an undecodable line.
    """
    text = F.decode(raw, charset)
    return F.when(~text.contains(REPLACEMENT_CHAR), text)


def read_encoded_logs(spark, path: str) -> DataFrame:
    """Lines of legacy-encoded log files below ``path``: file_path, line_no, raw.

    Lines end at a line feed, keep their bytes as they are and are numbered from
    1, so ``legacy_log_ingest`` can decode and check every line on its own.
    Carriage returns stay on the line and are removed after decoding. No charset
    in use has a line feed inside a character, so large files are read in blocks.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path).selectExpr(*PLACED_LINE)
    raw = lines.select("file_path", "block_start", F.col("value").cast("binary").alias("raw"))
    return number_lines(raw).select("file_path", "line_no", "raw")


def legacy_log_ingest(lines: DataFrame, charset: str = "GB2312", raw_col: str = "raw",
                      keep: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """Decode, check and parse legacy lines; status is valid, rejected or undecodable."""
    decoded = lines.select(*keep, clf.strip_end(decode_bytes(F.col(raw_col), charset)).alias("line"))
    valid = clf.is_valid_behavior_line(F.col("line"))
    status = (F.when(F.col("line").isNull(), F.lit("undecodable"))
              .when(valid, F.lit("valid")).otherwise(F.lit("rejected")))
    checked = decoded.withColumn("status", status)
    fields = behavior_field_map(F.col("line"))
    out = [F.when(F.col("status") == "valid", fields[n]).alias("http_status" if n == "status" else n)
           for n in BEHAVIOR_FIELDS]
    return checked.select(*keep, "status", "line", *out)
