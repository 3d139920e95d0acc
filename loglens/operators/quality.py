"""Data-quality profiling and cleaning of parsed access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.parse import ACCESS_FIELDS


def line_quality(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row: all lines, NULL lines, and non-NULL lines not ending in a digit."""
    value = F.col(value_col)
    return lines.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(value.isNull()).alias("null_lines"),
        # \z is the very end of the text; $ would also match before a final
        # line terminator.
        F.count_if(value.isNotNull() & ~value.rlike(r"[0-9]\z")).alias("non_numeric_tail"),
    )


def incomplete_rows(log: DataFrame, fields: tuple[str, ...] = ACCESS_FIELDS) -> DataFrame:
    """Rows in which any parsed field is NULL."""
    missing = F.lit(False)
    for name in fields:
        missing = missing | F.col(name).isNull()
    return log.filter(missing)


def fill_content_size(log: DataFrame) -> DataFrame:
    """Missing response sizes become 0; no other column is touched."""
    return log.withColumn("content_size", F.coalesce(F.col("content_size"), F.lit(0).cast("bigint")))


def null_counts(log: DataFrame, stage: str, fields: tuple[str, ...] = ACCESS_FIELDS) -> DataFrame:
    """Long-format NULL profile: (stage, column_name, null_count), one scan."""
    wide = log.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in fields])
    pairs = ", ".join(f"'{c}', `{c}`" for c in fields)
    return wide.select(
        F.lit(stage).alias("stage"),
        F.expr(f"stack({len(fields)}, {pairs}) AS (column_name, null_count)"),
    )


def null_profile(log: DataFrame, fields: tuple[str, ...] = ACCESS_FIELDS) -> DataFrame:
    """NULL counts before and after ``fill_content_size``, both counted in one pass over the log."""
    filled = fill_content_size(log.withColumn("_before", F.struct(*fields)))
    missing = lambda stage, name, value: F.struct(
        F.lit(stage).alias("stage"), F.lit(name).alias("column_name"), F.count_if(value.isNull()).alias("null_count"))
    counts = filled.agg(F.array(*[missing("before_fill", c, F.col("_before")[c]) for c in fields],
                                *[missing("after_fill", c, F.col(c)) for c in fields]).alias("counts"))
    return counts.select(F.inline("counts"))


def failed_requests(log: DataFrame) -> DataFrame:
    """Rows with a non-NULL status other than 200 (304 and 000 included)."""
    return log.filter(F.col("status") != 200)


def not_found_requests(log: DataFrame) -> DataFrame:
    return log.filter(F.col("status") == 404)
