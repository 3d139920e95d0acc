"""Trailing series over non-empty windows (newest first) and their peaks.

A series for a window is that window and the ``n - 1`` non-empty windows
before it. Empty windows do not exist, so the frame counts rows, not time.

An unpartitioned ``Window.orderBy`` would move every window row into one
task. Instead rows are partitioned by a time bucket (a day by default) and
each bucket is prefixed with the last ``n - 1`` rows that precede it, which
are found from the per-bucket tails alone (at most ``n - 1`` rows a bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.functions.labels import axis_label


def trailing_series(rows: DataFrame, n: int, order_col: str = "window_end",
                    value_cols: tuple[str, ...] = (), bucket: str = "day") -> DataFrame:
    """Add ``series``: structs of ``order_col`` and ``value_cols`` for each row's
    trailing frame of ``n`` rows, oldest first.

    ``order_col`` must be unique per row (one row per window).
    """
    fields = (order_col, *value_cols)
    item = F.struct(*[F.col(c) for c in fields]).alias("item")
    keyed = rows.withColumn("_bucket", F.date_trunc(bucket, F.col(order_col)))

    if n <= 1:
        return keyed.withColumn("series", F.array(item)).drop("_bucket")

    # Last n-1 rows of every bucket: all a later bucket can need from it.
    newest_first = Window.partitionBy("_bucket").orderBy(F.col(order_col).desc())
    tails = (keyed.withColumn("_rn", F.row_number().over(newest_first))
             .filter(F.col("_rn") <= n - 1)
             .select("_bucket", order_col, item))
    # Over the tails only, the n-1 rows before each bucket's first tail row are
    # exactly the rows that precede the bucket.
    before = Window.orderBy(order_col).rowsBetween(-(n - 1), -1)
    first_in_bucket = Window.partitionBy("_bucket").orderBy(order_col)
    carry = (tails.withColumn("_carry", F.collect_list("item").over(before))
             .withColumn("_pos", F.row_number().over(first_in_bucket))
             .filter(F.col("_pos") == 1)
             .select("_bucket", F.explode("_carry").alias("item")))

    own = keyed.select("_bucket", F.lit(False).alias("_is_carry"), item, *[F.col(c) for c in rows.columns])
    carried = carry.select("_bucket", F.lit(True).alias("_is_carry"), "item",
                           *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns])
    frame = (Window.partitionBy("_bucket").orderBy(F.col("item").getField(order_col))
             .rowsBetween(-(n - 1), 0))
    combined = own.unionByName(carried).withColumn("series", F.collect_list("item").over(frame))
    return combined.filter(~F.col("_is_carry")).select(*rows.columns, "series")


CONVERSION_VALUES = ("order_count", "follow_count", "order_prop")


def count_series_columns(trailing: DataFrame) -> DataFrame:
    """``dateList``, ``numList`` and ``numList2`` from a ``trailing_series`` result."""
    newest = F.reverse(F.col("series"))
    return trailing.select(
        "window_end",
        F.transform(newest, lambda x: axis_label(x["window_end"])).alias("dateList"),
        F.transform(newest, lambda x: x["order_count"]).alias("numList"),
        F.transform(newest, lambda x: F.lit(0).cast("bigint")).alias("numList2"),
    )


def conversion_series_columns(trailing: DataFrame) -> DataFrame:
    """``category``, ``barData``, ``lineData`` and ``rateData`` from a ``trailing_series`` result."""
    newest = F.reverse(F.col("series"))
    return trailing.select(
        "window_end",
        F.transform(newest, lambda x: axis_label(x["window_end"])).alias("category"),
        F.transform(newest, lambda x: x["order_count"]).alias("barData"),
        F.transform(newest, lambda x: x["follow_count"]).alias("lineData"),
        F.transform(newest, lambda x: x["order_prop"]).alias("rateData"),
    )


def order_count_series(order_counts: DataFrame, n: int = 6) -> DataFrame:
    """Per window: ``HHmm`` labels, order counts and zeros of the trailing series, newest first."""
    return count_series_columns(
        trailing_series(order_counts.select("window_end", "order_count"), n, value_cols=("order_count",)))


def conversion_series(conversion: DataFrame, n: int = 6) -> DataFrame:
    """Per window: labels, orders, follows and order percentages of the trailing series."""
    return conversion_series_columns(
        trailing_series(conversion.select("window_end", *CONVERSION_VALUES), n, value_cols=CONVERSION_VALUES))


def series_peak(order_counts: DataFrame, n: int = 6) -> DataFrame:
    """Highest order count of each trailing series; ties go to the newest window."""
    s = trailing_series(order_counts.select("window_end", "order_count"), n, value_cols=("order_count",))
    best = F.aggregate(
        F.col("series"), F.lit(None).cast("struct<order_count:bigint,window_end:timestamp>"),
        lambda acc, x: F.when(
            acc.isNull() | (x["order_count"] >= acc["order_count"]),
            F.struct(x["order_count"].alias("order_count"), x["window_end"].alias("window_end")),
        ).otherwise(acc),
    )
    return s.select("window_end", best["window_end"].alias("peak_end"), best["order_count"].alias("peak_count"))
