"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, passed through up
to ``max_repeats`` times. A document's virtual finish time is the number of
words its source has given up to it, divided by the source's weight. The mix is
all queues in order of finish time, cut where the budget is used up. The time
of that cut follows from the sources' sizes alone, so no running total over the
whole mix is needed: by time ``t`` a source has given ``weight * t`` words, or all it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.text import SPACES, put_back, set_aside, whole_text
from loglens.session import checkpoint_root

_SLICE_BITS = 12
ADDED = ("size", "source_size", "target", "copies", "taken", "finish_time", "pass_time")


def word_count(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """(source, source_size, weight, target) from (source, source_size).

    Sources take the weights in turn, in code-point order with null last. The
    budget is the size of all sources together. A source whose share would
    exceed ``max_repeats`` times its size stops there; the others share the rest.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), rank % len(weights)))
    most = max_repeats * F.col("source_size")
    # In order of the time at which sources run dry: the first that would not by the time the rest is shared out.
    by_end = Window.orderBy("runs_dry", F.col("source").asc_nulls_last())
    spent = F.coalesce(F.sum(most).over(by_end.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    running = F.sum("weight").over(by_end.rowsBetween(0, Window.unboundedFollowing))
    timed = (weighted.withColumn("runs_dry", most / F.col("weight"))
             .withColumn("time", (F.sum("source_size").over(Window.partitionBy()) - spent) / running))
    cut = F.min(F.when(F.col("time") <= F.col("runs_dry"), F.struct("runs_dry", "time"))).over(Window.partitionBy())
    return timed.withColumn("target", F.least(most.cast("double"), F.col("weight") * cut["time"])).select(
        "source", "source_size", "weight", "target")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3, source: str = "source",
        id_column: str = "doc_id", text: str = "text", seed: int = 17) -> DataFrame:
    """All rows and columns of ``docs`` with the mix's decision.

    Adds ``size`` (words; 0 for a null text), ``source_size``, ``target``,
    ``copies`` (how often the mix takes the document), ``taken`` (words taken,
    repeats counted), ``finish_time`` (of the first copy) and ``pass_time`` (from
    one copy to the next). A document on the
    cut is taken if at least half of it lies before it. The order is a hash of
    id and text, so reruns agree. Null sources form a source of their own.
    Columns of ``docs`` with the added names are replaced.
    """
    checkpoint_root(docs.sparkSession)
    docs, names = set_aside(docs, source, id_column, text)
    queued = (docs.withColumn("size", word_count(whole_text(text)))
              .withColumn("_order", F.xxhash64(F.lit(seed), id_column, whole_text(text)))
              .withColumn("_slice", F.shiftright("_order", 64 - _SLICE_BITS)))
    # Running totals are taken within slices of a queue, so a large source is not one window.
    slices = (queued.groupBy(F.col(source).alias("source"), F.col("_slice").alias("slice"))
              .agg(F.sum("size").alias("slice_size")).checkpoint())
    before = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
                             weights, max_repeats).withColumnRenamed("source", "_source")
    starts = (slices.withColumn("_before", before)
              .join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "slice_size"))
    starts = starts.withColumnRenamed("source", "_source").withColumnRenamed("slice", "_in_slice")
    in_slice = Window.partitionBy(source, "_slice").orderBy("_order", id_column, "size")
    given = (queued.withColumn("_upto", F.sum("size").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
             .join(starts, F.col(source).eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_in_slice")))
             .withColumn("_upto", F.col("_upto") + F.col("_before")))
    middle = F.col("_upto") - F.col("size") / 2
    passes = F.floor((F.col("target") - middle) / F.col("source_size")) + 1
    copies = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(max_repeats), passes))).otherwise(0)
    return (given.withColumn("copies", copies.cast("int")).withColumn("taken", F.col("copies") * F.col("size"))
            .withColumn("finish_time", F.col("_upto") / F.col("weight"))
            .withColumn("pass_time", F.col("source_size") / F.col("weight"))
            .select(*put_back(names, *ADDED), *ADDED))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row per copy taken, range-sorted by virtual finish time."""
    used = {"source": "source", "id_column": "doc_id", "text": "text"}
    docs, names = set_aside(docs, *(options.get(name, column) for name, column in used.items()))
    mixed = mix(docs, **options).filter("copies > 0")
    each = mixed.select(*docs.columns, F.explode(F.transform(
        F.sequence(F.lit(0), F.col("copies") - 1),
        lambda turn: F.col("finish_time") + turn * F.col("pass_time"))).alias("_finish"))
    return each.repartitionByRange("_finish").sortWithinPartitions("_finish").select(*put_back(names))
