"""Exact nearest neighbours among 64-bit codes by multi-index hashing.

A code is cut into segments, and the index lists it under the value of each. If
two codes differ in fewer than ``segments * (r + 1)`` bits, some segment differs in
``r`` or fewer. So the search runs in rounds: round ``r`` looks up all values that are ``r``
bits from the segments of the codes still asked for, keeps the best of what it
meets, and lets go of those whose k-th neighbour is near enough that none can be missing.
"""

from __future__ import annotations

from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import checkpoint_root

#: Rows of the index up to which it is broadcast. Spark's driver holds it about three times over, anew in each round.
BROADCAST_ROWS = 50_000


def sign_code(vector: str) -> Column:
    """64 bits as a long: whether each element is above 0. Null for a null vector.

    Of a vector with more than 64 elements, the bits are the signs of 64 fixed
    random projections, each a sum of all elements with signs drawn by hash.
    """
    def projection(i: Column) -> Column:
        signed = F.transform(vector, lambda v, j: F.coalesce(F.nanvl(v.cast("double"), F.lit(0.0)), F.lit(0.0)) * (
            1 - 2 * F.call_function("shiftrightunsigned", F.xxhash64(j), i).bitwiseAND(F.lit(1))))
        return F.aggregate(signed, F.lit(0.0), lambda a, b: a + b)

    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function(
        "shiftleft", F.coalesce(F.when(F.size(vector) > 64, projection(i)).otherwise(F.get(vector, i)) > 0,
                                F.lit(False)).cast("long"), i))
    return F.when(F.col(vector).isNotNull(), F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)))


def _segments(n_codes: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment. The more codes, the wider, so that a value lists few of them."""
    count = round(64 / min(32.0, max(4.0, log2(max(1, n_codes)) - 2)))
    edges = [i * 64 // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _with_slots(rows: DataFrame, code: str, segments: list[tuple[int, int]]) -> DataFrame:
    """Each row once for each segment: ``slot`` is the segment's value and, in the lowest six bits, its number."""
    slots = [F.struct(
        (F.shiftrightunsigned(code, low).bitwiseAND(F.lit((1 << width) - 1)) * 64 + i).alias("slot"),
        F.lit(width).alias("width")) for i, (low, width) in enumerate(segments)]
    return rows.select("*", F.inline(F.array(*slots)))


def _index(listed: DataFrame, segments: list[tuple[int, int]]) -> DataFrame:
    """Every code under the value of each segment. A large index is joined by shuffle, each task holding its part."""
    index = _with_slots(listed, "code", segments).drop("width")
    small = index.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return F.broadcast(index) if small else index.hint("shuffle_hash")


def _one_bit_further(lookups: DataFrame) -> DataFrame:
    """Every slot with one more bit changed, above the ``last`` one changed, so that no value comes twice."""
    each = lookups.filter("last + 1 < width").withColumn(
        "last", F.explode(F.sequence(F.col("last") + 1, F.col("width") - 1)))
    return each.withColumn("slot", F.col("slot").bitwiseXOR(F.call_function("shiftleft", F.lit(64).cast("long"), F.col("last"))))


def _nearest_by_code(codes: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """(asked, best) for every distinct code ``asked``: the ``k`` nearest ids as a list of (distance, id)."""
    spark = codes.sparkSession
    same = Window.partitionBy("code").orderBy("id")
    listed = (codes.withColumn("_n", F.row_number().over(same)).filter(F.col("_n") <= k)
              .groupBy("code").agg(F.collect_list("id").alias("ids")).checkpoint())
    segments = _segments(listed.count())
    index = _index(listed, segments)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    none = F.array().cast("array<struct<distance:int,id:bigint>>")
    left, done = asked.withColumn("best", none), []
    for radius in range(max(width for _, width in segments) + 1):
        # A few codes stand for many lookups, so they are spread before they multiply.
        limit = F.when(F.size("best") == k, F.element_at("best", -1)["distance"]).otherwise(64)
        lookups = _with_slots(left.select("asked", limit.alias("limit")).repartition(tasks, "asked"), "asked", segments)
        lookups = lookups.withColumn("last", F.lit(-1))
        for _ in range(radius):
            lookups = _one_bit_further(lookups)
        distance = F.bit_count(F.col("asked").bitwiseXOR(F.col("code")))
        met = lookups.join(index, "slot").filter(distance <= F.col("limit")).select(
            "asked", distance.alias("distance"), F.explode("ids").alias("id"))
        rank = F.row_number().over(Window.partitionBy("asked").orderBy("distance", "id"))
        best = (met.unionByName(left.select("asked", F.inline("best")))
                .groupBy("asked", "id").agg(F.min("distance").alias("distance"))
                .withColumn("_n", rank).filter(F.col("_n") <= k)
                .groupBy("asked").agg(F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("best")))
        covered = (F.size("best") == k) & (F.element_at("best", -1)["distance"] < len(segments) * (radius + 1))
        state = (left.select("asked").join(best, "asked", "left").withColumn("best", F.coalesce("best", none))
                 .withColumn("covered", F.coalesce(covered, F.lit(False))).checkpoint())
        done.append(state.filter("covered").drop("covered"))
        left = state.filter("NOT covered").drop("covered")
        if left.isEmpty():
            break
    # What is left after the widest radius has met every code.
    return reduce(DataFrame.unionAll, done, left)


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, neighbour_id, distance): the ``k`` nearest of ``codes`` for each of ``queries``.

    Both have ``id`` (long) and ``code``; rows without either are left out, other columns are
    ignored, and an empty table gives no rows. A row is no neighbour of its own id. Ties go to the smaller
    id. An id with several codes counts by the nearest. Equal codes are searched
    and listed once, with their smallest ids, so a very common code costs no more.
    """
    checkpoint_root(codes.sparkSession)
    whole = lambda rows: rows.filter("id IS NOT NULL AND code IS NOT NULL").select("id", "code").distinct()
    asking = whole(queries).select(F.col("id").alias("query_id"), F.col("code").alias("asked"))
    # One more than k, as the asking row itself is among them.
    best = _nearest_by_code(whole(codes), asking.select("asked").distinct().checkpoint(), k + 1)
    found = (asking.join(best, "asked").select("query_id", F.inline("best")).filter("id <> query_id")
             .groupBy("query_id", F.col("id").alias("neighbour_id")).agg(F.min("distance").cast("long").alias("distance")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "neighbour_id", "distance")
