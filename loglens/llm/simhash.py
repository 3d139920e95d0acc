"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits; two documents are linked if theirs differ in few.
To find the links, each fingerprint is embedded by the number of bits set in
its 32 two-bit segments. The Manhattan distance of two embeddings is never more
than the Hamming distance of the fingerprints. The segments are dealt to
``distance + shared`` bands: a link changes ``distance`` of them at most, so its ends
agree on ``shared`` whole bands and meet in a grid cell of those. Pairs
that meet are checked by the embedding's distance, then by the exact one. The more
fingerprints, the more shared bands: cells stay small as the input grows.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.components import connected_components
from loglens.llm.text import put_back, set_aside
from loglens.session import checkpoint_root

_STEP = 1 << 16
_LOW = 0x5555555555555555
#: Comparisons that take about as long as placing a fingerprint in one more cell.
_CELL_COST = 50


def fingerprint_of(text: str | None, shingle: int) -> int:
    """Bit by bit, whether more than half of the text's word shingles have the bit set in their XXH64."""
    tokens = (text or "").encode().lower().split()  # of ASCII letters and white space only, as they are bytes
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(tokens))
    starts, ends = starts[:len(tokens) - width + 1], ends[width - 1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(starts), _STEP):
        hashes = np.array([digest(joined[a:b], 42) for a, b in
                           zip(starts[i:i + _STEP].tolist(), ends[i:i + _STEP].tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """64-bit SimHash as a long. Texts without a word, and nulls, get 0."""
    @F.pandas_udf("long")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return of_batch(text)


def _bands(count: int) -> list[int]:
    """Masks over the 64 bits, each of whole two-bit segments."""
    return [sum(3 << 2 * s for s in range(32) if s * count // 32 == band) for band in range(count)]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def segment_counts(bits: Column) -> Column:
    """The embedding. A segment's count 0, 1 or 2 is written 00, 01 or 11, so that the
    Manhattan distance of two embeddings is the number of differing bits."""
    next_bit = F.shiftrightunsigned(bits, 1)
    either = bits.bitwiseOR(next_bit).bitwiseAND(_signed(_LOW))
    both = bits.bitwiseAND(next_bit).bitwiseAND(_signed(_LOW))
    return either.bitwiseOR(F.shiftleft(both, 1))


def shared_bands(n_prints: int, distance: int = 4) -> int:
    """How many bands a cell should span for the least work. Links are the same for any number."""
    def work(shared: int) -> float:
        bands = distance + shared
        # Two random segments have the same count with a chance of 3/8.
        return comb(bands, shared) * (_CELL_COST + n_prints * 0.375 ** (32 * shared / bands))

    return min(range(3, 33 - distance), key=work)


def fingerprint_links(prints: DataFrame, distance: int = 4, shared: int = 3) -> DataFrame:
    """Links (a, b) that connect every two of the distinct fingerprints ``bits`` that differ in
    ``distance`` bits or fewer, directly or through others at most that far apart.

    In each cell, fingerprints close to the cell's smallest one are linked to it
    only, not to each other, so a dense group of copies costs a link per member.
    """
    bands = _bands(distance + shared)
    cells = []
    for chosen in combinations(range(len(bands)), shared):
        cells.append(F.struct(
            F.lit(sum(1 << b for b in chosen)).alias("bands"), F.lit((2 << chosen[-1]) - 1).alias("upto"),
            F.col("counts").bitwiseAND(_signed(sum(bands[b] for b in chosen))).alias("cell")))
    placed = (prints.select("bits", segment_counts(F.col("bits")).alias("counts"))
              .select("bits", "counts", F.inline(F.array(*cells))))
    in_cell = Window.partitionBy("bands", "cell")
    met = (placed.select("*", F.min("bits").over(in_cell).alias("hub"), F.count("*").over(in_cell).alias("n"))
           .filter("n > 1").drop("n"))
    to_hub = F.bit_count(F.col("bits").bitwiseXOR(F.col("hub")))
    met = met.withColumn("close", to_hub <= distance // 2).withColumn("linked", to_hub <= distance).checkpoint()
    spokes = met.filter("linked AND bits <> hub").select(F.col("hub").alias("a"), F.col("bits").alias("b"))

    differ = F.col("x.counts").bitwiseXOR(F.col("y.counts"))
    agree = sum((F.when(differ.bitwiseAND(_signed(mask)) == 0, 1 << i).otherwise(0) for i, mask in enumerate(bands)),
                F.lit(0))
    pairs = met.filter("NOT close").alias("x").join(
        met.alias("y"),
        (F.col("x.cell") == F.col("y.cell")) & (F.col("x.bands") == F.col("y.bands"))
        & (F.col("y.close") | (F.col("x.bits") < F.col("y.bits")))
        & (F.bit_count(differ) <= distance)
        & (F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= distance)
        # A pair that meets in several cells counts in the first: no other band before the cell's last agrees.
        & (agree.bitwiseAND(F.col("x.upto")) == F.col("x.bands")))
    return spokes.unionAll(pairs.select(F.col("x.bits").alias("a"), F.col("y.bits").alias("b")))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(id, bits, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id among all documents that links reach.
    Texts of fewer than ``shingle`` words are one shingle; empty and null texts
    share the fingerprint 0 and are linked like any other. Equal rows each get a
    result row; null ids are never the smallest unless a group has no other.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select(id_column, fingerprint(F.col(text), shingle).alias("bits")).checkpoint()
    classes = prints.groupBy("bits").agg(F.min(id_column).alias("first_id"))
    shared = shared_bands(prints.agg(F.approx_count_distinct("bits")).first()[0], distance)
    found = connected_components(fingerprint_links(classes, distance, shared))
    grouped = classes.join(found, F.col("bits") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "bits"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.select("bits", "component").join(first, "component").select("bits", "component_id")
    return prints.join(named, "bits").select(id_column, "bits", "component_id")


def keep_first(docs: DataFrame, shingle: int = 4, distance: int = 4, id_column: str = "doc_id",
               text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest id stays.

    Rows that repeat that id are reduced to one. A group without any id keeps one row.
    """
    docs, names = set_aside(docs, id_column, text)
    groups = near_duplicates(docs, shingle, distance, id_column, text)
    firsts = (groups.filter(F.col(id_column).eqNullSafe(F.col("component_id")))
              .groupBy(F.col(id_column).alias("_id"), F.col("bits").alias("_bits"), "component_id")
              .agg(F.count("*").alias("_rows")))
    once = firsts.filter(F.col("_id").isNotNull()).groupBy("_id").agg(F.sum("_rows").alias("_rows"))
    stay = docs.join(once, F.col(id_column) == F.col("_id")).drop("_id")
    repeated = stay.filter("_rows > 1").drop("_rows").dropDuplicates([id_column])
    nameless = firsts.filter(F.col("_id").isNull()).select("_bits")
    without = (docs.filter(F.col(id_column).isNull()).withColumn("_own", fingerprint(F.col(text), shingle))
               .join(nameless, F.col("_own") == F.col("_bits"), "left_semi").dropDuplicates(["_own"]).drop("_own"))
    return stay.filter("_rows = 1").drop("_rows").unionAll(repeated).unionAll(without).select(*put_back(names))
