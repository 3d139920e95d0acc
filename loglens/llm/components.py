"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import checkpoint_root


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end, without loops."""
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .filter("a > b").distinct())


def _with_lowest(links: DataFrame) -> DataFrame:
    """Adds ``low``, the smallest ``b`` of each ``a``. The smallest is aggregated first, so a busy ``a`` is
    a skewed join key that Spark can split, not one window."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("low")), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns ``a`` and ``b``, any ordered type).

    A component is named by its smallest node. Alternates two steps that keep
    the graph connected and its links as few: every larger neighbour of a node
    moves to the node's smallest neighbour, then every smaller one does. The
    links end as stars around the smallest node. Each round is written to the
    shared checkpoint folder, so a lost executor costs a round at most.
    """
    checkpoint_root(links.sparkSession)
    links = _downward(links).checkpoint()
    state = None
    while True:
        both = _with_lowest(links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
        far = _downward(both.filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")))
        near = _with_lowest(far)
        links = _downward(near.select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                        F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                                      .alias("link")).select("link.*")).checkpoint()
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
