"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthline.llm.tables import written


SALTS = 8


def _neighbours(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _with_low(links: DataFrame, lows: DataFrame) -> DataFrame:
    """The links (a, b) with the low of their a; a hub's links are dealt over SALTS groups.

    The copies for the groups are not in the planner's estimate of size, so the join asks for
    a sorted merge: broadcast, they would pass through the driver.
    """
    copies = lows.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return links.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)).cast("int")).join(copies.hint("merge"), ["a", "salt"])


def components(links: DataFrame) -> DataFrame:
    """Rows (a, component) for every id that has a link; component is the smallest id reachable.

    Links (a, b) are rewritten until all ids point at their component's smallest: first
    every larger neighbour of an id is hung on the id's smallest neighbour, then every
    smaller one. Both steps are a grouped minimum, combined before the shuffle, and a
    salted join, so a hub's links are no large group.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = _neighbours(edges)
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = _with_low(both.where("b > a"), least).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = hung.groupBy("a").agg(F.min("b").alias("low"))
        edges = written(_with_low(hung, smallest).select(F.col("b").alias("a"), F.col("low").alias("b"))
                        .union(smallest.select("a", F.col("low").alias("b"))).where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("a", F.col("b").alias("component"))
        state = now
