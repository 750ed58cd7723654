"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.llm.shared import saved


def _to_lowest(links: DataFrame, keep: str) -> DataFrame:
    """Each ``a``'s partners that satisfy ``keep``, and ``a`` itself, linked to the
    lowest of ``a`` and its partners.  The lowest is found by an aggregation that
    combines before it shuffles, so a node may have any number of partners."""
    low = links.groupBy("a").agg(F.least(F.min("a"), F.min("b")).alias("low"))
    moved = links.filter(keep).join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).filter("a != b").distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the lowest node of its component, for every node of
    the links (``a``, ``b``) that is not itself a root.

    Alternates two steps until the links no longer change: partners above a node
    move to the lowest of its neighbourhood, then those below it do.  The number
    of rounds grows with the logarithm of the number of nodes.
    """
    mark = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(20,0)")))
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    before = None
    while (now := links.select(mark).first()[0]) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_lowest(both, "b > a").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        links = saved(_to_lowest(larger, "b < a"), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
