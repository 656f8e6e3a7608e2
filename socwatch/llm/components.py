"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socwatch.runtime import materialize

#: A node with more than one link in BUSY is looked up by broadcast; there are never more than BUSY such nodes.
BUSY = 1000


def _with_roots(links: DataFrame, roots: DataFrame, total: int) -> DataFrame:
    """``links`` (a, b) with the ``root`` of a.  ``roots`` says in how many links each a stands, of ``total`` at most.

    Links of a busy node get its root from a broadcast table.  They go on to the
    shuffle under their other node, so they are not gathered in one task.
    """
    busy = roots.filter(F.col("links") * BUSY > total).select("a", F.col("root").alias("known"))
    dealt = links.join(F.broadcast(busy), "a", "left").withColumn("key", F.when(F.col("known").isNull(), F.col("a")).otherwise(F.col("b")))
    return dealt.join(roots.select(F.col("a").alias("key"), "root"), "key", "left").select("a", "b", F.coalesce("known", "root").alias("root"))


def connected_components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node of its component) for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Each
    keeps the components and never adds links, and a handful of rounds turns
    every component into a star around its root.
    """

    def measured(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = materialize(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, measured(links)
    while now != before:
        both, total = links.union(links.select("b", "a")), 2 * now[0]
        roots = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"), F.count("*").alias("links"))
        larger = _with_roots(both.filter("b > a"), roots, total).select(F.col("b").alias("a"), F.col("root").alias("b")).filter("a != b").distinct()
        roots = larger.groupBy("a").agg(F.min("b").alias("root"), F.count("*").alias("links"))
        handed = _with_roots(larger, roots, total)
        smaller = handed.select(F.col("b").alias("a"), F.col("root").alias("b")).union(handed.select("a", F.col("root").alias("b")))
        links = materialize(smaller.filter("a != b").distinct())
        before, now = now, measured(links)
    found = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(found)
