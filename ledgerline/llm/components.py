"""Connected components of a graph given by its links, however large a component is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columns import settled


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Every node passes the smallest node it knows on to its larger neighbours."""
    known = _both_ways(links)
    least = known.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return known.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _to_stars(links: DataFrame) -> DataFrame:
    """Every node links its smaller neighbours, and itself, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionAll(least.select("a", F.col("least").alias("b")))


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has one link at most, and to a node without one."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("centre")).unionAll(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("centre")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("centre").alias("centre")).where("up + centre > 1").isEmpty()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, from links ``a``, ``b``.

    Two steps alternate until only stars are left, which takes a number of turns
    that grows with the logarithm of the number of nodes. No step gathers the
    neighbours of a node; each takes their minimum before the shuffle. Nodes
    without a link to another node are left out.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = settled(ordered, "links")
    while not _all_stars(state):
        state = settled(_to_stars(_towards_smallest(state)).distinct(), "links")
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
