"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailwatch.operators.joins import attach_per_key
from trailwatch.operators.lineage import materialize


def _stars(links: DataFrame) -> DataFrame:
    """One round: every node's larger neighbours, then its smaller ones, are linked to the smallest of them."""
    both = links.union(links.select("low", "node")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    larger = attach_per_key(both.where("other > node"), smallest, ["node"]).select(F.col("other").alias("node"), "low")
    larger = materialize(larger.distinct(), "links")
    lowest = larger.groupBy("node").agg(F.min("low").alias("lowest"))
    smaller = attach_per_key(larger, lowest, ["node"]).where("low > lowest").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
    return materialize(smaller.union(lowest.toDF("node", "low")).distinct(), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to, for all nodes in the two
    columns of ``links`` (of one type, in any order).

    Links are redrawn towards the smallest neighbour until nothing changes, which takes a number of
    rounds that grows with the logarithm of the longest chain. A node's links are never collected, so one
    node may have a large share of them."""
    a, b = links.columns
    links = materialize(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(), "links")
    state = lambda df: df.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
    before, now = None, state(links)
    while before != now:
        links = _stars(links)
        before, now = now, state(links)
    return links.toDF("node", "component").union(links.select("low", "low").distinct())
