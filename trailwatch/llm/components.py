"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailwatch.operators.lineage import materialize


def connected_components(links: DataFrame, rows: int | None = None) -> DataFrame:
    """The smallest node reachable from each linked node: (node, component).

    ``links`` has the long columns ``a`` and ``b``. Rounds of large-star and small-star
    steps re-hang every node under its smallest neighbour until each component is one star.
    The links of a node are never gathered: its smallest neighbour is an aggregate that
    joins back. Each round is stored, so a lost executor costs a re-read; ``rows``, about how many
    links there are, keeps the number of its files in proportion."""

    def under_smallest(pairs, smallest):
        hung = pairs.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return hung.union(smallest.select("a", F.col("least").alias("b"))).where("a <> b").distinct()

    state, edges = None, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = under_smallest(both.where("b > a"), both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")))
        large = materialize(large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "components", rows)
        edges = materialize(under_smallest(large, large.groupBy("a").agg(F.min("b").alias("least"))), "components", rows)
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
