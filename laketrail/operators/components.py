"""Connected components of a large graph with DataFrame joins (large-star / small-star).

The alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014), converge in a logarithmic number of rounds for typical
graphs. Each round is two aggregations and two joins over the edge list; edges are stored in
the shared folder every round, in place of those of the round before, so lineage stays short
and a lost executor only recomputes one round. A node of very high degree only skews a join, which adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketrail.staging import Staging


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (hi, lo) with hi > lo, without self-loops or repeats."""
    return (
        edges.select(
            F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
        )
        .where(F.col("hi") != F.col("lo"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    # Each node's smallest neighbour among those below it (its minimum over the closed
    # neighbourhood, when it has one); every larger neighbour is linked to that minimum.
    smallest = e.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("m"))
    linked = e.join(smallest, "lo", "left").select(
        "hi", F.coalesce(F.col("m"), F.col("lo")).alias("lo")
    )
    return linked.where(F.col("hi") != F.col("lo")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    # Each node and its smaller neighbours are linked to the smallest of them.
    smallest = e.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = e.join(smallest, "hi")
    others = joined.select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    own = smallest.select("hi", F.col("m").alias("lo"))
    return others.unionByName(own).where(F.col("hi") != F.col("lo")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node points to exactly one root and no root points anywhere."""
    multi = e.groupBy("hi").count().where(F.col("count") > 1)
    chained = e.join(e.select(F.col("hi").alias("lo")).distinct(), "lo", "left_semi")
    return multi.isEmpty() and chained.isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node (column ``node``) with the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst``. Returns ``node`` and ``component``.
    """
    staging, step = Staging(nodes.sparkSession, "components"), 0
    e = staging.store(_canonical(edges), "edges-0")
    while not _is_star_forest(e):
        step += 1
        e = staging.store(_small_star(_large_star(e)), f"edges-{step}")
        staging.discard(f"edges-{step - 1}")
    labels = e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    return (
        nodes.select("node")
        .distinct()
        .join(labels, "node", "left")
        .select("node", F.coalesce(F.col("component"), F.col("node")).alias("component"))
    )
