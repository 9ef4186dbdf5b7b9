"""Connected components of a graph of links, as Spark joins and aggregations.

Alternates the two steps of Kiveris et al., "Connected Components in MapReduce and Beyond": every
node passes its smallest neighbour to its larger neighbours, then to its smaller ones. Links turn
into stars around each component's smallest node within a few rounds, whatever their shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera import session


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, which cuts its lineage."""
    path = session.work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """For each node, link its larger (or smaller) neighbours and itself to its smallest neighbour."""
    near = links if not larger else links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = near.join(smallest, "a").where(F.col("b") > F.col("a") if larger else F.lit(True))
    own = smallest.select("a", "m")
    return (moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(own)
            .where(F.col("a") != F.col("b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``).

    Links have no direction; repeats, loops and links with a null end count for nothing. Nodes
    that are their own component's smallest, like nodes without links, are not listed.
    """
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where(F.col("a") != F.col("b")).distinct())
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = stored(_to_smallest(_to_smallest(links, larger=True), larger=False), "links")
