"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.tables import saved


def _hang_on_least(pairs: DataFrame) -> DataFrame:
    """Join every (u, v) with the smallest of u and its neighbours, as (u, v, least)."""
    least = pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))
    return pairs.join(least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (u, v) as (node, component); a component is named by its smallest node.

    Two steps alternate until nothing changes: larger neighbours, then smaller
    ones, are attached to the smallest node in reach. Every step is a grouped
    minimum and a join, the number of rounds grows with the logarithm of the
    longest chain, and each round restarts from written files. Nodes without an
    edge do not appear.
    """
    current, before = saved(edges.filter("u <> v").select("u", "v").distinct(), "components"), None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == before:
            break
        before = mark
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hang_on_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u <> v")
        small = _hang_on_least(down)
        current = saved(small.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
                        .filter("u <> v").distinct(), "components")
    return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
