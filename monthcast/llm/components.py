"""Connected components of a link table, without leaving Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.scratch import dropped, stored


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.least("u", F.min("v")).alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every neighbour above a node on the node's least neighbour."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (
        both.join(_least_neighbour(both), "u")
        .where("v > u")
        .select(F.col("v").alias("u"), F.col("least").alias("v"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its lower neighbours on the least of them."""
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = _least_neighbour(down)
    return (
        down.join(least, "u")
        .select(F.col("v").alias("u"), F.col("least").alias("v"))
        .union(least.select("u", F.col("least").alias("v")))
        .where("u <> v")
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the least node of its component.

    ``links`` has integer columns ``u`` and ``v``; direction, repeats, links
    of a node to itself and links with a null end don't matter. Returns
    ``node`` and ``component``, one row for every node that has a link to
    another. Alternates two star steps that keep the components and shorten
    all paths, until every node hangs on its least one; the number of steps
    grows with the logarithm of the longest path.
    """
    current = stored(links.where("u <> v").select("u", "v").distinct(), "links")
    state = None
    while True:
        following = stored(_small_star(_large_star(current)), "links")
        dropped(current)
        current = following
        seen = current.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if seen == state:
            break
        state = seen
    return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
