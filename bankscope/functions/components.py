"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankscope.session import shared_dir


def _oriented(links: DataFrame) -> DataFrame:
    """Distinct links with the larger end in ``u``; loops and links with a null end go."""
    return links.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _digest(links: DataFrame) -> tuple:
    """Equal for equal sets of links, whatever their order."""
    h = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(h)).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Each linked id (``id``) with the smallest id it reaches (``component``).

    Every round first points the larger neighbours of each id to its smallest neighbour, then the
    id and its smaller neighbours to the smallest of them. Both steps keep the components and
    shorten paths, so that a chain of n ids takes about log n rounds; the loop ends only when no link
    changes. Rounds are checkpointed in the shared folder. Ids without links are not returned.
    """
    shared_dir(links.sparkSession)  # sets the checkpoint folder from the session
    edges = _oriented(links.select(F.col(left).alias("u"), F.col(right).alias("v"))).checkpoint()
    before = _digest(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outward = _oriented(edges.select(F.col("v").alias("u"), F.col("u").alias("w")).join(smallest, "u")
                            .select(F.col("w").alias("u"), F.col("m").alias("v")))
        lowest = outward.groupBy("u").agg(F.min("v").alias("m"))
        inward = outward.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = _oriented(inward.union(lowest.select("u", F.col("m").alias("v")))).checkpoint()
        now = _digest(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
