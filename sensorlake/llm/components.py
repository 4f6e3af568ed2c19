"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import written


def _least_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("least"))


def _rehang(links: DataFrame) -> DataFrame:
    """Hang the larger neighbours of every node on the least node next to it (or on itself)."""
    both = links.union(links.select("other", "node"))
    least = _least_neighbours(both).select("node", F.least("node", "least").alias("least"))
    larger = both.where("other > node").join(least, "node")
    return larger.select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()


def _flatten(links: DataFrame) -> DataFrame:
    """Link every node, and its other smaller neighbours, to its least neighbour."""
    least = _least_neighbours(links)
    rest = links.join(least, "node").where("other > least").select(F.col("other").alias("node"), "least")
    return rest.union(least).select("node", F.col("least").alias("other")).distinct()


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every linked node; ``component`` is the least node it can reach.

    Alternates two steps that turn each component into a star around its
    least node, in a number of passes that grows with the logarithm of the
    component's size. Each pass is a grouped minimum and a join on the node,
    so a node with very many links is pre-aggregated and its join can be
    split. Links with a null end and links of a node to itself are ignored;
    an empty table gives an empty result.
    """
    ends = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    links = written(ends.where("node > other").distinct(), "component-links")
    sign = F.struct(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)")))
    seen = links.agg(sign).first()
    while True:
        links = written(_flatten(_rehang(links)), "component-links")
        now = links.agg(sign).first()
        if now == seen:
            return links.select("node", F.col("other").alias("component"))
        seen = now
