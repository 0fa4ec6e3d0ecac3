"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.scratch import Scratch


def _towards_minimum(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Link each ``b`` of a node ``a``, and the node itself, to the smallest id among them.

    The smallest ids are stored, so that the join can split the links of a node that has very many.
    """
    least = scratch.table(pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low")))
    return pairs.join(least, "a")


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest id reachable from each linked id, as rows ``(id, component_id)``.

    ``links`` has two id columns ``a`` and ``b``; order, repeats and self links do
    not matter, nulls are ignored, and ids without a link to another are absent.
    Large-star and small-star steps alternate until the links no longer change:
    each round is two aggregations and joins over the links, so no component is
    ever gathered in one task.
    """
    links = scratch.table(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_minimum(both, scratch).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        small = _towards_minimum(large, scratch)
        small = (small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(small.select("a", F.col("low").alias("b")))
                 .where("a <> b").distinct())
        after = scratch.table(small)
        # Equal sums over both ids and an equal count mean that no link has moved.
        state = after.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        scratch.drop(links)
        links = after
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        before = state
