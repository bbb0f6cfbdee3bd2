"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of `links` (a, b): root is the smallest node reachable.

    Each round hangs every node's larger neighbours, then its smaller ones, onto the smallest
    neighbour. The links then form stars after about log(n) rounds, whatever the shape of the
    component. Every round is a staged table, so nothing is held by the driver or one executor.
    Repeated links and links from a node to itself change nothing; no links give no rows.
    """
    stars = stage(_ordered(links.select("a", "b")), "components")
    seen = None
    while (state := _digest(stars)) != seen:
        seen = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        stars = _ordered(_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        down = stars.select(F.col("b").alias("a"), F.col("a").alias("b"))  # a is the larger end
        hung = _to_least(down)
        stars = _ordered(
            hung.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
                hung.select("a", F.col("least").alias("b"))
            )
        )
        stars = stage(stars, "components")
    return stars.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
        stars.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    )


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the smaller end in `a`, without links from a node to itself."""
    return (
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )


def _to_least(links: DataFrame) -> DataFrame:
    """Add to each link the smallest of `a` and all the nodes that `a` is linked to."""
    least = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return links.join(least, "a")


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
