"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for edges ``(a, b)`` of longs.

    Each round hangs the larger neighbours of every node under its smallest one, then does the
    same with the smaller neighbours, so paths shrink to stars in few rounds.  A node's smallest
    neighbour comes from an aggregate that combines before the shuffle, and the joins read stored
    tables, so a hub with very many links can be split over tasks.  Roots have no row.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(links)
    while True:
        both = stored(links.union(links.select("b", "a")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))
        hung = stored(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = stored(hung.groupBy("a").agg(F.min("b").alias("m")))
        rest = hung.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(least.select("a", F.col("m").alias("b")).union(rest).distinct())
        before, state = state, _state(links)
        if before == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(links: DataFrame) -> tuple:
    """The number of links and a checksum of them."""
    mixed = F.sum(F.shiftright(F.xxhash64("a", "b"), 24))
    return tuple(links.agg(F.count("*"), mixed).first())
