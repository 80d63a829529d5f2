"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of an edge set: its size and two sums over edge hashes."""
    h = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(h), F.sum(F.shiftright(h, 20))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node that it reaches) for every node of
    ``edges`` that isn't a root itself.

    ``edges`` has two columns of one orderable type; direction, repeats and loops
    don't matter, and edges with a null end are ignored. Each round ties every
    node's larger neighbours to its least one, then its smaller ones, which
    shortens paths by a factor; it ends when nothing changes. Rounds are written to
    the shared folder, and no node's neighbours are ever gathered in one row.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    current = staged(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "edges")
    state = _state(current)
    while True:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        following = staged(small.union(least).distinct(), "edges")
        following_state = _state(following)
        if following_state == state:
            return following.select(F.col("a").alias("node"), F.col("b").alias("root"))
        current, state = following, following_state
