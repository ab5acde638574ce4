"""Connected components of an edge table, computed with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.session import write_shared


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) of every node of ``edges`` (a, b).

    Alternates the large-star and small-star steps: each hangs a node's
    neighbours on the smallest node it knows, so paths of any length collapse
    in a number of rounds that grows with their logarithm.  A round sends one
    row per edge; hubs are aggregated before the shuffle and joined back.
    """
    links = write_shared(_distinct(edges.where("a <> b")), "links")
    state = _fingerprint(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = write_shared(_distinct(_hang(both, F.col("b") > F.col("a"))), "links")
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        links = write_shared(_distinct(_hang(down, F.lit(True), with_self=True)), "links")
        before, state = state, _fingerprint(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b"), F.col("b")).distinct()
            )


def _hang(links: DataFrame, moved, with_self: bool = False) -> DataFrame:
    """Link each neighbour b of a node a that is ``moved`` to the smallest of a and its neighbours."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    smallest = smallest.where("least <= a")
    out = links.join(smallest, "a").where(moved).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return out.union(smallest.select("a", F.col("least").alias("b"))) if with_self else out


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
