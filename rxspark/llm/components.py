"""Connected components of a graph of any size, by repeated contraction to the smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxspark.llm.store import saved


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)


def _linked(edges: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours of each node to its smallest neighbour: the larger ones, or else the smaller.

    The smallest neighbour is an aggregate that is joined back, so that the neighbours of a
    popular node are spread over tasks.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    near = both.join(least, "a").where("b > a" if upward else "b < a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not upward:
        near = near.unionByName(least.select("a", F.col("low").alias("b")))
    return near.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b``.

    Alternates between linking larger and smaller neighbours until nothing changes, which takes
    a number of passes that grows with the logarithm of the size. Repeated edges and loops are allowed.
    """
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "component-edges")
    state = _state(edges)
    while True:
        edges = saved(_linked(_linked(edges, True), False), "component-edges")
        before, state = state, _state(edges)
        if before == state:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
