"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.sources.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node ``a`` that isn't the smallest of its component, the smallest one as
    ``b``. ``edges`` holds pairs ``a``, ``b`` in any direction; pairs with a null count for
    nothing.

    Each round links every node's larger neighbours to its smallest neighbour, then its
    smaller ones (the star method), which needs a number of rounds that grows with the
    logarithm of the longest path. Every round's edges are written to shared storage. A
    node's minimum is written before it is joined back, so that Spark can split the
    partition of a node with very many neighbours.
    """
    edges = written(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges"
    )
    while True:
        state = _state(edges)
        if state["loose"] == 0:
            return edges
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = written(both.groupBy("a").agg(F.min("b").alias("low")), "lowest-neighbour")
        large = (
            both.join(low, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
            .distinct()
        )
        large = written(large, "large-stars")
        low = written(large.groupBy("a").agg(F.min("b").alias("low")), "lowest-neighbour")
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = written(small.where("a > b").distinct(), "small-stars")


def _state(edges: DataFrame) -> dict:
    """How many edges keep the graph from being a set of stars: nodes with two smaller
    neighbours, and centres that have a smaller neighbour themselves."""
    centres = edges.select(F.col("b").alias("a")).distinct()
    twice = edges.groupBy("a").count().where("count > 1")
    return {"loose": twice.unionByName(centres.join(edges, "a", "left_semi").withColumn("count", F.lit(1))).count()}
