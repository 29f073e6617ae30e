"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vesselflow.operators.sizing import DEFAULT_BROADCAST_ROWS


def components(edges: DataFrame) -> DataFrame:
    """node and root (the smallest node of its component) for every node with an edge
    to another; edges has columns a and b, in any order and repeated at will.

    In each round every node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows. The tree flattens quickly, and no task ever holds all
    neighbours of a node: minima are formed before the shuffle, and joins can be split.
    Once no more edges are left than a broadcast may hold, a single partition takes them
    all, which spares the rounds their shuffles.
    """
    edges = edges.where(F.col("a") != F.col("b"))
    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    seen = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") / 2**32)).first())
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        seen = state
        together = (lambda df: df.coalesce(1)) if state[0] <= DEFAULT_BROADCAST_ROWS else (lambda df: df)
        edges = together(edges)
        both = together(edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("of"), F.least("u", "m").alias("m"))
        larger = edges.join(least, F.col("v") == F.col("of")).select("u", F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("of"), "m")
        smaller = larger.join(smallest, F.col("u") == F.col("of"))
        edges = together(
            smaller.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(smallest.select(F.col("of").alias("u"), F.col("m").alias("v")))
        ).distinct().checkpoint()
