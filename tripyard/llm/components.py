"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.tables import saved, spread_join


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Alternates large-star and small-star steps: each links a node's neighbours to the smallest
    node it knows, until every component is one star. The number of steps grows with the
    logarithm of the component size. Both steps aggregate minima before they shuffle, and each
    step's edges are saved, so a lost executor costs one step at most. Self-loops are ignored;
    no edges give no rows.
    """
    edges = saved(_directed(edges), "components")
    before = None
    while True:
        edges = saved(_small_star(_large_star(edges)), "components")
        # The edge set is a star forest once a further round leaves it as it is.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)


def _directed(edges: DataFrame) -> DataFrame:
    """Each edge once, from its greater node ``a`` to its smaller node ``b``."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's greater neighbours to the smallest node next to it (or itself)."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    # For an edge a > b, a is a greater neighbour of b: it links to b's smallest neighbour, or to b.
    return (
        spread_join(edges, smallest.select(F.col("a").alias("b"), "m"), ["b"], F.col("a"))
        .select("a", F.coalesce("m", "b").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node's smaller neighbours, and itself, to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    linked = edges.join(smallest, "a")
    return linked.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").unionAll(smallest.toDF("a", "b")).distinct()
