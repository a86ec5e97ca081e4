"""Connected components of a graph, by star contraction over DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsmith.operators.joins import lookup_join
from partsmith.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected to, of a graph with the edges (``a``, ``b``).

    Each round links every node's larger neighbours to its smallest neighbour, and
    then its smaller neighbours to the smallest of them, until nothing changes: each
    component is then one star.  The number of edges never grows, and a node with many
    neighbours only passes on their minimum, which is computed before the shuffle.
    The links of such a node are spread over tasks when they look this minimum up.
    Nodes without an edge to another node, and edges with a null end, are left out.
    """
    checkpoint_dir(edges.sparkSession)
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        links = _small_star(_large_star(links)).checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    # ``b`` is a smaller neighbour of ``a``, so only ``a`` can have a smaller one than itself.
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
    moved = lookup_join(links, smallest, "b", "node").select("a", F.coalesce("low", "b").alias("b"))
    return moved.distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
    moved = lookup_join(links, smallest, "a", "node").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
    return moved.select("x.a", "x.b").where("a != b").distinct()
