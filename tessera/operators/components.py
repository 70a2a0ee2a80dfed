"""Connected components of a graph given as a table of edges.

Alternates two local steps until nothing changes: every node passes its smallest
neighbour on to its larger neighbours, then to its smaller ones.  The graph
shrinks to one star per component in a number of rounds that grows with the
logarithm of its longest chain, and no step gathers a node's neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def _to_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(smallest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_smaller(edges: DataFrame) -> DataFrame:
    """``edges`` lead from the larger to the smaller node."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    passed = edges.join(smallest, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return passed.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is connected with, as (node, component).

    ``edges`` has two columns of one comparable type, in either direction.  Edges
    with a null and nodes linked only to themselves are left out.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    first, second = (F.col(f"`{c}`") for c in edges.columns)
    current = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    current = current.filter(first.isNotNull() & second.isNotNull() & (first != second)).distinct().checkpoint()
    before = None
    while True:
        state = tuple(current.select(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        current = _to_smaller(_to_larger(current)).checkpoint()
