"""Connected components of a large graph in few rounds.

Alternates two contractions until nothing changes: every node hands its larger
neighbours to its smallest neighbour, then hands its smaller neighbours to the smallest
of them.  The graph becomes one star per component, centred on the smallest node, in
a number of rounds that grows with the logarithm of the longest path, so a chain of a
thousand nodes needs about ten.  There is no limit on rounds.

A node with very many neighbours is never gathered: each contraction is a grouped
minimum, which combines before the shuffle, and a join, which adaptive execution splits
where it is skewed.  Every round is written to the shared checkpoint folder, so lost
executors cost at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import saved


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node of ``edges``; the component is its smallest node.

    Nodes can be of any orderable type.  Edges with a null end are ignored; an edge from
    a node to itself makes the node its own component.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    ends = saved(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    links, before = ends.where("a != b"), None
    while (now := _fingerprint(links)) != before:
        before = now
        links = saved(_to_smaller(_to_smallest(links)), "links")
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return nodes.join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"),
                           F.expr("bit_xor(xxhash64(b, a, 1))")).first())


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    rest = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return rest.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
