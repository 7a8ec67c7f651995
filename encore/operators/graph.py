"""Connected components over an edge list, as repeated contraction joins.

In each round every node picks, among itself and its neighbours, the node with
the smallest hash of that round, and the edges are rewritten to the picked
nodes.  Edges inside a picked group vanish and a constant share of the nodes
goes in every round, so any graph, long chains included, ends after a number of
rounds that grows with the logarithm of its size.  Edges and labels are written
to the shared folder after each round: plans never grow and a lost executor
costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import materialize


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Return (node, component) where component is the smallest node of the
    node's connected component.  Only nodes that appear in an edge to another
    node are returned; edges with a NULL end are ignored."""
    links = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a != b")
    links = materialize(_both_ways(links), "cc-edges")
    labels = None
    turn = 0
    while not links.isEmpty():
        picked = links.groupBy("a").agg(F.min_by("b", F.xxhash64("b", F.lit(turn))).alias("near")) \
            .select(F.col("a").alias("node"),
                    F.when(F.xxhash64("near", F.lit(turn)) < F.xxhash64("a", F.lit(turn)), F.col("near"))
                    .otherwise(F.col("a")).alias("label"))
        picked = materialize(picked, "cc-picked")
        if labels is None:
            labels = picked
        else:
            labels = materialize(
                labels.join(picked.select(F.col("node").alias("label"), F.col("label").alias("next")),
                            "label", "left")
                .select("node", F.coalesce("next", "label").alias("label")), "cc-labels")
        a = picked.select(F.col("node").alias("a"), F.col("label").alias("to_a"))
        b = picked.select(F.col("node").alias("b"), F.col("label").alias("to_b"))
        links = links.where("a < b").join(a, "a").join(b, "b") \
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a != b")
        links = materialize(_both_ways(links), "cc-edges")
        turn += 1
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")


def _both_ways(links: DataFrame) -> DataFrame:
    """Every link once in each direction."""
    once = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return once.select(F.explode(F.array(F.struct("a", "b"),
                                         F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                       .alias("link")).select("link.a", "link.b")
