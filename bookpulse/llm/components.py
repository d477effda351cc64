"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.common import RunFolder


def connected_components(edges: DataFrame, run: RunFolder) -> DataFrame:
    """(node, root) for every node of ``edges`` (``a``, ``b``) that isn't a root itself.

    The root is the smallest node of the component.  Each round ties every
    node's larger neighbours to its smallest one, then its smaller neighbours;
    the edges never outgrow the input, and the rounds grow with the logarithm
    of the longest path.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    edges = edges.where("a <> b").select(larger.alias("a"), smaller.alias("b")).distinct()
    edges, before, turn = run.save(edges, "edges-0"), None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).collect()[0]
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, turn = state, turn + 1
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        far = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = far.groupBy("a").agg(F.min("b").alias("m"))
        near = far.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = run.save(least.select("a", F.col("m").alias("b")).union(near).distinct(), f"edges-{turn}")
        run.drop(f"edges-{turn - 1}")
