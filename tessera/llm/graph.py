"""Connected components of a large graph, with DataFrame joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.operators.sizing import broadcast_if_small


def components(edges: DataFrame) -> DataFrame:
    """Columns node and root, the smallest node reachable, for every node of ``edges`` (a, b: long).

    Each round ties every node's larger neighbours to its smallest neighbour, then its smaller ones.
    The graph turns into stars within a number of rounds that grows with the logarithm of its size.
    """
    # the larger node first; an edge from a node to itself keeps lone nodes
    now = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "graph")
    before = None
    while (state := now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _tied(both, F.col("b") > F.col("a"))
        now = stored(_tied(large, F.lit(True)).distinct(), "graph")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()


def _tied(edges: DataFrame, which) -> DataFrame:
    """For each a: those of its neighbours b that ``which`` selects, and a itself, tied to the smallest of all."""
    least = edges.groupBy(F.col("a").alias("of")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
    tied = edges.where(which).join(broadcast_if_small(least), F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    tied = tied.unionByName(least.select(F.col("of").alias("a"), F.col("least").alias("b")))
    return tied.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
