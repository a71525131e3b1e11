"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.common import stored


def _priority(node: str, turn: int) -> Column:
    return F.struct(F.xxhash64(node, F.lit(turn)).alias("priority"), F.col(node).alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (two long columns) with the smallest node it is connected to.

    Returns node and component. Each round draws a random priority for every node, moves each node to
    the neighbour that comes first, and keeps the edges between different places. Their number shrinks
    by a constant factor, so the rounds grow with the logarithm of the largest component.
    """
    a, b = edges.columns
    left = stored(edges.select(F.col(a).alias("src"), F.col(b).alias("dst")).where("src <> dst").distinct(), "edges")
    places = None
    turn = 0
    while not left.isEmpty():
        turn += 1
        both = left.union(left.select("dst", "src"))
        moves = both.groupBy("src").agg(F.min(_priority("dst", turn)).alias("first")) \
            .select(F.col("src").alias("at"), F.least(F.col("first"), _priority("src", turn)).getField("node").alias("to"))
        moves = stored(moves, "moves")
        if places is None:
            places = moves.select(F.col("at").alias("node"), F.col("to").alias("at"))
        else:
            places = stored(places.join(moves, "at", "left").select("node", F.coalesce("to", "at").alias("at")), "places")
        left = left.join(moves.withColumnRenamed("at", "src"), "src").select(F.col("to").alias("src"), "dst") \
            .join(moves.withColumnRenamed("at", "dst"), "dst").select("src", F.col("to").alias("dst"))
        left = stored(left.where("src <> dst").distinct(), "edges")
    if places is None:
        return left.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return places.join(places.groupBy("at").agg(F.min("node").alias("component")), "at").select("node", "component")
