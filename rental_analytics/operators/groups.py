"""Connected groups over links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rental_analytics.session import checkpointed


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``first``, the smallest node it is connected with, for every
    node of ``links`` (``a``, ``b``: of any type with an order).

    Each round, nodes point to the smallest node that they or their neighbours
    point to, and then to where that one points, so that long chains shrink by
    half.  A round is three shuffles; no group is ever gathered in one task.
    """
    edges = checkpointed(links.select("a", "b").union(links.select("b", "a")).distinct())
    state = checkpointed(edges.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("first")))
    while True:
        seen = edges.join(state.select(F.col("node").alias("b"), "first"), "b").groupBy("a").agg(F.min("first").alias("near"))
        nearer = state.join(seen, F.col("node") == F.col("a")).select("node", F.col("first").alias("old"), F.least("first", "near").alias("via"))
        jump = state.select(F.col("node").alias("via"), F.col("first").alias("far"))
        moved = checkpointed(nearer.join(jump, "via").select("node", "old", F.least("via", "far").alias("first")))
        state = moved.select("node", "first")
        if moved.filter("first <> old").isEmpty():
            return state
