"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import checkpointed


def connected(links: DataFrame) -> DataFrame:
    """Rows of member and component (its smallest member), for every end of a link with columns a and b.

    Each round hangs every node and its neighbours on their smallest neighbour, first
    from the smaller side and then from the larger. Rounds grow with the logarithm of
    the longest path; a node with very many links costs one row for each of them.
    """
    edges = checkpointed(links.where("a <> b").selectExpr("greatest(a, b) AS u", "least(a, b) AS v").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.selectExpr("v AS u", "u AS v"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).selectExpr("u AS w", "least(u, m) AS m")
        large = both.where("v > u").join(least, F.col("u") == F.col("w")).selectExpr("v AS u", "m AS v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m")).selectExpr("u AS w", "m")
        hung = large.join(least, F.col("u") == F.col("w")).where("v <> m").selectExpr("v AS u", "m AS v")
        edges = checkpointed(hung.unionByName(least.selectExpr("w AS u", "m AS v")).distinct())
    return edges.selectExpr("u AS member", "v AS component").unionByName(edges.selectExpr("v AS member", "v AS component").distinct())
