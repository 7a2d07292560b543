"""Influence in a weighted graph: a node counts for as much as the nodes that point to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import deal_alike
from starloom.session import shared_dir


def influence(edges: DataFrame, source: str, target: str, weight: str, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """(node, score) for every node of an edge; the scores sum to 1 (PageRank).

    Each source hands its score on to its targets in proportion to the positive weights; of all that is handed on, ``damping`` arrives,
    and the rest goes to all nodes equally, as does what nodes without targets have.  Edges of a pair must be
    merged before.  Every score is within ``tolerance`` of its true value, relatively.

    What goes to all nodes equally only scales the scores, so it is left out until the end: scores are
    one for each node, plus what travels along the edges, round by round, until what still travels cannot matter.
    The edges stay dealt by their source, and each round's scores are dealt to them: no table is sent to every executor.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    links = edges.select(F.col(source).alias("u"), F.col(target).alias("v"), F.col(weight).cast("double").alias("w"))
    totals = links.groupBy("u").agg(F.sum("w").alias("total"))
    links = links.join(totals.hint("merge"), "u").select("u", "v", (F.col("w") / F.col("total") * damping).alias("part")).checkpoint()
    arriving = links.select(F.explode(F.array("u", "v")).alias("node")).distinct().withColumn("score", F.lit(1.0)).checkpoint()
    rounds = [arriving]
    links = deal_alike("u", links)[0].sortWithinPartitions("u").persist()
    parts = links.rdd.getNumPartitions()
    while True:
        arriving = (links.join(arriving.repartition(parts, "node").hint("merge"), F.col("u") == F.col("node")).groupBy("v").agg(F.sum(F.col("part") * F.col("score")).alias("score"))
                    .withColumnRenamed("v", "node").checkpoint())
        # Each round moves at most ``damping`` of the last one, and every node's own score is at least one.
        left = arriving.agg(F.sum("score")).first()[0] or 0.0
        rounds.append(arriving)
        if left / (1 - damping) <= tolerance:
            break
    links.unpersist()
    scores = rounds[0]
    for more in rounds[1:]:
        scores = scores.unionByName(more)
    scores = scores.groupBy("node").agg(F.sum("score").alias("score")).checkpoint()
    whole = scores.agg(F.sum("score")).first()[0]
    return scores.select("node", (F.col("score") / F.lit(whole)).alias("score"))
