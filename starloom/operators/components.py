"""Connected components of large graphs.

Edges are rewired by alternating star contractions: first every node links its
larger neighbours to its smallest neighbour, then every node links itself and
its smaller neighbours to the smallest of them.  Each pass keeps the components
and shortens paths by about half, so even a long chain settles in a number of
rounds that grows with the logarithm of its length.  Both passes reduce each
node with a map-side combined ``min``, so a node with very many neighbours costs
no more than any other.  Each round's edges are checkpointed to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import shared_dir


def _link_larger(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours, linked to the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("low"))
    return (both.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours, linked to the smallest of these."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    rest = edges.join(low, "u").where(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    return rest.unionByName(low.select("u", F.col("low").alias("v"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that an edge names.

    The component is the smallest node reachable, the node itself included.
    Rows with a null end are ignored; an edge from a node to itself only makes
    the node known.  An empty input gives an empty result.
    """
    shared_dir(edges.sparkSession)
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna().checkpoint()
    current = (pairs.where("a != b")
               .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        current = _link_smaller(_link_larger(current)).checkpoint()
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("u")).distinct()
    return nodes.join(current, "u", "left").select(F.col("u").alias("node"), F.coalesce("v", "u").alias("component"))


def member_components(links: DataFrame, member: str = "member", token: str = "token") -> DataFrame:
    """(member, component) for every member with at least one token; members that
    share a token are linked, and the component is the smallest member reachable."""
    pairs = links.select(F.col(member).alias("m"), F.col(token).alias("t")).dropna()
    first = pairs.groupBy("t").agg(F.min("m").alias("first"))
    found = connected_components(pairs.join(first, "t"), "m", "first")
    return found.select(F.col("node").alias(member), "component")

