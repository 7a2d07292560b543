"""Slash-path hierarchies ('/' is the top, '/3/1/' sits under '/3/').

A node's ancestors are the proper prefixes of its path, one per level, so
expanding each node into its ancestors costs rows proportional to depth - no
self-join of nodes with nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def segments(path: Column) -> Column:
    """The non-empty segments of a slash path."""
    return F.filter(F.split(path, "/"), lambda s: s != F.lit(""))


def level(path: Column) -> Column:
    """Number of non-empty segments: '/' is 0, '/3/' is 1."""
    return F.size(segments(path)).cast("int")


def parent_path(path: Column) -> Column:
    """The path without its last segment; null at the top."""
    return F.when(level(path) == 0, F.lit(None).cast("string")).otherwise(
        F.regexp_replace(path, "[^/]+/$", ""))


def ancestor_paths(path: Column) -> Column:
    """Array of (ancestor, distance) for every proper prefix of ``path``;
    distance 1 is the parent."""
    segs = segments(path)
    n = F.size(segs)

    def prefix(k):
        return F.when(k == 0, F.lit("/")).otherwise(
            F.concat(F.lit("/"), F.array_join(F.slice(segs, 1, k), "/"), F.lit("/")))

    ks = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(ks, lambda k: F.struct(prefix(k).alias("ancestor"), (n - k).alias("distance")))


def descendant_counts(nodes: DataFrame, path_col: str, weight: Column | None = None) -> DataFrame:
    """Per ancestor path: direct (one level down) and all descendants, and the
    sum of ``weight`` over all descendants when given."""
    w = F.lit(0) if weight is None else weight
    expanded = nodes.select(F.inline(ancestor_paths(F.col(path_col))), w.alias("_w"))
    return expanded.groupBy(F.col("ancestor").alias(path_col)).agg(
        F.count(F.when(F.col("distance") == 1, 1)).alias("direct_descendants"),
        F.count(F.lit(1)).alias("all_descendants"),
        F.sum("_w").alias("descendant_weight"),
    )
