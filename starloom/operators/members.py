"""Cube browsing over a denormalised fact.

A browse query that crosses attribute levels of one dimension returns only the
combinations that exist, so it is a distinct projection of the fact, never a
Cartesian product of members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attribute_members(fact: DataFrame, attribute: str) -> DataFrame:
    """All values of one attribute (no 'All' member)."""
    return fact.select(attribute).distinct()


def attribute_tuples(fact: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Existing combinations of the attributes; null equals null and stays null."""
    return fact.select(*attributes).distinct()


def non_empty_tuples(fact: DataFrame, attributes: Sequence[str], measure: str | None = None) -> DataFrame:
    """Existing combinations, dropping those whose measure is empty when a
    measure is given.  Without a measure every existing tuple is non-empty."""
    if measure is not None:
        fact = fact.where(F.col(measure).isNotNull())
    return attribute_tuples(fact, attributes)


def caption(c: Column) -> Column:
    """The member caption: the value as text (integers in plain decimal)."""
    return c.cast("string")


def member_properties(tuples: DataFrame, dimension: str, row_key: str,
                      attributes: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per reported row and attribute with its caption and unique name.

    ``attributes`` pairs the display name of each attribute with its column.
    The unique name is ``[dimension].[attribute].&[caption]``, with an empty
    caption for null.  Unpivoting is a generator over a fixed list, not a join.
    """
    entries = F.array(*[
        F.struct(F.lit(label).alias("attribute"), caption(F.col(column)).alias("member_caption"))
        for label, column in attributes
    ])
    exploded = tuples.select(F.col(row_key), F.inline(entries))
    unique = F.concat(F.lit(f"[{dimension}].["), F.col("attribute"), F.lit("].&["),
                      F.coalesce(F.col("member_caption"), F.lit("")), F.lit("]"))
    return exploded.select(row_key, "attribute", "member_caption", unique.alias("member_unique_name"))
