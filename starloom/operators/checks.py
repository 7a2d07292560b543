"""Integrity checks as distributed jobs: keys, references and string widths.

Parquet has no constraints, so what a database enforces on insert is measured
here and a loader refuses to write a table that fails.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _any_null(cols: Sequence[str]):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _all_set(cols: Sequence[str]):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def primary_key_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: null_key_rows, repeated_keys (distinct non-null keys on 2+ rows),
    rows_in_repeats and rows.  Counting per key is map-side combined, so a hot key
    costs no more than any other."""
    keys = list(keys)
    per_key = (df.select(*keys, _any_null(keys).alias("_null"))
               .groupBy(*keys, "_null").agg(F.count(F.lit(1)).alias("_n")))
    repeated = ~F.col("_null") & (F.col("_n") > 1)
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("long").alias("null_key_rows"),
        F.count(F.when(repeated, 1)).cast("long").alias("repeated_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("_n"))), F.lit(0)).cast("long").alias("rows_in_repeats"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
    )


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The offending keys themselves, with how many rows carry each."""
    keys = list(keys)
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where((F.col("rows") > 1) | _any_null(keys)))


def orphan_summary(child: DataFrame, child_cols: Sequence[str], parent: DataFrame,
                   parent_cols: Sequence[str], copies: str | None = None) -> DataFrame:
    """One row: orphan_rows and orphan_values of a reference child -> parent.

    Rows with any null part are exempt.  A row of ``child`` counts as often as its column ``copies`` says, if given.  Both
    tables' values are counted in one aggregation (map-side combined), so that neither is sorted and a hot value cannot skew it.
    """
    child_cols, parent_cols = list(child_cols), list(parent_cols)
    renamed = [F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)]
    named = child.select(*child_cols, (F.col(copies) if copies else F.lit(1)).cast("long").alias("_n"), F.lit(False).alias("_known"))
    known = parent.select(*renamed, F.lit(0).cast("long").alias("_n"), F.lit(True).alias("_known"))
    missing = (named.unionByName(known).where(_all_set(child_cols))
               .groupBy(*child_cols).agg(F.sum("_n").alias("_n"), F.max("_known").alias("_known"))
               .where(~F.col("_known")))
    return missing.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count(F.lit(1)).cast("long").alias("orphan_values"),
    )


def width_violations(df: DataFrame, column: str, width: int) -> DataFrame:
    """One row: violating_rows = values longer than ``width`` characters once
    trailing spaces are removed.  Nulls never violate."""
    too_long = F.char_length(F.rtrim(F.col(column))) > F.lit(width)
    return df.agg(F.count(F.when(too_long, 1)).cast("long").alias("violating_rows"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union of frames with the same columns, by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
