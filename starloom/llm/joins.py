"""Joins with tables that are usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sent_if_small(table: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``most_rows`` rows; else as it is, for a shuffled join.

    Give a checkpointed table of short rows: its rows are counted here.
    """
    return F.broadcast(table) if table.limit(most_rows + 1).count() <= most_rows else table
