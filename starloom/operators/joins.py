"""Joins whose tasks stay small: on keys of which a few hold a large share of the rows, and of very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 16
ROWS_A_TASK = 400_000
BUSY_ROWS = 100_000


def deal_alike(key: str, *tables: DataFrame) -> list[DataFrame]:
    """``tables`` hash-partitioned by ``key`` alike, with about ``ROWS_A_TASK`` rows of them all to a partition.

    The number of partitions is given outright, as adaptive execution goes by compressed bytes: it would merge
    partitions of narrow rows until a task has to hold millions.  Counting reads only the files' footers.
    """
    rows = sum(t.count() for t in tables)
    parts = max(tables[0].sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_A_TASK))
    return [t.repartition(parts, key) for t in tables]


def busy_keys(rows: DataFrame, key: str, at_least: int = BUSY_ROWS) -> DataFrame:
    """Values of ``key`` that ``at_least`` so many rows have: one row for each of these few values."""
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= at_least).select(key)


def spread_join(many: DataFrame, few: DataFrame, key: str, spread_by: str, shares: int = SHARES, busy: DataFrame | None = None) -> DataFrame:
    """``many`` inner joined to ``few`` on ``key``, each key's rows dealt over ``shares`` tasks.

    Rows of ``many`` go to a share by the hash of ``spread_by``, which should vary within a key;
    rows of ``few`` are repeated for each share.  Use it where the input is already partitioned by
    the key, or the key has few values: adaptive execution cannot split such a join.  The number of
    partitions is given outright, as small inputs may have a large result, which one task should not make.

    Where ``few`` is large and most keys have few rows, give the ``busy_keys``: only these are dealt, so that
    the rest of ``few`` is not repeated.
    """
    share = F.pmod(F.xxhash64(spread_by), F.lit(shares)).cast("int")
    last = F.lit(shares - 1)
    if busy is not None:
        marked = F.broadcast(busy.withColumn("_busy", F.lit(True)))
        many, few = many.join(marked, key, "left"), few.join(marked, key, "left")
        share, last = F.when(F.col("_busy"), share).otherwise(0), F.when(F.col("_busy"), last).otherwise(0)
    dealt = many.withColumn("_share", share).drop("_busy")
    repeated = few.withColumn("_share", F.explode(F.sequence(F.lit(0), last))).drop("_busy")
    parts = int(many.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(parts, key, "_share").join(repeated.repartition(parts, key, "_share"), [key, "_share"]).drop("_share")
