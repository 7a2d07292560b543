"""Comparing all rows of a group without ever gathering a large group in one task.

``paired_blocks`` deals the rows of each group to blocks of bounded size, so that any two
rows of the group meet in at least one block.  A task then walks through its blocks
with ``each_block`` and may find linked rows with ``linked``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def paired_blocks(rows: DataFrame, group: str, identity: Column, most: int, weight: Column | None = None) -> DataFrame:
    """The rows of groups of two and more, with a ``block`` in which they are to be compared.

    A group of at most ``most`` rows (or summed ``weight``) is one block.  A larger one is cut
    into parts by the hash of ``identity``, and each pair of parts is a block, so its rows
    are repeated once for every other part.  Rows arrive hash-partitioned and sorted by block.
    ``part`` tells a row's part, and ``home`` marks one block of each part, to count the pairs inside a part once.
    """
    sizes = (rows.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"), F.sum(weight if weight is not None else F.lit(1)).alias("_weight"))
             .where("_rows > 1")
             .select(group, F.ceil(2 * F.col("_weight") / most).cast("int").alias("_parts")))
    sizes = sizes.withColumn("_parts", F.when(F.col("_parts") > 2, F.col("_parts")).otherwise(1))
    part = F.pmod(F.xxhash64(identity), F.col("_parts")).cast("int")
    others = F.when(F.col("_parts") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("_parts") - 1), F.col("_part")))
    dealt = (rows.join(sizes, group).withColumn("_part", part).withColumn("_other", F.explode(others))
             .withColumn("block", F.xxhash64(group, F.least("_part", "_other"), F.greatest("_part", "_other"))))
    home = F.col("_other") == (F.col("_part") + 1) % F.col("_parts")
    return dealt.withColumn("part", F.col("_part")).withColumn("home", home).drop("_parts", "_part", "_other").repartition("block").sortWithinPartitions("block", group)


def each_block(batches: Iterator[pa.RecordBatch], by: str = "block") -> Iterator[pa.Table]:
    """Consecutive rows with equal ``by``, one table for each value."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(by).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        if held and held[-1].column(by)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts, cuts[1:]):
            held.append(batch.slice(start, end - start))
            if end < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def linked(n: int, similar: Callable[[np.ndarray, np.ndarray], np.ndarray], step: int = 64) -> np.ndarray:
    """For rows 0 to n-1 the first row of each one's linked group.

    ``similar(some, rest)`` tells, for each of ``rest``, whether it is linked with any of
    ``some``.  A row that has joined a group is never compared with later members again.
    """
    group = np.arange(n)
    rest = np.arange(n)
    while len(rest) > 1:
        seed, rest = rest[0], rest[1:]
        waiting = np.array([seed])
        while len(waiting) and len(rest):
            some, waiting = waiting[:step], waiting[step:]
            found = similar(some, rest)
            group[rest[found]] = seed
            waiting = np.concatenate([waiting, rest[found]])
            rest = rest[~found]
    return group


def binary_rows(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """A matrix from a column of equally long binary values."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.frombuffer(b"".join(values.to_pylist()), dtype=dtype).reshape(len(values), -1)
