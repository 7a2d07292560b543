"""Dense surrogate keys and global ranks without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition plans as
``Exchange SinglePartition``: every row passes through one task.  Here:

1. Exact copies are counted (map-side combined) and re-expanded with a copy
   index, large groups in chunks spread by hash, so every row gets a unique,
   deterministic tag: (hash of the row, copy index).
2. Rows are range-partitioned and sorted by the ordering plus that tag.  The
   tag breaks ties, so rows that tie on the ordering - even a large group of
   exact copies - spread over several range partitions instead of one, and a
   task retried after an executor loss places every row exactly as before.
3. The sorted rows are materialised with a reliable checkpoint (range bounds
   are sampled, so a second evaluation could cut elsewhere), and each
   partition's positions are offset by the row counts of the partitions
   before it.  Only per-partition counts - one row per partition - are
   combined centrally.
4. Ranks give every row the number of the first row with its ordering value:
   one aggregation per distinct value, joined back (adaptive skew handling
   splits a hot value).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import shared_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits
COPY_CHUNK = 100_000  # copies of one row expanded by one task at most

_DIRECTIONS = {
    "asc": Column.asc, "desc": Column.desc,
    "asc_nulls_first": Column.asc_nulls_first, "asc_nulls_last": Column.asc_nulls_last,
    "desc_nulls_first": Column.desc_nulls_first, "desc_nulls_last": Column.desc_nulls_last,
}

OrderItem = str | tuple[str, str]


def _parse(order_by: Sequence[OrderItem]) -> list[tuple[str, str]]:
    items = []
    for item in order_by:
        name, direction = (item, "asc") if isinstance(item, str) else item
        if direction not in _DIRECTIONS:
            raise ValueError(f"unknown sort direction {direction}")
        items.append((name, direction))
    return items


def number_rows(df: DataFrame, order_by: Sequence[OrderItem], name: str,
                method: str = "row_number", start: int = 1) -> DataFrame:
    """Add ``name`` numbering the rows by ``order_by``.

    ``order_by`` lists column names, ascending, or ``(column, direction)`` with
    a direction such as ``"desc"`` or ``"asc_nulls_first"``.  With
    ``method="row_number"`` the keys are dense, start..start+N-1, ties in any
    order; with ``method="rank"`` tied rows share the number of the first of
    them and the next number is skipped, like SQL ``RANK()``.  Results do not
    depend on the partitioning of ``df``.
    """
    if method not in ("row_number", "rank"):
        raise ValueError(f"unknown numbering method {method}")
    shared_dir(df.sparkSession)
    items = _parse(order_by)
    columns = df.columns
    sort = [_DIRECTIONS[d](F.col(c)) for c, d in items]

    copies = with_copy_index(df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_nr_c")), columns)
    spread = F.xxhash64(*[F.col(c) for c in columns])
    staged = copies.orderBy(*sort, spread, "_nr_i").drop("_nr_i").checkpoint(eager=True)

    tagged = staged.withColumn("_nr_id", F.monotonically_increasing_id())
    tagged = tagged.select(
        "*",
        F.shiftright("_nr_id", _POS_BITS).alias("_nr_part"),
        F.col("_nr_id").bitwiseAND(F.lit((1 << _POS_BITS) - 1)).alias("_nr_pos"),
    )
    counts = tagged.groupBy("_nr_part").agg(F.count(F.lit(1)).alias("_nr_n"))
    # One row per partition: a bounded table, safe to order centrally and broadcast.
    earlier = Window.orderBy("_nr_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_nr_part", F.coalesce(F.sum("_nr_n").over(earlier), F.lit(0)).alias("_nr_off"))
    numbered = (tagged.join(F.broadcast(offsets), "_nr_part")
                .select(*columns, (F.col("_nr_off") + F.col("_nr_pos") + F.lit(start)).alias(name)))

    if method == "rank":
        keys = {c: f"_nr_key{i}" for i, (c, _) in enumerate(items)}
        firsts = (numbered.groupBy(*[F.col(c).alias(k) for c, k in keys.items()])
                  .agg(F.min(name).alias("_nr_rank")))
        condition = [F.col(c).eqNullSafe(F.col(k)) for c, k in keys.items()]
        numbered = numbered.join(firsts, condition).select(*columns, F.col("_nr_rank").alias(name))
    return numbered.withColumn(name, F.col(name).cast("long"))


def with_copy_index(counted: DataFrame, columns: list[str]) -> DataFrame:
    """Expand rows carrying a copy count ``_nr_c`` into that many rows with a
    copy index ``_nr_i``.

    Copies are cut into chunks of ``COPY_CHUNK`` that are hash-partitioned before
    expanding, so no task produces more than a chunk of a hot row.  Everything
    here is a deterministic function of the input rows.
    """
    chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_nr_c") - 1) / F.lit(COPY_CHUNK)).cast("long")))
    return (counted.select(*columns, "_nr_c", chunk.alias("_nr_chunk"))
            .repartition(*columns, "_nr_chunk")
            .select(*columns, F.explode(F.sequence(
                F.col("_nr_chunk") * COPY_CHUNK,
                F.least(F.col("_nr_c"), (F.col("_nr_chunk") + 1) * COPY_CHUNK) - 1)).alias("_nr_i")))
