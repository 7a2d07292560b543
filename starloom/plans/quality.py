"""Data-quality reports over the raw sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.checks import orphan_summary, union_all
from starloom.sources import SOURCE_KEYS, SOURCE_REFERENCES, SOURCE_TABLES, Sources


def key_summary(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows, null_key_rows, repeated_key_values, exact_repeat_rows.

    Two chained aggregations: whole rows with their multiplicity, then keys
    with their row and distinct-row counts.  Both combine map-side, so repeated
    rows and hot keys shrink before any shuffle.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = (per_row.groupBy(*keys)
               .agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
               .withColumn("_null", any_null))
    zero = F.lit(0).cast("long")
    return per_key.agg(
        F.coalesce(F.sum("_rows"), zero).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_rows"))), zero).cast("long").alias("null_key_rows"),
        F.count(F.when(~F.col("_null") & (F.col("_rows") > 1), 1)).cast("long").alias("repeated_key_values"),
        F.coalesce(F.sum(F.col("_rows") - F.col("_distinct")), zero).cast("long").alias("exact_repeat_rows"),
    )


def source_key_report(src: Sources) -> DataFrame:
    """Rows, null keys, repeated keys and exact repeats of every source table."""
    return union_all([
        key_summary(src.table(name), list(SOURCE_KEYS[name])).select(F.lit(name).alias("table_name"), "*")
        for name in SOURCE_TABLES
    ])


def source_orphan_report(src: Sources) -> DataFrame:
    """Orphan rows and values of every reference between source tables."""
    parts = []
    for child, column, parent, parent_column in SOURCE_REFERENCES:
        summary = orphan_summary(src.table(child), [column], src.table(parent), [parent_column])
        parts.append(summary.select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                                    F.lit(parent).alias("parent_table"), "orphan_rows", "orphan_values"))
    return union_all(parts)


def source_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows, null keys, repeated key values and exact repeated rows per source."""
    return source_key_report(Sources.read(spark, root))


def source_orphan_check(spark: SparkSession, root: str) -> DataFrame:
    """Child rows and values naming a parent that does not exist, per reference."""
    return source_orphan_report(Sources.read(spark, root))


def ingest_sources(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Validate and store every source as a typed table (see ``starloom.sources``)."""
    from starloom.session import scratch_path
    from starloom.sources import ingest_sources as ingest

    return ingest(spark, root, target_root or scratch_path(spark, "sources"))
