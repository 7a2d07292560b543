"""Creating, checking and loading the warehouse tables.

A load stages every table once (the write cuts lineage and fixes the surrogate
keys; of a fact that grows with the product of its parts, only the parts), runs the key, reference and width checks over the staged rows, and then
publishes only the tables that pass.  A failing table keeps its previous
content.  Publishing renames the staged folder into place, so readers see either
the previous table or the new one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from starloom.operators.checks import orphan_summary, primary_key_summary, union_all, width_violations
from starloom.operators.crossed import COPIES, Crossed
from starloom.plans import dimensions, facts
from starloom.plans.facts import Dimensions
from starloom.plans.specs import DIMENSION_NAMES, FACT_NAMES, TABLES, TableSpec, conform
from starloom.session import publish, remove_own_folder, scratch_path
from starloom.sources import Sources

TABLE_ORDER = DIMENSION_NAMES + FACT_NAMES

# Independent tables are written by concurrent Spark jobs; small jobs then
# overlap instead of queueing, and large ones share the cluster's slots.
CONCURRENT_JOBS = 4


def _run_all(tasks: Iterable[Callable[[], object]]) -> list:
    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_path(warehouse_root: str, name: str) -> str:
    """Folder of one warehouse table under the warehouse root."""
    return f"{warehouse_root.rstrip('/')}/{name}"


def create_table(spark: SparkSession, warehouse_root: str, name: str) -> bool:
    """Create one empty table with its declared columns; False if it exists."""
    path = table_path(warehouse_root, name)
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        return False
    spark.createDataFrame([], TABLES[name].schema).write.parquet(path)
    return True


def read_table(spark: SparkSession, warehouse_root: str, name: str) -> DataFrame:
    """Read a stored warehouse table with its declared schema."""
    return spark.read.schema(TABLES[name].schema).parquet(table_path(warehouse_root, name))


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` beside ``path``, put it there by renaming, and return the stored rows."""
    staged = f"{path.rstrip('/')}-staged-{uuid.uuid4().hex}"
    try:
        df.write.parquet(staged)
        publish(df.sparkSession, staged, path)
    finally:
        remove_own_folder(df.sparkSession, staged)
    return df.sparkSession.read.parquet(path)


def create_warehouse_schema(spark: SparkSession, source_root: str, warehouse_root: str | None = None) -> DataFrame:
    """Create the fourteen empty tables with their declared columns and types
    under ``warehouse_root`` (a new folder under the shared folder if not
    given), after checking that every source under ``source_root`` can be read
    with its declared schema.

    Existing tables are left alone.  Returns the declared layout: one row per
    column with its type, character width and key membership.
    """
    from starloom.sources.readers import source_path, validate_source
    from starloom.sources.schemas import SOURCE_TABLES

    for name in SOURCE_TABLES:
        validate_source(spark, source_path(source_root, name), name)
    warehouse_root = warehouse_root or scratch_path(spark, "warehouse")
    _run_all(lambda name=name: create_table(spark, warehouse_root, name) for name in TABLE_ORDER)
    layout = []
    for name in TABLE_ORDER:
        spec = TABLES[name]
        for position, column in enumerate(spec.columns, start=1):
            layout.append((name, position, column.name, column.dtype.simpleString(), column.width,
                           column.name in spec.key))
    schema = StructType([
        StructField("table_name", StringType()), StructField("position", IntegerType()),
        StructField("column_name", StringType()), StructField("data_type", StringType()),
        StructField("width", IntegerType()), StructField("is_key", BooleanType()),
    ])
    return spark.createDataFrame(layout, schema)


def build_tables(src: Sources) -> dict[str, DataFrame]:
    """All fourteen tables as lazy DataFrames over the sources."""
    d = Dimensions(src)
    tables = {name: d[name] for name in DIMENSION_NAMES}
    for name in FACT_NAMES:
        tables[name] = facts.BUILDERS[name](d)
    return tables


def stage_tables(src: Sources, staging_root: str, cluster: bool = True,
                 fact_columns: Callable[[TableSpec], Iterable[str]] | None = None) -> dict[str, DataFrame | Crossed]:
    """Write every table once under ``staging_root`` and read it back; of a crossed fact, its parts.

    ``fact_columns`` names the columns of a fact that are wanted, so that the others are never computed; by default all.
    A fact without any is left out.

    Dimensions are staged first; facts are built from the staged dimension
    rows, so each dimension is computed a single time.  Rows are sorted by the
    table's key within each partition (no shuffle) when ``cluster`` is set,
    which keeps Parquet min/max statistics tight for later lookups by key.
    """
    spark = src.spark
    staged: dict[str, DataFrame | Crossed] = {}

    def stage(name: str, build: Callable[[], DataFrame]) -> Callable[[], None]:
        def task() -> None:
            path = f"{staging_root}/{name}"
            rows = build()
            if cluster:
                rows = rows.sortWithinPartitions(*TABLES[name].key)
            rows.write.mode("overwrite").parquet(path)
            staged[name] = spark.read.schema(StructType([f for f in TABLES[name].schema if f.name in rows.columns])).parquet(path)
        return task

    def stage_parts(name: str) -> Callable[[], None]:
        def task() -> None:
            crossed = facts.CROSSED[name](d)
            path = f"{staging_root}/{name}-parts"
            crossed.left.write.mode("overwrite").parquet(path)
            staged[name] = replace(crossed, left=spark.read.schema(crossed.left.schema).parquet(path))
        return task

    def fact(name: str) -> DataFrame:
        rows = facts.BUILDERS[name](d)
        return rows.select(*dict.fromkeys(fact_columns(TABLES[name]))) if fact_columns else rows

    _run_all(stage(name, lambda name=name: dimensions.BUILDERS[name](src)) for name in DIMENSION_NAMES)
    d = Dimensions(src, frames=dict(staged))
    wanted = [name for name in FACT_NAMES if fact_columns is None or list(fact_columns(TABLES[name]))]
    _run_all(stage_parts(name) if name in facts.CROSSED else stage(name, lambda name=name: fact(name)) for name in wanted)
    return staged


def primary_key_report(tables: Mapping[str, DataFrame | Crossed], with_rows: bool = False) -> DataFrame:
    """Per table: null_key_rows, repeated_keys, rows_in_repeats (and the row
    count with ``with_rows``)."""
    def summary(table: DataFrame | Crossed, key: Iterable[str]) -> DataFrame:
        return table.key_summary(key) if isinstance(table, Crossed) else primary_key_summary(table, key)

    report = union_all([
        summary(tables[name], TABLES[name].key).select(F.lit(name).alias("table_name"), "*")
        for name in TABLE_ORDER if name in tables
    ])
    return report if with_rows else report.drop("rows")


def _counted(table: DataFrame | Crossed, columns: Iterable[str]) -> DataFrame:
    """Rows with ``columns`` and ``COPIES``, how many of the table's rows each stands for."""
    return table.having(columns) if isinstance(table, Crossed) else table.withColumn(COPIES, F.lit(1))


def foreign_key_report(tables: Mapping[str, DataFrame | Crossed]) -> DataFrame:
    """Per declared reference of a fact: orphan_rows."""
    parts = []
    for name in FACT_NAMES:
        if name not in tables:
            continue
        for ref in TABLES[name].references:
            summary = orphan_summary(_counted(tables[name], ref.columns), ref.columns, tables[ref.parent], ref.parent_columns, COPIES)
            parts.append(summary.select(F.lit(name).alias("child_table"),
                                        F.lit(",".join(ref.columns)).alias("child_columns"),
                                        F.lit(ref.parent).alias("parent_table"), "orphan_rows"))
    return union_all(parts)


def string_width_report(tables: Mapping[str, DataFrame | Crossed]) -> DataFrame:
    """Per declared text column: width and violating_rows.

    All columns of one table are measured in a single pass over it.
    """
    parts = []
    for name in TABLE_ORDER:
        if name not in tables or not TABLES[name].widths:
            continue
        widths = TABLES[name].widths
        counts = _counted(tables[name], [c for c, _ in widths]).agg(*[
            F.coalesce(F.sum(F.when(F.char_length(F.rtrim(F.col(c))) > w, F.col(COPIES))), F.lit(0)).alias(c) for c, w in widths
        ])
        entries = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(w).cast("int").alias("width"),
                     F.col(c).cast("long").alias("violating_rows"))
            for c, w in widths
        ])
        parts.append(counts.select(F.lit(name).alias("table_name"), F.inline(entries)))
    return union_all(parts)


def _check_tables(tables: Mapping[str, DataFrame | Crossed]) -> tuple[dict[str, list[str]], dict[str, int]]:
    """The failing tables with the checks that they fail, and every table's row count.

    The three reports run as concurrent jobs; each collects one row per
    table, reference or column.
    """
    keys, refs, widths = _run_all([
        lambda: primary_key_report(tables, with_rows=True).collect(),
        lambda: foreign_key_report(tables).collect(),
        lambda: string_width_report(tables).collect(),
    ])
    found = {
        "primary_key": {r.table_name for r in keys if r.null_key_rows or r.repeated_keys},
        "foreign_key": {r.child_table for r in refs if r.orphan_rows},
        "string_width": {r.table_name for r in widths if r.violating_rows},
    }
    failing = {name: [check for check, names in found.items() if name in names] for name in set().union(*found.values())}
    return failing, {r.table_name: r.rows for r in keys}


def _failing_tables(tables: Mapping[str, DataFrame | Crossed]) -> set[str]:
    return set(_check_tables(tables)[0])


def build_warehouse(spark: SparkSession, source_root: str, warehouse_root: str | None = None) -> DataFrame:
    """Rebuild all fourteen tables, dimensions before facts, publishing only
    those with no null or repeated key, no orphan row and no over-wide value.

    Returns (table_name, row_count, written).
    """
    return load_run(spark, source_root, warehouse_root).drop("failing_checks")


def load_run(spark: SparkSession, source_root: str, warehouse_root: str | None = None) -> DataFrame:
    """Rebuild the warehouse and tell per table its rows, whether it was written and which checks it fails.

    The summaries collected here are one row per table, reference or column - never table rows.
    """
    warehouse_root = (warehouse_root or scratch_path(spark, "warehouse")).rstrip("/")
    staging_root = f"{warehouse_root}/_staging/{uuid.uuid4().hex}"
    try:
        staged = stage_tables(Sources.read(spark, source_root), staging_root)
        failing, rows = _check_tables(staged)
        for name in facts.CROSSED.keys() - failing.keys():  # before their parts are published, and so moved
            built = conform(staged[name].rows(), TABLES[name])
            built.sortWithinPartitions(*TABLES[name].key).write.parquet(f"{staging_root}/{name}")
        for name in TABLE_ORDER:
            if name not in failing:
                publish(spark, f"{staging_root}/{name}", table_path(warehouse_root, name))
    finally:
        remove_own_folder(spark, staging_root)
    results = [(name, rows[name], name not in failing, failing.get(name, [])) for name in TABLE_ORDER]
    return spark.createDataFrame(results, "table_name string, row_count bigint, written boolean, failing_checks array<string>")


def record_load(spark: SparkSession, source_root: str, warehouse_root: str) -> DataFrame:
    """Rebuild the warehouse, add the run to its table warehouse_load_history, and return the whole history.

    Runs are numbered from 1.  A run adds its own files; those of earlier runs stay untouched.
    Loads of one warehouse run one after another, as they also replace its tables.
    """
    path = table_path(warehouse_root, "warehouse_load_history")
    p, fs = _hadoop_path(spark, path)
    last = spark.read.parquet(path).agg(F.max("run_id")).first()[0] if fs.exists(p) else None
    (load_run(spark, source_root, warehouse_root)
     .select(F.lit((last or 0) + 1).cast("long").alias("run_id"), "table_name", F.col("row_count").alias("rows_staged"),
             "written", "failing_checks")
     .write.mode("append").parquet(path))
    return spark.read.parquet(path)


def warehouse_load_history(spark: SparkSession, root: str) -> DataFrame:
    """History of a new warehouse that is loaded twice, so that the second run replaces the first one's tables."""
    warehouse_root = scratch_path(spark, "warehouse")
    record_load(spark, root, warehouse_root)
    return record_load(spark, root, warehouse_root)


def _report(spark: SparkSession, root: str, warehouse_root: str | None, report: Callable[[Mapping[str, DataFrame | Crossed]], DataFrame],
            fact_columns: Callable[[TableSpec], Iterable[str]]) -> DataFrame:
    """``report`` on the tables stored under ``warehouse_root`` (those never loaded are created empty), or,
    without one, on tables built from the sources for this check, with only those ``fact_columns`` that it reads, and removed after it.  A report has one row per table, reference or column."""
    if warehouse_root:
        for name in TABLE_ORDER:
            create_table(spark, warehouse_root, name)
        return report({name: read_table(spark, warehouse_root, name) for name in TABLE_ORDER})
    staging = scratch_path(spark, "staged-warehouse")
    try:
        found = report(stage_tables(Sources.read(spark, root), staging, cluster=False, fact_columns=fact_columns))
        return spark.createDataFrame(found.collect(), found.schema)
    finally:
        remove_own_folder(spark, staging)


def warehouse_primary_key_check(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Null key parts and repeated keys of all fourteen warehouse tables."""
    return _report(spark, root, warehouse_root, primary_key_report, lambda spec: spec.key)


def warehouse_foreign_key_check(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Orphan rows of every declared fact-to-dimension reference."""
    return _report(spark, root, warehouse_root, foreign_key_report, lambda spec: [c for ref in spec.references for c in ref.columns])


def warehouse_string_width_check(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Text values longer than their declared width, per warehouse column."""
    return _report(spark, root, warehouse_root, string_width_report, lambda spec: [c for c, _ in spec.widths])


def load_table(df: DataFrame, spec_name: str, path: str, mode: str = "overwrite",
               parents: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Load one table: conform, check keys, references and widths, and write only if clean.

    Columns are cast to their declared types and missing ones are typed nulls.  A fact
    needs ``parents``, the dimensions that it refers to, by name.  In append mode the key check covers the
    stored rows and the new rows together.  Returns the table's name and the rows
    written; raises ``LoadRefused`` without writing when any check fails.  Whatever fails, the stored table stays as it was.
    """
    spec = TABLES[spec_name]
    spark = df.sparkSession
    missing = {ref.parent for ref in spec.references} - set(parents or {})
    if missing:
        raise ValueError(f"{spec_name} refers to {', '.join(sorted(missing))}: give them as parents")
    staging = f"{path.rstrip('/')}-staged-{uuid.uuid4().hex}"
    try:
        conform(df, spec).write.parquet(staging)
        new_rows = candidate = spark.read.schema(spec.schema).parquet(staging)
        if mode == "append":
            p, fs = _hadoop_path(spark, path)
            if fs.exists(p):
                candidate = spark.read.schema(spec.schema).parquet(path).unionByName(new_rows)
        keys = primary_key_summary(candidate, spec.key).first()
        problems = []
        if keys.null_key_rows or keys.repeated_keys:
            problems.append(f"{keys.null_key_rows} null keys, {keys.repeated_keys} repeated keys")
        for ref in spec.references:
            orphans = orphan_summary(new_rows, ref.columns, parents[ref.parent], ref.parent_columns).first().orphan_rows
            if orphans:
                problems.append(f"{orphans} rows without their {ref.parent}")
        widths = [(c, width_violations(new_rows, c, w).first().violating_rows) for c, w in spec.widths]
        problems += [f"{c}: {n} values too wide" for c, n in widths if n]
        if problems:
            raise LoadRefused(f"{spec_name}: " + "; ".join(problems))
        count = new_rows.count()
        if mode == "append":
            new_rows.write.mode("append").parquet(path)
        else:
            publish(spark, staging, path)
    finally:
        remove_own_folder(spark, staging)
    return spark.createDataFrame([(spec_name, count)], "table_name string, row_count bigint")


class LoadRefused(RuntimeError):
    """A table failed its key, reference or width checks and was not written."""
