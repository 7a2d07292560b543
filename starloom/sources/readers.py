"""Reading raw source tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from starloom.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES


class SchemaDriftError(ValueError):
    """A source file lacks a declared column or holds one of an unreadable type."""


def source_path(root: str, name: str) -> str:
    """Path of one source table under the source root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _readable_as(actual: DataType, declared: DataType) -> bool:
    """True when Parquet data of type ``actual`` reads losslessly as ``declared``."""
    if isinstance(declared, StructType) and isinstance(actual, StructType):
        have = {f.name: f.dataType for f in actual.fields}
        return all(f.name in have and _readable_as(have[f.name], f.dataType) for f in declared.fields)
    if isinstance(declared, ArrayType) and isinstance(actual, ArrayType):
        return _readable_as(actual.elementType, declared.elementType)
    if isinstance(declared, LongType) and isinstance(actual, (ByteType, ShortType, IntegerType)):
        return True
    return actual == declared


def schema_problems(actual: StructType, declared: StructType) -> list[str]:
    """Differences that stop a file from being read with the declared schema."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not _readable_as(have[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    return problems


_VALIDATED: set[tuple] = set()


def _file_identity(spark: SparkSession, path: str) -> tuple:
    """(path, bytes, file count, modification time) of a file or folder, via Hadoop."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(p)
    return path, summary.getLength(), summary.getFileCount(), fs.getFileStatus(p).getModificationTime()


def validate_source(spark: SparkSession, path: str, name: str) -> None:
    """Fail with a readable message when the file's schema (footer only) cannot
    be read as declared.  A file already validated unchanged is not re-read."""
    identity = (name, *_file_identity(spark, path))
    if identity in _VALIDATED:
        return
    problems = schema_problems(spark.read.parquet(path).schema, SOURCE_SCHEMAS[name])
    if problems:
        raise SchemaDriftError(f"{name}: " + "; ".join(problems))
    _VALIDATED.add(identity)


def read_source(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read one source table with its declared schema.

    With ``validate`` the file's own schema is compared first, so drift fails
    fast with a readable message instead of deep inside a job.
    """
    path = source_path(root, name)
    if validate:
        validate_source(spark, path, name)
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)


class Sources:
    """The raw source tables, read lazily on first use.

    Builders take a ``Sources`` so the same code runs over files on disk
    (``Sources.read``) or over DataFrames made elsewhere (``Sources.of``).
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, validate: bool = True):
        self.spark = spark
        self.root = root
        self.validate = validate
        self._frames = dict(frames or {})

    @classmethod
    def read(cls, spark: SparkSession, root: str, validate: bool = True) -> "Sources":
        return cls(spark, root=root, validate=validate)

    @classmethod
    def of(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Sources":
        return cls(spark, frames=frames)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"no source table {name}")
            self._frames[name] = read_source(self.spark, self.root, name, self.validate)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)


def ingest_sources(spark: SparkSession, root: str, target_root: str,
                   names: Iterable[str] | None = None) -> DataFrame:
    """Store every source as a typed Parquet table under ``target_root``.

    All files are validated before anything is written, so drift in any one of
    them leaves every target untouched.  Rows are kept exactly as delivered.
    Returns (table_name, row_count) of the stored tables.
    """
    names = list(names or SOURCE_TABLES)
    problems = []
    for name in names:
        try:
            validate_source(spark, source_path(root, name), name)
        except SchemaDriftError as err:
            problems.append(str(err))
    if problems:
        raise SchemaDriftError("; ".join(problems))
    def store(name: str) -> DataFrame:
        target = f"{target_root.rstrip('/')}/{name}"
        read_source(spark, root, name, validate=False).write.mode("overwrite").parquet(target)
        stored = spark.read.schema(SOURCE_SCHEMAS[name]).parquet(target)
        return stored.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))

    # Independent tables are written by concurrent jobs.
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(store, names))
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result
