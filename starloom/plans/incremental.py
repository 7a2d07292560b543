"""Incremental loads: merging arriving order rows instead of rebuilding.

Plain Parquet has no MERGE, so a keyed table is kept as a *revision log*: one
folder per committed batch (``batch_id=N``), each written with overwrite so a
replayed batch replaces itself instead of adding rows.  Readers resolve the
log to one row per key, the highest version winning, in a single shuffle.
A table format with MERGE (Delta, Iceberg) would replace the log with in-place
upserts; the batch-id idempotence stays the same.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starloom.operators.revisions import latest_rows
from starloom.plans import facts
from starloom.plans.facts import Dimensions
from starloom.plans.specs import TABLES
from starloom.session import scratch_path
from starloom.sources import SOURCE_SCHEMAS, Sources


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class BatchLog:
    """Rows appended per batch; a batch written twice keeps only its last copy."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, before: int | None = None, batches: Sequence[int] | None = None) -> DataFrame:
        """All rows with their batch_id, optionally only batches before ``before`` or those named.
        Folders of other batches are not opened."""
        full = StructType(self.schema.fields + [StructField("batch_id", LongType())])
        if not _exists(self.spark, self.path):
            return self.spark.createDataFrame([], full)
        rows = self.spark.read.schema(full).parquet(self.path)
        if batches is not None:
            rows = rows.where(F.col("batch_id").isin(list(batches)))
        return rows if before is None else rows.where(F.col("batch_id") < before)


class RevisionLog(BatchLog):
    """A keyed table resolved to the row with the highest version per key."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str], version: str):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.version = version

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Store the batch's newest row per key.  Lower or equal versions than
        those already stored lose on read, so late old revisions change nothing."""
        self.write(latest_rows(df, self.key, [self.version]), batch_id)

    def current(self, before: int | None = None) -> DataFrame:
        return latest_rows(self.read(before), self.key, [self.version, "batch_id"]).drop("batch_id")


def order_header_log(spark: SparkSession, path: str) -> RevisionLog:
    """The current-orders revision log stored under ``path``."""
    return RevisionLog(spark, path, SOURCE_SCHEMAS["order_header"], ["sales_order_id"], "revision_number")


def upsert_order_headers(spark: SparkSession, table_path: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of arriving header rows into the current-orders table."""
    order_header_log(spark, table_path).merge(batch, batch_id)


def current_order_headers(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-orders table: one row per order at its highest revision."""
    return order_header_log(spark, table_path).current()


def line_rules() -> list[tuple[str, object]]:
    """Validation of arriving order lines: (reason, failed condition), in the
    order they are checked."""
    return [
        ("bad_quantity", ~(F.col("order_qty") > 0)),
        ("bad_price", ~(F.col("unit_price") >= 0)),
        ("bad_discount", ~((F.col("unit_price_discount") >= 0) & (F.col("unit_price_discount") < 1))),
        ("unknown_order", ~F.col("_known_order")),
    ]


def classify_order_lines(order_detail: DataFrame, order_header: DataFrame) -> DataFrame:
    """Distinct lines with ``reason``: the first failed rule, null when valid."""
    known = order_header.select("sales_order_id").distinct().withColumn("_known_order", F.lit(True))
    lines = order_detail.repartition("sales_order_id").distinct().join(known, "sales_order_id", "left").withColumn(
        "_known_order", F.coalesce(F.col("_known_order"), F.lit(False)))
    reason = None
    for name, failed in line_rules():
        failed = F.coalesce(failed, F.lit(True))
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    columns = SOURCE_SCHEMAS["order_detail"].fieldNames()
    return lines.select(*columns, reason.alias("reason"))


def quarantine_order_lines(spark: SparkSession, root: str, clean_path: str | None = None,
                           quarantine_path: str | None = None) -> DataFrame:
    """Write valid lines once to ``clean_path`` and the rest, with their reason,
    to ``quarantine_path`` (both replaced on rerun); return the clean lines."""
    src = Sources.read(spark, root)
    clean_path = clean_path or scratch_path(spark, "clean_order_detail")
    quarantine_path = quarantine_path or scratch_path(spark, "quarantine_order_detail")
    classified = classify_order_lines(src.order_detail, src.order_header).checkpoint(eager=True)
    columns = SOURCE_SCHEMAS["order_detail"].fieldNames()
    classified.where(F.col("reason").isNull()).select(*columns).write.mode("overwrite").parquet(clean_path)
    classified.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.schema(SOURCE_SCHEMAS["order_detail"]).parquet(clean_path)


class InternetSalesIncremental:
    """Keeps the internet sales fact current as order headers and lines arrive.

    Each batch records its headers (revision log) and lines (batch log), then
    rebuilds the fact rows of just the orders it touched from everything seen
    so far and stores them under the batch.  Reading takes, per order, the rows
    of the latest batch that touched it - so revised or late orders replace
    their earlier rows, and replays are idempotent.
    """

    FACT = TABLES["fact_internet_sales"]
    TOUCHED = StructType([StructField("sales_order_id", LongType())])

    def __init__(self, spark: SparkSession, root: str, reference: Sources):
        self.spark = spark
        self.root = root.rstrip("/")
        self.reference = reference
        self.headers = order_header_log(spark, f"{self.root}/order_header")
        self.lines = BatchLog(spark, f"{self.root}/order_detail", SOURCE_SCHEMAS["order_detail"])
        self.facts = BatchLog(spark, f"{self.root}/fact_rows", self.FACT.schema)
        self.touched = BatchLog(spark, f"{self.root}/touched", self.TOUCHED)

    def apply(self, batch_id: int, headers: DataFrame, lines: DataFrame) -> None:
        """Record one batch and rebuild the fact rows of the orders it touched.

        The touched-orders log says in which earlier batches each order
        appeared, so the header and line logs are read only in the folders of
        those batches.
        """
        touched = (headers.select("sales_order_id").unionByName(lines.select("sales_order_id"))
                   .where(F.col("sales_order_id").isNotNull()).distinct())
        # The three logs are independent: write them as concurrent jobs.
        with ThreadPoolExecutor(max_workers=3) as pool:
            for done in [pool.submit(self.headers.merge, headers, batch_id),
                         pool.submit(self.lines.write, lines, batch_id),
                         pool.submit(self.touched.write, touched, batch_id)]:
                done.result()
        seen = self.touched.read(before=batch_id + 1)
        now = seen.where(F.col("batch_id") == batch_id).select("sales_order_id")
        history = seen.join(now, "sales_order_id", "left_semi").checkpoint(eager=True)
        batches = [r.batch_id for r in history.select("batch_id").distinct().collect()]
        known_headers = (self.headers.read(batches=batches)
                         .join(history, ["sales_order_id", "batch_id"], "left_semi").drop("batch_id"))
        known_lines = (self.lines.read(batches=batches)
                       .join(history, ["sales_order_id", "batch_id"], "left_semi").drop("batch_id"))
        frames = {name: self.reference.table(name) for name in
                  ("sales_customer", "person", "person_address", "product", "product_subcategory")}
        frames["order_header"] = known_headers
        frames["order_detail"] = known_lines
        d = Dimensions(Sources.of(self.spark, frames))
        self.facts.write(facts.build_fact_internet_sales(d), batch_id)

    def read(self) -> DataFrame:
        latest = self.touched.read().groupBy("sales_order_id").agg(F.max("batch_id").alias("batch_id"))
        rows = self.facts.read().join(latest, ["sales_order_id", "batch_id"], "left_semi")
        return rows.select(*self.FACT.column_names)
