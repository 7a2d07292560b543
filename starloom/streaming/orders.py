"""Structured Streaming ingest of order headers and lines.

Sources are Parquet folders that receive files as rows arrive (in
modified_date order).  Every query keeps its progress in a checkpoint, so a
stopped query resumes where it left off.  Sinks are written in
``foreachBatch`` keyed by the engine's batch id: a batch replayed after a
failure overwrites its own output, which makes the sinks exactly-once.

No watermark drops late rows: a revision arriving weeks after its order still
wins, and a replayed line days later is still recognised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from starloom.functions import utc_date
from starloom.operators.revisions import latest_rows
from starloom.plans.incremental import BatchLog, RevisionLog, order_header_log
from starloom.sources import SOURCE_SCHEMAS

STREAM_HEADER_COLUMNS = ["sales_order_id", "revision_number", "order_date", "status", "online_order_flag",
                         "customer_id", "sales_person_id", "total_due", "modified_date"]

DAILY_DELTA = StructType([
    StructField("order_day", DateType()),
    StructField("orders", LongType()),
    StructField("online_orders", LongType()),
    StructField("total_due", DecimalType(29, 4)),
])


def _read_stream(spark: SparkSession, landing: str, table: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool):
    """Start the query: with ``available_now`` process what has landed and
    return when done, otherwise keep running every 10 seconds.  Returns the
    StreamingQuery."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_current_orders_stream(spark: SparkSession, landing: str, checkpoint: str, table_path: str,
                              files_per_batch: int | None = 1, available_now: bool = True):
    """Upsert streamed header rows into the current-orders table; returns the query."""
    log = order_header_log(spark, table_path)
    return _run(_read_stream(spark, landing, "order_header", files_per_batch),
         lambda df, batch_id: log.merge(df, batch_id), checkpoint, available_now)


def current_orders_view(spark: SparkSession, table_path: str) -> DataFrame:
    """The streamed current-orders table, resolved to one row per order."""
    return order_header_log(spark, table_path).current().select(*STREAM_HEADER_COLUMNS)


def run_order_lines_stream(spark: SparkSession, landing: str, checkpoint: str, table_path: str,
                           files_per_batch: int | None = 1, available_now: bool = True):
    """Append each new order line once to ``table_path``; returns the query.

    ``dropDuplicates`` keeps every seen sales_order_detail_id in the state
    store (partitioned across executors, saved with the checkpoint), so a
    replay is dropped however late it comes.
    """
    lines = BatchLog(spark, table_path, SOURCE_SCHEMAS["order_detail"])
    stream = _read_stream(spark, landing, "order_detail", files_per_batch).dropDuplicates(["sales_order_detail_id"])
    return _run(stream, lambda df, batch_id: lines.write(df, batch_id), checkpoint, available_now)


def order_lines_view(spark: SparkSession, table_path: str) -> DataFrame:
    """The streamed order lines, each once."""
    return BatchLog(spark, table_path, SOURCE_SCHEMAS["order_detail"]).read().drop("batch_id")


def _contribution(orders: DataFrame, sign: int) -> DataFrame:
    return orders.select(
        "order_day",
        F.lit(sign).cast("long").alias("orders"),
        F.when(F.col("online_order_flag"), F.lit(sign)).otherwise(F.lit(0)).cast("long").alias("online_orders"),
        (F.col("total_due") * F.lit(sign)).cast(DecimalType(29, 4)).alias("total_due"))


# The slim revision log the daily totals keep: what each counted order
# version contributed, and nothing else.
COUNTED = StructType([
    StructField("sales_order_id", LongType()),
    StructField("revision_number", IntegerType()),
    StructField("order_day", DateType()),
    StructField("online_order_flag", BooleanType()),
    StructField("total_due", DecimalType(19, 4)),
])


def daily_sales_batch(spark: SparkSession, orders_path: str, deltas_path: str, batch: DataFrame, batch_id: int) -> None:
    """Turn one batch of header rows into per-day changes.

    Orders whose revision beats the counted one add their new contribution and
    withdraw the old one; repeats and lower revisions change nothing.  The
    counted versions are a slim columnar log (five columns), read as of the
    batches before this one and only for the orders in this batch, so a replay
    computes the same changes and overwrites its own output.
    """
    log = RevisionLog(spark, orders_path, COUNTED, ["sales_order_id"], "revision_number")
    newest = latest_rows(batch.select("sales_order_id", "revision_number", utc_date("order_date").alias("order_day"),
                                      "online_order_flag", "total_due"),
                         ["sales_order_id"], ["revision_number"])
    ids = newest.select("sales_order_id")
    earlier = log.read(before=batch_id).join(ids, "sales_order_id", "left_semi")
    old = latest_rows(earlier, ["sales_order_id"], ["revision_number", "batch_id"]).select(
        "sales_order_id", F.col("revision_number").alias("_old_rev"), F.col("order_day").alias("_old_day"),
        F.col("online_order_flag").alias("_old_online"), F.col("total_due").alias("_old_total"))
    changed = (newest.join(old, "sales_order_id", "left")
               .where(F.col("_old_rev").isNull() | (F.col("revision_number") > F.col("_old_rev")))
               .checkpoint(eager=True))
    withdrawn = changed.where(F.col("_old_rev").isNotNull()).select(
        F.col("_old_day").alias("order_day"), F.col("_old_online").alias("online_order_flag"),
        F.col("_old_total").alias("total_due"))
    deltas = _contribution(changed, 1).unionByName(_contribution(withdrawn, -1))
    per_day = deltas.groupBy("order_day").agg(F.sum("orders").alias("orders"), F.sum("online_orders").alias("online_orders"),
                                              F.sum("total_due").cast(DecimalType(29, 4)).alias("total_due"))
    BatchLog(spark, deltas_path, DAILY_DELTA).write(per_day, batch_id)
    log.write(changed.drop("_old_rev", "_old_day", "_old_online", "_old_total"), batch_id)


def run_daily_sales_stream(spark: SparkSession, landing: str, checkpoint: str, state_root: str,
                           files_per_batch: int | None = 1, available_now: bool = True):
    """Keep daily order counts and totals current as header rows stream in;
    returns the query."""
    orders_path, deltas_path = f"{state_root}/orders", f"{state_root}/daily_deltas"
    return _run(_read_stream(spark, landing, "order_header", files_per_batch),
                lambda df, batch_id: daily_sales_batch(spark, orders_path, deltas_path, df, batch_id),
                checkpoint, available_now)


def daily_sales_view(spark: SparkSession, state_root: str) -> DataFrame:
    """Daily order counts and totals from the streamed per-batch changes."""
    deltas = BatchLog(spark, f"{state_root}/daily_deltas", DAILY_DELTA).read()
    return (deltas.groupBy("order_day")
            .agg(F.sum("orders").cast("long").alias("orders"), F.sum("online_orders").cast("long").alias("online_orders"),
                 F.sum("total_due").cast(DecimalType(29, 4)).alias("total_due"))
            .where(F.col("orders") > 0))
