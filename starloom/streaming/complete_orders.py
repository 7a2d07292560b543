"""Matching the streams of order headers and order lines: an order is released once all of it has arrived.

State kept between batches: the rows of orders that are still open, which is at most what arrived within the waiting
time and a little more, and how far either table has come.  Both are written in two alternating folders, so that a
batch replayed after a failure finds the state it started from.  Decisions are stored per batch, and a replay overwrites its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from starloom.functions import line_amount
from starloom.plans.incremental import BatchLog
from starloom.streaming.orders import _read_stream, _run

WAIT_HOURS = 720

ARRIVAL = StructType([
    StructField("sales_order_id", LongType()),
    StructField("moment", TimestampType()),
    StructField("revision_number", IntegerType()),  # null on lines
    StructField("sub_total", DecimalType(19, 4)),
    StructField("line_id", LongType()),
    StructField("amount", DecimalType(38, 4)),
])
PROGRESS = StructType([StructField("headers_upto", TimestampType()), StructField("lines_upto", TimestampType())])
DECISION = StructType([
    StructField("sales_order_id", LongType()),
    StructField("first_arrival", TimestampType()),
    StructField("status", StringType()),
    StructField("completed_at", TimestampType()),
])


def header_arrivals(header: DataFrame) -> DataFrame:
    """Order headers in the form both streams share."""
    return header.select("sales_order_id", F.col("modified_date").alias("moment"), "revision_number", "sub_total",
                         F.lit(None).cast("long").alias("line_id"), F.lit(None).cast("decimal(38,4)").alias("amount"))


def line_arrivals(detail: DataFrame) -> DataFrame:
    """Order lines in the form both streams share."""
    return detail.select("sales_order_id", F.col("modified_date").alias("moment"), F.lit(None).cast("int").alias("revision_number"),
                         F.lit(None).cast("decimal(19,4)").alias("sub_total"), F.col("sales_order_detail_id").alias("line_id"), line_amount().alias("amount"))


def judge_orders(arrivals: DataFrame) -> DataFrame:
    """(sales_order_id, first_arrival, completed_at): the first moment at which an order has its newest header and lines that add up to it."""
    moments = arrivals.groupBy("sales_order_id", "moment").agg(
        F.max(F.when(F.col("revision_number").isNotNull(), F.struct("revision_number", "sub_total"))).alias("header"),
        F.count("line_id").alias("lines"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,4)").alias("amount"))
    so_far = Window.partitionBy("sales_order_id").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    whole = (F.sum("lines").over(so_far) > 0) & (F.sum("amount").over(so_far) == F.max("header").over(so_far)["sub_total"])
    return (moments.withColumn("whole", whole).groupBy("sales_order_id")
            .agg(F.min("moment").alias("first_arrival"), F.min(F.when(F.col("whole"), F.col("moment"))).alias("completed_at")))


class CompleteOrders:
    """The state and decisions of one stream, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.pending = BatchLog(spark, f"{root}/pending", ARRIVAL)
        self.progress = BatchLog(spark, f"{root}/progress", PROGRESS)
        self.decisions = BatchLog(spark, f"{root}/decisions", DECISION)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one batch of arrivals and decide the orders that it completes, or shows to be overdue."""
        own, before = batch_id % 2, (batch_id - 1) % 2
        decided = self.decisions.read(before=batch_id).select("sales_order_id")
        new = batch.join(decided, "sales_order_id", "left_anti")
        arrivals = new.unionByName(self.pending.read(batches=[before]).drop("batch_id")).distinct().checkpoint()
        is_line = F.col("revision_number").isNull()
        upto = (batch.select(F.when(~is_line, F.col("moment")).alias("headers_upto"), F.when(is_line, F.col("moment")).alias("lines_upto"))
                .unionByName(self.progress.read(batches=[before]).drop("batch_id"))
                .agg(F.max("headers_upto").alias("headers_upto"), F.max("lines_upto").alias("lines_upto")).checkpoint())
        self.progress.write(upto, own)

        limit = F.col("first_arrival") + F.expr(f"interval {WAIT_HOURS} hours")
        passed = (F.col("headers_upto") > limit) & (F.col("lines_upto") > limit)
        status = F.when(F.col("completed_at") <= limit, "complete").when(passed, "overdue")
        judged = (judge_orders(arrivals).join(F.broadcast(upto)).withColumn("status", status).where("status is not null")  # ``upto`` is one row
                  .withColumn("completed_at", F.when(F.col("status") == "complete", F.col("completed_at")))
                  .select(*DECISION.fieldNames()).checkpoint())
        self.pending.write(arrivals.join(judged, "sales_order_id", "left_anti"), own)
        self.decisions.write(judged, batch_id)

    def read(self) -> DataFrame:
        """One row for each decided order."""
        return self.decisions.read().drop("batch_id")


def run_complete_orders_stream(spark: SparkSession, header_landing: str, line_landing: str, checkpoint: str, state_root: str,
                               files_per_batch: int | None = 1, available_now: bool = True):
    """Release orders as their headers and lines stream in, each once; returns the query.

    Files of both folders arrive in the order of modified_date.  What arrives after an order is decided changes nothing,
    so the ids of decided orders are looked up for the orders of each batch.
    """
    orders = CompleteOrders(spark, state_root)
    arrivals = (header_arrivals(_read_stream(spark, header_landing, "order_header", files_per_batch))
                .unionByName(line_arrivals(_read_stream(spark, line_landing, "order_detail", files_per_batch))))
    return _run(arrivals, orders.apply, checkpoint, available_now)


def complete_orders_view(spark: SparkSession, state_root: str) -> DataFrame:
    """All decisions of a stream so far: sales_order_id, first_arrival, status, completed_at."""
    return CompleteOrders(spark, state_root).read()
