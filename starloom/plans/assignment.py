"""Reseller customers shared out among salespeople."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import SUM4
from starloom.operators.balance import balance
from starloom.operators.revisions import current_orders
from starloom.sources import Sources


def build_balanced_customer_assignment(src: Sources) -> DataFrame:
    """One salesperson for each reseller customer, so that all look after nearly equal revenue and few customers change hands.

    A customer counts with the total due of its current orders that name a salesperson, and belongs to the one of its latest order until
    now.  Customers whose revenue is not positive are left out; their salespeople still take part.
    """
    orders = current_orders(src.order_header, ["sales_order_id", "customer_id", "sales_person_id", "order_date", "total_due"]).where("sales_person_id is not null")
    customers = (orders.groupBy(F.col("customer_id").alias("item"))
                 .agg(F.sum("total_due").cast(SUM4).alias("weight"), F.max_by("sales_person_id", F.struct("order_date", "sales_order_id")).alias("own"))
                 .where("weight > 0"))
    people = orders.select(F.col("sales_person_id").alias("owner")).distinct()
    return balance(customers, people).select(F.col("item").alias("customer_id"), F.col("weight").cast(SUM4).alias("revenue"),
                                             F.col("own").alias("current_sales_person_id"), F.col("at").alias("new_sales_person_id"))


def balanced_customer_assignment(spark: SparkSession, root: str) -> DataFrame:
    return build_balanced_customer_assignment(Sources.read(spark, root))
