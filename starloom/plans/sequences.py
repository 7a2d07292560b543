"""Product categories that customers buy one after another."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import utc_date
from starloom.operators.revisions import current_orders
from starloom.session import shared_dir
from starloom.sources import Sources


def frequent_sequences(bought: DataFrame, most_days: int = 30, support: str = "0.05") -> DataFrame:
    """(items, customers, support): sequences of two or more items that at least this share of all customers follow.

    ``bought`` has customer, item and day (a date).  A customer follows a sequence by buying its items in order, each 1 to
    ``most_days`` days after the one before; other purchases in between do not matter.

    Sequences grow by one item a round.  Each row has a customer's purchases, a sequence and all days on which it can end, so
    that it grows where it lies, without a shuffle.  One that too few follow, or follow without its first item, grows no further.
    """
    spark = bought.sparkSession
    shared_dir(spark)
    days = bought.select("customer", "item", F.unix_date("day").alias("day")).dropna()
    # Histories are small beside what grows from them, so the number of tasks does not follow their size.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    histories = (days.repartition(parts, "customer").groupBy("customer", "item").agg(F.collect_set("day").alias("days"))
                 .groupBy("customer").agg(F.collect_list(F.struct("item", "days")).alias("bought")).checkpoint())
    customers = histories.count()
    least = max(1, math.ceil(Fraction(support) * customers))

    # The days on which one may buy the next item.
    reach = F.array_distinct(F.flatten(F.transform("ends", lambda end: F.sequence(end + 1, end + most_days))))
    ends = histories.select("bought", F.inline("bought")).select("bought", F.array("item").alias("items"), F.col("days").alias("ends"))
    found = []
    while True:
        counts = ends.groupBy("items").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= least).checkpoint()
        if counts.isEmpty():
            break
        found.append(counts)
        frequent = F.broadcast(counts.select("items"))  # few: every customer follows few, and each needs many customers
        longer = (ends.join(frequent, "items").select("bought", "items", reach.alias("reach")).select("*", F.inline("bought"))
                  .withColumn("items", F.concat("items", F.array("item"))).withColumn("tail", F.expr("slice(items, 2, size(items))")))
        ends = (longer.join(frequent.withColumnRenamed("items", "tail"), "tail", "left_semi")
                .select("bought", "items", F.array_intersect("days", "reach").alias("ends")).where(F.size("ends") > 0).checkpoint())
    result = spark.createDataFrame([], "items array<string>, customers long")
    for counts in found[1:]:
        result = result.unionByName(counts)
    return result.withColumn("support", F.col("customers") / F.lit(float(max(customers, 1))))


def category_purchases(src: Sources) -> DataFrame:
    """(customer, item, day): on which days each customer bought something of a category, by current orders."""
    orders = current_orders(src.order_header, ["sales_order_id", "customer_id", "order_date"])
    named = src.product_subcategory.where("category_name is not null").select("product_subcategory_id", "category_name")
    products = src.product.select("product_id", "product_subcategory_id").join(named, "product_subcategory_id").select("product_id", "category_name")
    lines = src.order_detail.select("sales_order_id", "product_id").join(products, "product_id").select("sales_order_id", "category_name").distinct()
    return (lines.join(orders, "sales_order_id")
            .select(F.col("customer_id").alias("customer"), F.col("category_name").alias("item"), utc_date("order_date").alias("day")))


def purchase_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Categories bought one after another, each within a month of the last, by at least a twentieth of all customers."""
    return frequent_sequences(category_purchases(Sources.read(spark, root))).withColumnRenamed("items", "categories")
