"""The internet sales cube: every total of online sales, processed once and stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import WIDE4, line_amount, utc_date
from starloom.operators.joins import deal_alike
from starloom.operators.revisions import current_orders, distinct_lines
from starloom.plans.load import replace_table
from starloom.session import scratch_path
from starloom.sources import Sources

PRODUCT = ["product_category", "product_subcategory_id"]
DATE = ["order_year", "order_quarter", "order_month"]


def build_internet_sales_cube(src: Sources) -> DataFrame:
    """Revenue, orders and customers for every combination of a product, a date and a territory level.

    Columns below a level are null, so null means all.  For each product level the lines are first reduced to one row per
    order and member; after that an order is one row in every total, and only customers need a distinct count.
    """
    day = utc_date("order_date")
    lines, headers = deal_alike("sales_order_id", src.order_detail, src.order_header)
    orders = (current_orders(headers.select("sales_order_id", "revision_number", "online_order_flag", "customer_id", "territory_id", "order_date"))
              .where("online_order_flag")
              .select("sales_order_id", "customer_id", "territory_id", F.year(day).alias("order_year"), F.quarter(day).alias("order_quarter"), F.month(day).alias("order_month")))
    products = (src.product.select("product_id", "product_subcategory_id")
                .join(src.product_subcategory.where("category_name is not null").select("product_subcategory_id", F.col("category_name").alias("product_category")), "product_subcategory_id"))
    lines = distinct_lines(lines, ["sales_order_id", "product_id", "order_qty", "unit_price", "unit_price_discount"])
    amounts = (lines.join(products, "product_id").groupBy("sales_order_id", *PRODUCT).agg(F.sum(line_amount()).cast(WIDE4).alias("revenue"))
               .join(orders, "sales_order_id"))

    levels = []
    for depth in range(len(PRODUCT), -1, -1):
        members = PRODUCT[:depth]
        if depth < len(PRODUCT):
            amounts = amounts.groupBy("sales_order_id", "customer_id", "territory_id", *DATE, *members).agg(F.sum("revenue").cast(WIDE4).alias("revenue"))
        sets = [[*members, *DATE[:d], *place] for d in range(len(DATE) + 1) for place in ([], ["territory_id"])]
        total = amounts.groupingSets([[F.col(c) for c in s] for s in sets], *members, *DATE, "territory_id").agg(
            F.sum("revenue").cast(WIDE4).alias("revenue"), F.count("sales_order_id").alias("orders"), F.countDistinct("customer_id").alias("customers"))
        for c in PRODUCT[depth:]:
            total = total.withColumn(c, F.lit(None).cast(src.product_subcategory.schema["product_subcategory_id"].dataType if c == PRODUCT[1] else "string"))
        levels.append(total.where("orders > 0").select(*PRODUCT, *DATE, "territory_id", "revenue", "orders", "customers"))
    return reduce(DataFrame.unionByName, levels)


def internet_sales_cube(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Process and store the cube of online sales."""
    warehouse_root = (warehouse_root or scratch_path(spark, "warehouse")).rstrip("/")
    return replace_table(build_internet_sales_cube(Sources.read(spark, root)), f"{warehouse_root}/internet_sales_cube")
