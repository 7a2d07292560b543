"""Product analytics: best sellers, margins, discounts, category pivot and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import WIDE4, line_amount, line_gross, safe_ratio, utc_date
from starloom.operators.joins import deal_alike
from starloom.operators.revisions import current_orders, distinct_lines
from starloom.sources import Sources

PIVOT_YEARS = [2010, 2011, 2012, 2013, 2014, 2015]


def known_order_lines(src: Sources, columns: list[str]) -> DataFrame:
    """Distinct order lines whose order has a header row (any revision).

    Lines are dealt by order once, for both the removal of repeats and the join.
    """
    lines, headers = deal_alike("sales_order_id", src.order_detail, src.order_header)
    lines = distinct_lines(lines, ["sales_order_id", *columns])
    orders = headers.select("sales_order_id").distinct()
    return lines.join(orders, "sales_order_id", "left_semi")


def categorised_products(src: Sources, require_category: bool = True) -> DataFrame:
    """Products joined to their subcategory and category names."""
    subcategories = src.product_subcategory.select(
        "product_subcategory_id", F.col("name").alias("product_subcategory"),
        F.col("category_name").alias("product_category"))
    if require_category:
        subcategories = subcategories.where(F.col("product_category").isNotNull())
    return (src.product.select("product_id", F.col("name").alias("product_name"), "standard_cost",
                               "product_subcategory_id")
            .join(subcategories, "product_subcategory_id"))


def build_top_products_per_category(src: Sources, top: int = 5) -> DataFrame:
    """The ``top`` products by revenue in each category (a top-k report)."""
    revenue = (known_order_lines(src, ["product_id", "order_qty", "unit_price", "unit_price_discount"])
               .groupBy("product_id").agg(F.sum(line_amount()).cast(WIDE4).alias("revenue")))
    rows = revenue.join(categorised_products(src), "product_id")
    order = Window.partitionBy("product_category").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    ranked = rows.withColumn("product_rank", F.row_number().over(order).cast("int")).where(F.col("product_rank") <= top)
    return ranked.select("product_category", "product_rank", "product_id", "product_name", "revenue")


def build_product_margin_by_subcategory(src: Sources) -> DataFrame:
    """Revenue, cost and margin per subcategory; lines are summed per product
    first, so the product join sees one row per product."""
    per_product = (known_order_lines(src, ["product_id", "order_qty", "unit_price", "unit_price_discount"])
                   .groupBy("product_id")
                   .agg(F.sum(line_amount()).alias("revenue"), F.sum("order_qty").alias("units")))
    rows = per_product.join(categorised_products(src, require_category=False), "product_id")
    cost = line_gross(F.col("units"), F.col("standard_cost"))
    grouped = (rows.groupBy("product_subcategory_id", "product_subcategory")
               .agg(F.sum("revenue").cast(WIDE4).alias("revenue"), F.sum(cost).cast(WIDE4).alias("cost")))
    margin = (F.col("revenue") - F.col("cost")).cast(WIDE4)
    return grouped.select("product_subcategory_id", "product_subcategory", "revenue", "cost",
                          margin.alias("margin"), safe_ratio(margin, F.col("revenue")).alias("margin_pct"))


def build_discount_impact(src: Sources) -> DataFrame:
    """Lines, units, gross, net and discount per special offer."""
    lines = known_order_lines(src, ["special_offer_id", "order_qty", "unit_price", "unit_price_discount"])
    grouped = lines.groupBy("special_offer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("order_qty").cast("long").alias("units"),
        F.sum(line_gross()).cast(WIDE4).alias("gross"), F.sum(line_amount()).cast(WIDE4).alias("net"))
    return grouped.withColumn("discount", (F.col("gross") - F.col("net")).cast(WIDE4))


def build_sales_pivot_category_year(src: Sources, years: list[int] = PIVOT_YEARS) -> DataFrame:
    """Line revenue by category (rows) and order year (columns).

    Lines are summed per (product, year) before the small product join; the
    pivot values are fixed so Spark needs no extra pass to discover them.
    """
    lines, headers = deal_alike("sales_order_id", src.order_detail, src.order_header)
    lines = distinct_lines(lines, ["sales_order_id", "product_id", "order_qty", "unit_price", "unit_price_discount"])
    orders = current_orders(headers, ["sales_order_id", "order_date"])
    per_year = (lines.join(orders, "sales_order_id")
                .groupBy("product_id", F.year(utc_date("order_date")).alias("order_year"))
                .agg(F.sum(line_amount()).alias("amount")))
    rows = per_year.join(categorised_products(src), "product_id")
    pivot = rows.groupBy("product_category").pivot("order_year", years).agg(F.sum("amount"))
    return pivot.select("product_category", *[F.col(str(y)).cast(WIDE4).alias(f"y{y}") for y in years])


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The five best-selling products by revenue in each category."""
    return build_top_products_per_category(Sources.read(spark, root))


def product_margin_by_subcategory(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost and margin per product subcategory."""
    return build_product_margin_by_subcategory(Sources.read(spark, root))


def discount_impact(spark: SparkSession, root: str) -> DataFrame:
    """Volume and revenue given away per special offer."""
    return build_discount_impact(Sources.read(spark, root))


def sales_pivot_category_year(spark: SparkSession, root: str) -> DataFrame:
    """Line revenue by product category and order year."""
    return build_sales_pivot_category_year(Sources.read(spark, root))
