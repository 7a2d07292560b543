"""Market-basket analysis with Spark ML's parallel FP-Growth.

A basket is the set of distinct products of one order.  FP-Growth partitions
the search by item and mines conditional trees, so no job here enumerates
product pairs basket by basket.  Thresholds are applied exactly afterwards with
integer arithmetic (the miner runs with a hair lower support so rounding in
its own ``ceil(minSupport * N)`` can never drop a qualifying set).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources import Sources

PAIR_SUPPORT = Fraction(1, 1000)
ITEMSET_SUPPORT = Fraction(2, 100)


def order_baskets(order_detail: DataFrame) -> DataFrame:
    """(sales_order_id, items): distinct products per order.  A basket holds at
    most the catalogue, never an unbounded list."""
    return order_detail.groupBy("sales_order_id").agg(F.array_sort(F.collect_set("product_id")).alias("items"))


def frequent_sets(baskets: DataFrame, support: Fraction) -> tuple[DataFrame, int]:
    """(items, freq) for every product set in at least ``support`` x N baskets,
    and N.  The sets are stored, so that reading them again mines nothing."""
    baskets = baskets.checkpoint(eager=True)
    n = baskets.count()
    if n == 0:
        empty = baskets.sparkSession.createDataFrame([], "items array<bigint>, freq bigint")
        return empty, 0
    model = FPGrowth(itemsCol="items", minSupport=max(float(support) * (1 - 1e-9), 1e-12)).fit(baskets)
    sets = model.freqItemsets.where(F.col("freq") * F.lit(support.denominator) >= F.lit(n * support.numerator))
    sets = sets.select(F.array_sort("items").cast("array<bigint>").alias("items"), F.col("freq").cast("long").alias("freq"))
    return sets.checkpoint(), n


def build_frequent_itemsets(src: Sources, support: Fraction = ITEMSET_SUPPORT) -> DataFrame:
    """Product sets in at least ``support`` of order baskets, with their counts."""
    sets, _ = frequent_sets(order_baskets(src.order_detail), support)
    return sets


def build_market_basket_pairs(src: Sources, support: Fraction = PAIR_SUPPORT) -> DataFrame:
    """Pairs in at least ``support`` x N baskets with support, confidence and lift.

    Both members of a frequent pair are frequent on their own, so their single
    counts come from the same mining run.
    """
    sets, n = frequent_sets(order_baskets(src.order_detail), support)
    singles = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("product"), F.col("freq").alias("count"))
    pairs = sets.where(F.size("items") == 2).select(
        F.col("items")[0].alias("product_a"), F.col("items")[1].alias("product_b"),
        F.col("freq").alias("orders_together"))
    a = singles.select(F.col("product").alias("product_a"), F.col("count").alias("count_a"))
    b = singles.select(F.col("product").alias("product_b"), F.col("count").alias("count_b"))
    rows = pairs.join(a, "product_a").join(b, "product_b")
    together = F.col("orders_together").cast("double")
    return rows.select(
        "product_a", "product_b", "orders_together",
        (together / F.lit(float(n))).alias("support"),
        (together / F.col("count_a")).alias("confidence_a_to_b"),
        (together / F.col("count_b")).alias("confidence_b_to_a"),
        (together * F.lit(float(n)) / (F.col("count_a").cast("double") * F.col("count_b"))).alias("lift"),
    )


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Product sets of any size in at least 2% of order baskets."""
    return build_frequent_itemsets(Sources.read(spark, root))


def market_basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs bought together with support, confidence and lift."""
    return build_market_basket_pairs(Sources.read(spark, root))
