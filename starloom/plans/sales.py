"""Sales analytics over current orders (each order at its highest revision).

Every job aggregates orders down to its reporting grain first (territory,
salesperson, month or day); windows then run over those small per-entity
series, never over raw orders, so a salesperson or customer holding a large
share of orders does not turn into one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starloom.functions import SUM4, WIDE4, line_amount, month_start, safe_ratio, utc_date
from starloom.operators.revisions import current_orders, distinct_lines, latest_quotas
from starloom.sources import Sources


def _orders(src: Sources, columns: list[str]) -> DataFrame:
    return current_orders(src.order_header, columns)


def build_sales_by_territory_month(src: Sources) -> DataFrame:
    """Orders, sub-total and total due per territory, month and channel."""
    orders = _orders(src, ["territory_id", "order_date", "online_order_flag", "sub_total", "total_due"])
    return (orders.groupBy("territory_id", month_start(utc_date("order_date")).alias("order_month"),
                           "online_order_flag")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("sub_total").cast(SUM4).alias("sub_total"),
                 F.sum("total_due").cast(SUM4).alias("total_due")))


def _salesperson_orders(src: Sources, columns: list[str]) -> DataFrame:
    return _orders(src, ["sales_person_id", *columns]).where(F.col("sales_person_id").isNotNull())


def build_running_sales_by_salesperson(src: Sources) -> DataFrame:
    """Monthly sales per salesperson with a running total."""
    monthly = (_salesperson_orders(src, ["order_date", "sub_total"])
               .groupBy("sales_person_id", month_start(utc_date("order_date")).alias("order_month"))
               .agg(F.sum("sub_total").cast(SUM4).alias("month_sales")))
    running = Window.partitionBy("sales_person_id").orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("running_sales", F.sum("month_sales").over(running).cast(WIDE4))


def build_sales_yoy_growth(src: Sources) -> DataFrame:
    """Yearly sales per territory with the prior year and growth."""
    yearly = (_orders(src, ["territory_id", "order_date", "sub_total"])
              .groupBy("territory_id", F.year(utc_date("order_date")).alias("order_year"))
              .agg(F.sum("sub_total").cast(SUM4).alias("sales")))
    # The frame holds exactly the previous calendar year, empty (null) if absent.
    prior_year = Window.partitionBy("territory_id").orderBy("order_year").rangeBetween(-1, -1)
    with_prior = yearly.withColumn("prior_sales", F.sum("sales").over(prior_year).cast(SUM4))
    growth = safe_ratio(F.col("sales") - F.col("prior_sales"), F.col("prior_sales"))
    return with_prior.withColumn("growth", growth)


def build_salesperson_leaderboard(src: Sources) -> DataFrame:
    """Salespeople ranked by sales within territory and year."""
    totals = (_salesperson_orders(src, ["territory_id", "order_date", "sub_total"])
              .groupBy("territory_id", F.year(utc_date("order_date")).alias("order_year"), "sales_person_id")
              .agg(F.sum("sub_total").cast(SUM4).alias("sales")))
    board = Window.partitionBy("territory_id", "order_year").orderBy(F.col("sales").desc())
    return totals.withColumn("sales_rank", F.rank().over(board).cast("int"))


def build_salesperson_commission(src: Sources) -> DataFrame:
    """Yearly sales times the salesperson's four-decimal rate, rounded once.

    The casts keep sales x rate exact (38 digits, 8 decimals) before rounding
    to cents.
    """
    yearly = (_salesperson_orders(src, ["order_date", "sub_total"])
              .groupBy("sales_person_id", F.year(utc_date("order_date")).alias("order_year"))
              .agg(F.sum("sub_total").cast(SUM4).alias("sales")))
    rates = src.sales_person.select(F.col("business_entity_id").alias("sales_person_id"), "commission_pct")
    rows = yearly.join(rates, "sales_person_id")
    commission = F.round(F.col("sales").cast(DecimalType(27, 4)) * F.col("commission_pct"), 2)
    return rows.select("sales_person_id", "order_year", "sales", "commission_pct",
                       commission.cast(DecimalType(38, 2)).alias("commission"))


def build_late_shipments(src: Sources) -> DataFrame:
    """Shipped orders, late ones and their share per ship method and month."""
    shipped = _orders(src, ["ship_method_id", "order_date", "ship_date", "due_date"]).where(F.col("ship_date").isNotNull())
    grouped = (shipped.groupBy("ship_method_id", month_start(utc_date("order_date")).alias("order_month"))
               .agg(F.count(F.lit(1)).alias("shipped_orders"),
                    F.count(F.when(F.col("ship_date") > F.col("due_date"), 1)).alias("late_orders")))
    return grouped.withColumn("late_share", F.col("late_orders") / F.col("shipped_orders"))


def build_order_total_reconciliation(src: Sources) -> DataFrame:
    """Current orders whose sub_total differs from the sum of their lines.

    Lines and headers are both hash-partitioned on sales_order_id, so the
    dedup, the per-order sum and the join share one shuffle of the lines.
    """
    lines = distinct_lines(src.order_detail.repartition("sales_order_id"),
                           ["sales_order_id", "order_qty", "unit_price", "unit_price_discount"])
    totals = lines.groupBy("sales_order_id").agg(F.sum(line_amount()).alias("line_total"))
    orders = _orders(src, ["sales_order_id", "sub_total"])
    rows = orders.join(totals, "sales_order_id", "left").withColumn(
        "line_total", F.coalesce(F.col("line_total"), F.lit(0)).cast(WIDE4))
    return (rows.where(F.col("sub_total") != F.col("line_total"))
            .select("sales_order_id", "sub_total", "line_total",
                    (F.col("sub_total") - F.col("line_total")).cast(WIDE4).alias("difference")))


def build_quota_attainment(src: Sources) -> DataFrame:
    """Sales inside each quota period against the quota.

    A period runs from its quota date to the person's next quota date (or three
    months on).  Orders are first reduced to one amount per salesperson and
    day, so the range join meets at most one row per day per period.
    """
    quotas = latest_quotas(src.sales_quota_history)
    following = Window.partitionBy("business_entity_id").orderBy("quota_date")
    periods = quotas.select(
        F.col("business_entity_id").alias("sales_person_id"), "quota_date", "sales_quota",
        F.coalesce(F.lead("quota_date").over(following), F.add_months("quota_date", 3)).alias("period_end"))
    daily = (_salesperson_orders(src, ["order_date", "sub_total"])
             .groupBy("sales_person_id", utc_date("order_date").alias("day"))
             .agg(F.sum("sub_total").alias("day_sales")))
    p, d = periods.alias("p"), daily.alias("d")
    matched = p.join(d, (F.col("p.sales_person_id") == F.col("d.sales_person_id"))
                     & (F.col("d.day") >= F.col("p.quota_date")) & (F.col("d.day") < F.col("p.period_end")), "left")
    per_quota = (matched.groupBy("p.sales_person_id", "p.quota_date", "p.period_end", "p.sales_quota")
                 .agg(F.coalesce(F.sum("d.day_sales"), F.lit(0)).cast(SUM4).alias("sales")))
    return per_quota.select("sales_person_id", "quota_date", "period_end", "sales_quota", "sales",
                            safe_ratio(F.col("sales"), F.col("sales_quota")).alias("attainment"))


def build_salesperson_annual_review(src: Sources) -> DataFrame:
    """A yearly performance review of every salesperson: quota set for the
    year, sales booked in it, attainment, commission earned and rank.

    Quotas and sales are reduced to one row per salesperson and year before
    they meet, so a salesperson with a large share of orders stays one row.
    """
    quotas = (latest_quotas(src.sales_quota_history)
              .groupBy(F.col("business_entity_id").alias("sales_person_id"), F.year("quota_date").alias("year"))
              .agg(F.sum("sales_quota").cast(SUM4).alias("yearly_quota")))
    booked = (_salesperson_orders(src, ["order_date", "sub_total"])
              .groupBy("sales_person_id", F.year(utc_date("order_date")).alias("year"))
              .agg(F.sum("sub_total").cast(SUM4).alias("sales"), F.count(F.lit(1)).alias("orders")))
    people = src.sales_person.select(F.col("business_entity_id").alias("sales_person_id"), "commission_pct")
    rows = quotas.join(booked, ["sales_person_id", "year"], "full").join(people, "sales_person_id")
    sales = F.coalesce(F.col("sales"), F.lit(0).cast(SUM4))
    commission = F.round(sales.cast(DecimalType(27, 4)) * F.col("commission_pct"), 2).cast(DecimalType(38, 2))
    year_board = Window.partitionBy("year").orderBy(sales.desc())
    return rows.select(
        "sales_person_id", F.col("year").cast("int").alias("year"), "yearly_quota",
        sales.alias("sales"), F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        safe_ratio(sales, F.col("yearly_quota")).alias("attainment"),
        commission.alias("commission"),
        F.rank().over(year_board).cast("int").alias("sales_rank"))


def build_month_close_restatement(src: Sources) -> DataFrame:
    """Each order month's total as known when the month closed, and as known now.

    An order counts at close with its highest revision that had arrived by then: no higher one
    came before the month's end.  One window over the revisions of an order finds both versions.
    """
    rows = (src.order_header.select("sales_order_id", "revision_number", "total_due", utc_date("modified_date").alias("arrived"),
                                    month_start(utc_date("order_date")).alias("order_month"))
            .dropDuplicates(["sales_order_id", "revision_number"]))
    order = Window.partitionBy("sales_order_id")
    higher = order.orderBy(F.col("revision_number").desc()).rowsBetween(Window.unboundedPreceding, -1)
    close = F.add_months("order_month", 1)
    rows = (rows.withColumn("superseded", F.min("arrived").over(higher)).withColumn("first_arrived", F.min("arrived").over(order))
            .withColumn("final", F.count(F.lit(1)).over(higher) == 0)
            .withColumn("in_time", F.col("arrived") < close).withColumn("late", F.col("first_arrived") >= close)
            .withColumn("at_close", F.col("in_time") & (F.col("superseded").isNull() | (F.col("superseded") >= close))))
    zero = F.lit(0).cast(SUM4)
    return (rows.groupBy("order_month")
            .agg(F.coalesce(F.sum(F.when(F.col("at_close"), F.col("total_due"))), zero).cast(SUM4).alias("closed_total"),
                 F.sum(F.when(F.col("final"), F.col("total_due"))).cast(SUM4).alias("final_total"),
                 F.count_if(F.col("final") & F.col("late")).alias("late_orders"),
                 F.count_if(F.col("final") & ~F.col("late") & ~F.col("in_time")).alias("revised_orders"),
                 F.count_if("final").alias("orders"))
            .where("orders > 0").drop("orders"))


def month_close_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How far late orders and revisions changed each month's sales after its close."""
    return build_month_close_restatement(Sources.read(spark, root))


def sales_by_territory_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly order counts and revenue per territory, online versus reseller."""
    return build_sales_by_territory_month(Sources.read(spark, root))


def running_sales_by_salesperson(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per salesperson with a running total."""
    return build_running_sales_by_salesperson(Sources.read(spark, root))


def sales_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales per territory with year-over-year growth."""
    return build_sales_yoy_growth(Sources.read(spark, root))


def salesperson_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Salespeople ranked within territory and year."""
    return build_salesperson_leaderboard(Sources.read(spark, root))


def salesperson_commission(spark: SparkSession, root: str) -> DataFrame:
    """Commission earned per salesperson and year."""
    return build_salesperson_commission(Sources.read(spark, root))


def late_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Share of shipped orders that left after their due date."""
    return build_late_shipments(Sources.read(spark, root))


def order_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose sub-total disagrees with the sum of their lines."""
    return build_order_total_reconciliation(Sources.read(spark, root))


def quota_attainment(spark: SparkSession, root: str) -> DataFrame:
    """Sales against quota per salesperson and quota period."""
    return build_quota_attainment(Sources.read(spark, root))


def salesperson_annual_review(spark: SparkSession, root: str) -> DataFrame:
    """Yearly quota, sales, attainment, commission and rank per salesperson."""
    return build_salesperson_annual_review(Sources.read(spark, root))
