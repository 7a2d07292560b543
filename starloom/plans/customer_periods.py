"""Distinct customers of any period, from one stored summary for each day.

A summary is a theta sketch: summaries of several days can be united, and subtracted from one another, without
the orders.  Up to about 16,000 customers the answers are exact; beyond that they are off by about 0.8% of
all customers in the periods involved (one standard deviation).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import utc_date
from starloom.operators.revisions import current_orders
from starloom.plans.load import replace_table
from starloom.session import scratch_path
from starloom.sources import Sources

_LOG_ENTRIES = 14


def build_daily_customers(src: Sources) -> DataFrame:
    """(day, customers): the summary of the customers of each order day."""
    orders = current_orders(src.order_header, ["order_date", "customer_id"])
    return orders.groupBy(utc_date("order_date").alias("day")).agg(F.theta_sketch_agg("customer_id", _LOG_ENTRIES).alias("customers"))


def customers_of_periods(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated customers, gained and lost customers for each row of ``periods``.

    ``periods`` has first_day, last_day, previous_first_day and previous_last_day, all included; its rows are returned
    with three more columns.  A period without orders has no customers.  ``daily`` may also hold summaries of longer spans
    under their first day, if no period cuts a span.
    """
    bounds = ["first_day", "last_day", "previous_first_day", "previous_last_day"]
    days = periods.select(*bounds).distinct().select(
        *bounds, F.explode(F.array_union(F.sequence("first_day", "last_day"), F.sequence("previous_first_day", "previous_last_day"))).alias("day"))

    def united(first: str, last: str) -> Column:
        return F.theta_union_agg(F.when(F.col("day").between(F.col(first), F.col(last)), F.col("customers")), _LOG_ENTRIES)

    found = days.join(daily, "day").groupBy(*bounds).agg(united(*bounds[:2]).alias("now"), united(*bounds[2:]).alias("before"))

    def estimate(sketch: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch).cast("double"), F.lit(0.0))

    def only(some: str, others: str) -> Column:
        return estimate(F.coalesce(F.theta_difference(some, others), F.col(some)))

    return periods.join(found, bounds, "left").select(
        *periods.columns, estimate(F.col("now")).alias("customers"), only("now", "before").alias("gained"), only("before", "now").alias("lost"))


def customers_by_period(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Store daily customer summaries; answer for every month the twelve months up to it against the twelve before."""
    warehouse_root = (warehouse_root or scratch_path(spark, "warehouse")).rstrip("/")
    daily = replace_table(build_daily_customers(Sources.read(spark, root)), f"{warehouse_root}/daily_customers")
    monthly = daily.groupBy(F.trunc("day", "MM").alias("day")).agg(F.theta_union_agg("customers", _LOG_ENTRIES).alias("customers"))
    span = daily.agg(F.trunc(F.min("day"), "MM").alias("low"), F.max("day").alias("high")).where("low is not null")
    months = span.select(F.explode(F.expr("sequence(low, high, interval 1 month)")).alias("month"))
    periods = months.select(F.last_day("month").alias("period_end"), F.add_months("month", -11).alias("first_day"), F.last_day("month").alias("last_day"),
                            F.add_months("month", -23).alias("previous_first_day"), F.last_day(F.add_months("month", -12)).alias("previous_last_day"))
    return customers_of_periods(monthly, periods).select("period_end", "customers", "gained", "lost")
