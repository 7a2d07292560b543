"""Months in which a territory's sales moved to another level for good."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import month_start, utc_date
from starloom.operators.revisions import current_orders
from starloom.sources import Sources


def level_segments(values: list[Fraction]) -> list[int]:
    """Where to cut a series so that squared distances from the segments' means, plus a price for each segment, are least.

    The price is 3 x ln(length) times half the mean squared step between neighbours, an estimate of the noise.
    Of equal totals the fewest segments win, then the earliest cuts.  Returns the segments' first positions.  Sums are exact.
    """
    n = len(values)
    steps = sum((b - a) ** 2 for a, b in zip(values, values[1:]))
    if not steps:
        return [0]
    price = 3 * math.log(n) * float(steps / (2 * (n - 1)))
    sums, squares = [Fraction(0)], [Fraction(0)]
    for x in values:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)
    best: list[tuple[Fraction, list[int]]] = [(Fraction(0), [])]  # of the first j values
    for j in range(1, n + 1):
        chosen = None
        for i in range(j):
            spread = squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i)
            cost, cuts = best[i][0] + spread, [*best[i][1], i]
            if chosen is not None:
                dearer, more = cost - chosen[0], len(cuts) - len(chosen[1])
                total = float(dearer) + more * price if more else dearer
                if total > 0 or total == 0 and (len(cuts), cuts) >= (len(chosen[1]), chosen[1]):
                    continue
            chosen = cost, cuts
        best.append(chosen)
    return best[n][1]


def _segments(months: pd.DataFrame) -> pd.DataFrame:
    sales = {m.year * 12 + m.month - 1: Fraction(x) for m, x in zip(months["month"], months["sales"])}
    first, n = min(sales), max(sales) - min(sales) + 1
    values = [sales.get(first + k, Fraction(0)) for k in range(n)]
    starts = level_segments(values)

    def day(k: int) -> dt.date:
        return dt.date((first + k) // 12, (first + k) % 12 + 1, 1)

    return pd.DataFrame([(months["territory_id"].iloc[0], day(a), day(b - 1), float(sum(values[a:b]) / (b - a)))
                         for a, b in zip(starts, [*starts[1:], n])], columns=["territory_id", "from_month", "to_month", "mean_sales"])


def build_sales_level_shifts(src: Sources) -> DataFrame:
    """Per territory its months of sales, cut into segments of one level each.

    Spark adds up the orders; only one number for each month of a territory reaches the search for levels.
    """
    orders = current_orders(src.order_header, ["territory_id", "order_date", "total_due"])
    monthly = orders.groupBy("territory_id", month_start(utc_date("order_date")).alias("month")).agg(F.sum("total_due").alias("sales"))
    return monthly.groupBy("territory_id").applyInPandas(_segments, "territory_id long, from_month date, to_month date, mean_sales double")


def sales_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of months with one level of sales, per territory."""
    return build_sales_level_shifts(Sources.read(spark, root))
