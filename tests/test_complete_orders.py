"""Releasing orders from two streams.  All orders are made up for the tests."""

import datetime as dt
from decimal import Decimal

from starloom.streaming.complete_orders import CompleteOrders, header_arrivals, line_arrivals

T0 = dt.datetime(2014, 1, 1)


def at(days, seconds=0):
    return T0 + dt.timedelta(days, seconds)


def batch(spark, headers, lines):
    """Headers are (order, revision, sub total, moment), lines (order, line, quantity at price 2, moment)."""
    header = spark.createDataFrame([(o, r, Decimal(s), m) for o, r, s, m in headers],
                                   "sales_order_id long, revision_number int, sub_total decimal(19,4), modified_date timestamp")
    line = spark.createDataFrame([(o, k, q, Decimal(2), Decimal(0), m) for o, k, q, m in lines],
                                 "sales_order_id long, sales_order_detail_id long, order_qty int, unit_price decimal(19,4), unit_price_discount decimal(19,4), modified_date timestamp")
    return header_arrivals(header).unionByName(line_arrivals(line))


def test_orders_are_released_once(spark, tmp_path):
    spark.sparkContext.getCheckpointDir() or spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    orders = CompleteOrders(spark, str(tmp_path / "state"))
    batches = [
        batch(spark, [(1, 1, 4, at(0)), (2, 1, 6, at(0)), (3, 1, 2, at(0)), (5, 1, 2, at(0)), (6, 1, 0, at(0))],
              [(1, 11, 2, at(0)), (2, 21, 2, at(1)), (2, 21, 2, at(1)), (4, 41, 1, at(1))]),
        batch(spark, [(1, 2, 9, at(2)), (2, 2, 4, at(3))], [(5, 51, 1, at(30)), (3, 31, 1, at(30, 1))]),
        batch(spark, [(7, 1, 2, at(40))], [(2, 22, 1, at(35)), (7, 71, 2, at(41))]),
    ]
    seen = []
    for k, rows in enumerate(batches):
        orders.apply(rows, k)
        orders.apply(rows, k)  # replayed after a failure
        seen.append(sorted(map(tuple, orders.read().collect())))
    complete = {1: at(0), 2: at(3), 5: at(30)}  # 5 arrives in the last second that counts, 3 one second later
    first = {4: at(1)}
    assert seen[0] == [(1, at(0), "complete", at(0))]
    assert seen[1] == [(k, at(0), "complete", v) for k, v in complete.items()]
    assert seen[2] == sorted([*seen[1], *((k, first.get(k, at(0)), "overdue", None) for k in (3, 4, 6))])  # 7 is undecided
