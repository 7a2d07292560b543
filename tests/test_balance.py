"""Balanced assignments against the two rules they keep, checked pair by pair.  All rows are made up for the tests."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from starloom.operators.balance import balance
from starloom.plans.assignment import balanced_customer_assignment
from support import data_dir, duck


def near_equal(owners, assigned):
    """``assigned``: item -> (weight, owner)."""
    held = defaultdict(list)
    for weight, owner in assigned.values():
        held[owner].append(weight)
    load = {o: sum(held[o]) for o in owners}
    return all(load[a] * 10 <= load[b] * 11 or all(w + load[b] >= load[a] for w in held[a]) for a in owners for b in owners)


def check(owners, rows):
    """``rows``: (item, weight, own, at)."""
    assigned = {i: (w, at) for i, w, _, at in rows}
    assert len(assigned) == len(rows) and near_equal(owners, assigned)
    for item, weight, own, at in rows:
        if own != at:
            assert not near_equal(owners, assigned | {item: (weight, own)}), f"{item} could go back"


@pytest.mark.parametrize("case", ["one owner has all", "one heavy item", "fewer items than owners", "equal weights", "balanced"])
def test_rules_hold(spark, case):
    r = random.Random(case)
    owners = list(range(6))
    items = {
        "one owner has all": [(k, r.randrange(1, 100), 0) for k in range(80)],
        "one heavy item": [(k, r.randrange(1, 100) if k else 5000, k % 3) for k in range(40)],
        "fewer items than owners": [(k, k + 1, 2) for k in range(4)],
        "equal weights": [(k, 7, k % 2) for k in range(27)],
        "balanced": [(k, 50 + k % 3, k % 6) for k in range(36)],
    }[case]
    frame = spark.createDataFrame([(k, Decimal(w), o) for k, w, o in items], "item long, weight decimal(29,4), own long")
    rows = [tuple(x) for x in balance(frame, spark.createDataFrame([(o,) for o in owners], "owner long")).collect()]
    assert sorted((i, int(w), own) for i, w, own, _ in rows) == items
    check(owners, rows)
    if case == "balanced":
        assert all(own == at for _, _, own, at in rows)


def test_nothing_to_share_out(spark):
    none = spark.createDataFrame([], "item long, weight decimal(29,4), own long")
    assert balance(none, spark.createDataFrame([(1,)], "owner long")).count() == 0
    assert balance(none, spark.createDataFrame([], "owner long")).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_customers_are_shared_out(spark, scale):
    con = duck(data_dir(scale))
    con.execute("""CREATE VIEW o AS SELECT * FROM order_header QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1""")
    people = [p for p, in con.sql("SELECT DISTINCT sales_person_id FROM o WHERE sales_person_id IS NOT NULL").fetchall()]
    want = con.sql("""SELECT customer_id, sum(total_due), arg_max(sales_person_id, (order_date, sales_order_id)) FROM o
                      WHERE sales_person_id IS NOT NULL GROUP BY 1 HAVING sum(total_due) > 0 ORDER BY 1""").fetchall()
    rows = sorted(tuple(x) for x in balanced_customer_assignment(spark, data_dir(scale)).collect())
    assert [x[:3] for x in rows] == want
    check(people, rows)
