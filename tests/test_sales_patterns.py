"""Purchase sequences, the sales cube and employee profiles against plain versions.  All rows are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from starloom.plans.cube import internet_sales_cube
from starloom.plans.profile import build_employee_profile
from starloom.plans.sequences import frequent_sequences
from starloom.sources import Sources
from support import data_dir
from test_development import staff

DAY0 = dt.date(2014, 1, 1)


def test_sequences_equal_following_every_purchase(spark):
    r = random.Random(7)
    bought = {(c, r.choice("abc"), r.randrange(150)) for c in range(25) for _ in range(r.randrange(1, 14))}
    followed = defaultdict(set)

    def follow(customer, items, last):
        for c, item, day in bought:
            if c == customer and (last is None or 1 <= day - last <= 30):
                followed[(*items, item)].add(customer)
                follow(customer, (*items, item), day)

    for c in range(25):
        follow(c, (), None)
    want = {k: len(v) for k, v in followed.items() if len(k) > 1 and len(v) >= 0.12 * 25}
    rows = spark.createDataFrame([(c, i, DAY0 + dt.timedelta(d)) for c, i, d in bought] * 2, "customer long, item string, day date")
    got = frequent_sequences(rows, support="0.12").collect()
    assert {tuple(x["items"]): x.customers for x in got} == want and len(got) == len(want) > 20 and max(map(len, want)) > 2
    assert all(x.support == pytest.approx(x.customers / 25) for x in got)


def test_one_day_is_no_sequence(spark):
    rows = [(1, "a", DAY0), (1, "b", DAY0), (1, "c", DAY0 + dt.timedelta(31)), (2, "a", DAY0), (2, "b", DAY0 + dt.timedelta(30)), (3, None, DAY0)]
    got = frequent_sequences(spark.createDataFrame(rows, "customer long, item string, day date"), support="0.5").collect()
    assert [tuple(x) for x in got] == [(["a", "b"], 1, 0.5)]
    assert frequent_sequences(spark.createDataFrame([], "customer long, item string, day date")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cube_equals_adding_up_every_line(spark, scale):
    def table(name):
        return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()

    orders = {}
    for o in table("order_header"):
        if o["revision_number"] >= orders.get(o["sales_order_id"], o)["revision_number"]:
            orders[o["sales_order_id"]] = o
    names = {s["product_subcategory_id"]: s["category_name"] for s in table("product_subcategory") if s["category_name"] is not None}
    products = {p["product_id"]: p["product_subcategory_id"] for p in table("product") if p["product_subcategory_id"] in names}
    cells = defaultdict(lambda: [Decimal(0), set(), set()])
    for line in {x["sales_order_detail_id"]: x for x in table("order_detail")}.values():
        order, subcategory = orders.get(line["sales_order_id"]), products.get(line["product_id"])
        if not order or not order["online_order_flag"] or subcategory is None:
            continue
        amount = (line["order_qty"] * line["unit_price"] * (1 - line["unit_price_discount"])).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        product, date = (names[subcategory], subcategory), (order["order_date"].year, (order["order_date"].month + 2) // 3, order["order_date"].month)
        for p in range(3):
            for d in range(4):
                for place in (None, order["territory_id"]):
                    cell = cells[(*product[:p], *[None] * (2 - p), *date[:d], *[None] * (3 - d), place)]
                    cell[0] += amount
                    cell[1].add(line["sales_order_id"])
                    cell[2].add(order["customer_id"])
    got = internet_sales_cube(spark, data_dir(scale)).collect()
    assert len(got) == len(cells)
    assert {tuple(r)[:6]: tuple(r)[6:] for r in got} == {k: (v[0], len(v[1]), len(v[2])) for k, v in cells.items()}


def test_profiles_worked_out_by_hand(spark, staff):
    person = spark.createDataFrame([(1, "Ann", "Li")], "business_entity_id long, first_name string, last_name string")
    src = Sources.of(spark, {**staff._frames, "person": person})
    got = {r.business_entity_id: tuple(r)[1:3] + (r.department_name, r.manager_id, r.reviews, r.last_rating, r.mean_rating, r.trainings, r.training_hours)
           for r in build_employee_profile(src).collect()}
    assert got == {1: ("Ann", "Li", "Sales", None, 3, 4, 4.0, 1, Decimal(8)), 2: (None, None, "Tools", 1, 2, 1, 2.5, 2, Decimal(16)),
                   4: (None, None, "Sales", 1, 0, None, None, 0, Decimal(0))}
