"""Quotas as known, customers of periods, influence and level shifts against plain versions.  All rows are made up for the tests."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.operators.influence import influence
from starloom.plans.customer_periods import build_daily_customers, customers_by_period, customers_of_periods
from starloom.plans.level_shifts import build_sales_level_shifts, level_segments
from starloom.plans.quotas import build_quota_history_as_known, quota_history_as_known, quota_on
from starloom.sources import SOURCE_SCHEMAS, Sources
from support import data_dir

day = dt.date.fromisoformat
T0 = dt.datetime(2014, 1, 1)


def quotas(spark, rows):
    return Sources.of(spark, {"sales_quota_history": spark.createDataFrame(
        [(p, d, Decimal(q), m) for p, d, q, m in rows], "business_entity_id long, quota_date date, sales_quota decimal(19,4), modified_date timestamp")})


def test_quota_history_worked_out_by_hand(spark):
    def at(k):
        return T0 + dt.timedelta(k)

    rows = [(1, day("2014-01-01"), 5, at(0)), (1, day("2014-07-01"), 6, at(1)), (1, day("2014-04-01"), 7, at(2)), (1, day("2014-01-01"), 8, at(3)),
            (1, day("2014-01-01"), 8, at(4)), (2, day("2014-01-01"), 1, at(9))]
    got = {(r[0], str(r[1]), r[2] and str(r[2]), r[3], r[4], int(r[5])) for r in build_quota_history_as_known(quotas(spark, rows + rows[:2])).collect()}
    assert got == {(1, "2014-01-01", None, at(0), at(1), 5), (1, "2014-01-01", "2014-07-01", at(1), at(2), 5), (1, "2014-01-01", "2014-04-01", at(2), at(3), 5),
                   (1, "2014-01-01", "2014-04-01", at(3), None, 8), (1, "2014-04-01", "2014-07-01", at(2), None, 7), (1, "2014-07-01", None, at(1), None, 6),
                   (2, "2014-01-01", None, at(9), None, 1)}


def test_quota_history_answers_every_day_and_moment(spark):
    r = random.Random(5)
    rows = [(r.randrange(3), day("2014-01-01") + dt.timedelta(r.randrange(6)), r.randrange(3), T0 + dt.timedelta(k // 2)) for k in range(40)]
    rows = list({(p, d, m): (p, d, q, m) for p, d, q, m in rows}.values())
    history = build_quota_history_as_known(quotas(spark, rows)).checkpoint()
    spans = history.collect()
    for k, moment in itertools.product(range(8), [T0 + dt.timedelta(hours=12 * h) for h in range(-1, 42)]):
        on = day("2014-01-01") + dt.timedelta(k)
        want = {}
        for p, d, q, m in sorted(rows, key=lambda x: (x[1], x[3])):
            if m <= moment and d <= on:
                want[p] = q
        got = [(s.sales_person_id, int(s.sales_quota)) for s in spans if s.valid_from <= on and (s.valid_to is None or s.valid_to > on)
               and s.known_from <= moment and (s.known_to is None or s.known_to > moment)]
        assert sorted(got) == sorted(want.items())
    assert {x.sales_person_id: int(x.sales_quota) for x in quota_on(history, on, moment).collect()} == want


def test_quota_history_is_stored(spark, tmp_path):
    rows = quota_history_as_known(spark, data_dir("odd"), str(tmp_path))
    assert rows.count() == spark.read.parquet(f"{tmp_path}/quota_history_as_known").count() > 0


def customers(spark, root):
    newest = {}
    for r in spark.read.parquet(f"{root}/order_header.parquet").select("sales_order_id", "revision_number", F.to_date("order_date"), "customer_id").collect():
        newest[r[0]] = max(newest.get(r[0], (0,)), (r[1], r[2], r[3]))
    found = defaultdict(set)
    for _, on, customer in newest.values():
        found[on].add(customer)
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_customers_of_every_year_up_to_a_month(spark, scale):
    by_day = customers(spark, data_dir(scale))
    got = customers_by_period(spark, data_dir(scale)).collect()
    first, last = min(by_day), max(by_day)
    assert len(got) == (last.year - first.year) * 12 + last.month - first.month + 1
    for r in got:
        def year(back):
            low = r.period_end.year * 12 + r.period_end.month - 12 - 12 * back
            return {c for d, own in by_day.items() if low <= d.year * 12 + d.month - 1 < low + 12 for c in own}
        now, before = year(0), year(1)
        assert (r.customers, r.gained, r.lost) == pytest.approx((len(now), len(now - before), len(before - now)), abs=0.05 * len(now | before))


def test_customers_of_odd_periods(spark):
    by_day = customers(spark, data_dir("sf0.001"))
    bounds = [tuple(map(day, x)) for x in [("2012-03-05", "2012-03-20", "2011-01-01", "2012-03-04"), ("2012-03-05", "2012-05-20", "2012-04-01", "2013-01-01"),
                                           ("1999-01-01", "1999-01-02", "2012-01-01", "2012-12-31")]]
    periods = spark.createDataFrame(bounds, "first_day date, last_day date, previous_first_day date, previous_last_day date")
    for r in customers_of_periods(build_daily_customers(Sources.read(spark, data_dir("sf0.001"))), periods).collect():
        now, before = ({c for d, own in by_day.items() if a <= d <= b for c in own} for a, b in (r[:2], r[2:4]))
        assert r[4:] == (len(now), len(now - before), len(before - now))


def test_influence_equals_solved_equations(spark):
    r = np.random.default_rng(3)
    pairs = {(int(u), int(v)): float(w) for u, v, w in zip(r.integers(0, 30, 90), r.integers(0, 40, 90), r.integers(1, 6, 90)) if u != v}
    nodes = sorted({n for pair in pairs for n in pair})
    moved = np.zeros((len(nodes), len(nodes)))
    for (u, v), w in pairs.items():
        moved[nodes.index(v), nodes.index(u)] = w
    moved = np.where(moved.sum(axis=0) > 0, moved / np.maximum(moved.sum(axis=0), 1), 1 / len(nodes))
    want = np.linalg.solve(np.eye(len(nodes)) - 0.85 * moved, np.full(len(nodes), 0.15 / len(nodes)))
    got = dict(map(tuple, influence(spark.createDataFrame([(*k, w) for k, w in pairs.items()], "a long, b long, w double"), "a", "b", "w").collect()))
    assert [got[n] for n in nodes] == pytest.approx(want, rel=1e-4) and len(got) == len(nodes)


def test_segments_equal_trying_all_cuts():
    r = random.Random(6)
    for _ in range(150):
        n = r.randrange(1, 9)
        values = [Fraction(r.choice([0, 1, 10, 11, 10])) for _ in range(n)]
        step = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * max(n - 1, 1))
        best = None
        for k in range(n):
            for cuts in itertools.combinations(range(1, n), k):
                cost = 0
                for a, b in zip((0, *cuts), (*cuts, n)):
                    mean = sum(values[a:b]) / (b - a)
                    cost += sum((x - mean) ** 2 for x in values[a:b])
                total = (round(float(cost) + 3 * float(step) * math.log(n) * (k + 1), 9), k, cuts)
                best = min(best or total, total)
        assert level_segments(values) == [0, *best[2]]
        assert level_segments([x * 7 for x in values]) == [0, *best[2]]


def test_level_shifts_count_months_without_orders(spark):
    def order(i, revision, territory, month, total):
        values = dict(sales_order_id=i, revision_number=revision, territory_id=territory, order_date=dt.datetime(2013, month, 2), total_due=Decimal(total))
        return tuple(values.get(f) for f in SOURCE_SCHEMAS["order_header"].fieldNames())

    rows = [order(m, 1, 1, m, 100 + m % 2) for m in (1, 2, 3, 4, 5)] + [order(20, 1, 1, 11, 3), order(30, 1, 2, 4, 9), order(30, 2, 2, 4, 8)]
    src = Sources.of(spark, {"order_header": spark.createDataFrame(rows, SOURCE_SCHEMAS["order_header"])})
    got = {(r[0], r[1].month, r[2].month, round(r[3], 3)) for r in build_sales_level_shifts(src).collect()}
    assert got == {(1, 1, 5, 100.6), (1, 6, 11, 0.5), (2, 4, 4, 8.0)}
