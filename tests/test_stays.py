"""Overlapping stays and retention, against day-by-day and hand-worked results.  All stays are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from starloom.plans.stays import build_colleague_overlap, build_department_retention_curve
from starloom.sources import Sources, read_source
from support import data_dir

SCHEMA = "business_entity_id long, department_id long, shift_id int, start_date date, end_date date, modified_date timestamp"
LAST = dt.date(2014, 12, 31)


def history(spark, rows):
    return Sources.of(spark, {"dept_history": spark.createDataFrame([(e, d, 1, a, b, None) for e, d, a, b in rows], SCHEMA)})


def day_by_day(rows):
    days = defaultdict(set)
    for e, d, a, b in rows:
        if b is None or b >= a:
            days[e, d] |= {a + dt.timedelta(k) for k in range((min(b or LAST, LAST) - a).days + 1)}
    out = set()
    for (e, d), own in days.items():
        if own:
            shared = [len(own & other) for (f, g), other in days.items() if g == d and f != e]
            out.add((e, d, len(own), sum(map(bool, shared)), sum(shared)))
    return out


@pytest.mark.parametrize("seed", range(3))
def test_overlap_equals_counting_days(spark, seed):
    r = random.Random(seed)
    rows = []
    for _ in range(120):
        start = LAST - dt.timedelta(r.randrange(-20, 1200))
        rows.append((r.randrange(40), r.randrange(3), start, r.choice([None, *[start + dt.timedelta(r.randrange(-3, 150))] * 9])))
    rows += rows[:10]
    got = build_colleague_overlap(history(spark, rows)).collect()
    assert len(got) == len({(x.business_entity_id, x.department_id) for x in got})
    assert set(map(tuple, got)) == day_by_day(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_overlap_of_source_tables(spark, scale):
    rows = read_source(spark, data_dir(scale), "dept_history").select("business_entity_id", "department_id", "start_date", "end_date").collect()
    got = build_colleague_overlap(Sources.read(spark, data_dir(scale)))
    assert set(map(tuple, got.collect())) == day_by_day([tuple(x) for x in rows])


def test_retention_worked_out_by_hand(spark):
    day = dt.date.fromisoformat
    rows = [(1, 7, "2014-01-01", "2014-01-11"), (2, 7, "2014-02-01", "2014-02-11"), (3, 7, "2014-12-26", None), (4, 7, "2014-03-01", "2014-03-31"),
            (5, 7, "2014-12-01", "2015-01-05"), (5, 7, "2013-05-01", "2013-05-01"), (6, 7, "2014-05-01", "2014-04-01"), (7, 7, "2015-01-01", None),
            (8, 9, "2012-01-01", None)]
    rows = [(e, d, day(a), b and day(b)) for e, d, a, b in rows]
    got = sorted(tuple(x) for x in build_department_retention_curve(history(spark, rows + rows[:1])).collect())
    # 2014: lengths 10, 10 and 30 ended; 5 and 30 days are still running.
    assert got == [(7, 2013, 0, 1, 1, 0.0), (7, 2014, 0, 5, 0, 1.0), (7, 2014, 10, 4, 2, 0.5), (7, 2014, 30, 2, 1, 0.25), (9, 2012, 0, 1, 0, 1.0)]


def test_no_history(spark):
    assert build_colleague_overlap(history(spark, [])).count() == build_department_retention_curve(history(spark, [])).count() == 0
