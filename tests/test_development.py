"""Trainings, reviews, master records and month closes on rows worked out by hand.

All people, trainings, reviews and orders are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest

from starloom.plans import development as D
from starloom.plans import identity, load, sales
from starloom.plans.load import LoadRefused
from starloom.sources import SOURCE_SCHEMAS, Sources
from support import data_dir

day = dt.date.fromisoformat


def moment(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def sources(spark, **tables):
    frames = {}
    for name, records in tables.items():
        fields = SOURCE_SCHEMAS[name].fieldNames()
        frames[name] = spark.createDataFrame([tuple(r.get(f) for f in fields) for r in records], SOURCE_SCHEMAS[name])
    return Sources.of(spark, frames)


def review(who, when, rating, reviewer=9, modified="2014-01-01"):
    return dict(business_entity_id=who, review_date=day(when), rating=rating, reviewer_id=reviewer, modified_date=moment(modified))


def attended(who, training, when, hours="8"):
    return dict(business_entity_id=who, training_id=training, attended_on=day(when), hours=hours and Decimal(hours))


@pytest.fixture(scope="module")
def staff(spark):
    return sources(
        spark,
        department=[dict(department_id=1, name="Tools"), dict(department_id=2, name="Sales"), dict(department_id=3, name="Art")],
        employee=[dict(business_entity_id=i, gender=g, org_node=node, hire_date=day(hired))
                  for i, g, node, hired in [(1, "F", "/", "2009-01-01"), (2, " m", "/1/", "2009-01-01"), (3, None, None, "2014-06-01"),
                                            (4, "F", "/2/", "2013-12-30")]],
        dept_history=[dict(business_entity_id=i, department_id=d, start_date=day(a), end_date=b and day(b))
                      for i, d, a, b in [(1, 1, "2010-01-01", "2012-12-31"), (1, 3, "2012-12-31", None), (1, 2, "2012-12-31", None),
                                         (2, 1, "2010-01-01", None), (3, 99, "2014-06-01", None), (4, 2, "2013-12-30", None)]],
        training=[dict(training_id=1, name="Lathe", category="Craft ", location="Hall", duration_hours=8),
                  dict(training_id=2, name="Saw", category="craft", duration_hours=4), dict(training_id=3, name="Talk", duration_hours=2)],
        training_attendance=[attended(1, 1, "2012-12-30"), attended(1, 1, "2012-12-30"), attended(1, 1, "2012-12-31", None),
                             attended(2, 2, "2012-06-01"), attended(2, 3, "2009-06-01"), attended(2, 1, "2012-06-01", "0"),
                             attended(7, 1, "2012-06-01"), attended(2, 8, "2012-06-01")],
        employee_review=[review(1, "2012-03-01", 2), review(1, "2012-03-01", 3, modified="2014-02-01"), review(1, "2013-03-01", 5),
                         review(1, "2014-03-01", 4, reviewer=1), review(2, "2012-03-01", 4), review(2, "2012-03-01", 4),
                         review(2, "2013-03-01", 5), review(2, "2013-03-01", None, modified="2014-02-01"), review(2, "2013-09-01", 0),
                         review(2, "2013-10-01", 1, reviewer=8), review(7, "2013-03-01", 3)])


def test_attendance_names_the_department_of_the_day(staff):
    got = {(r.employee_id, r.training_id, str(r.attended_on), r.department_id, r.department_name, r.hours)
           for r in D.build_fact_training_attendance(staff).collect()}
    assert got == {(1, 1, "2012-12-30", 1, "Tools", Decimal(8)), (1, 1, "2012-12-31", 2, "Sales", None),
                   (2, 2, "2012-06-01", 1, "Tools", Decimal(8)), (2, 3, "2009-06-01", None, None, Decimal(8))}
    reasons = sorted((r.business_entity_id, r.training_id, r.reason) for r in D.judged_attendance(staff).where("reason is not null").collect())
    assert reasons == [(2, 8, "unknown training"), (7, 1, "unknown employee")]


def test_latest_version_of_a_review_decides(staff):
    got = {(r.employee_id, str(r.review_date), r.department_id, r.rating, r.previous_rating)
           for r in D.build_fact_performance_review(staff).collect()}
    assert got == {(1, "2012-03-01", 1, 3, None), (1, "2013-03-01", 2, 5, 3), (1, "2014-03-01", 2, 4, 5),
                   (2, "2012-03-01", 1, 4, None), (2, "2013-10-01", 1, 1, 4)}
    reasons = {(r.business_entity_id, str(r.review_date), r.reason) for r in D.judged_reviews(staff).where("reason is not null").collect()}
    assert reasons == {(2, "2013-03-01", "unfinished"), (2, "2013-09-01", "invalid rating"), (7, "2013-03-01", "unknown employee")}


def test_analyses_of_trainings_and_reviews(staff):
    attendance, reviews = D.build_fact_training_attendance(staff), D.build_fact_performance_review(staff)
    assert {tuple(r) for r in D.build_training_participation(attendance).collect()} == {
        (1, "Tools", "craft", 2, 2), (2, "Sales", "craft", 1, 1), (None, None, None, 1, 1)}
    assert {tuple(r) for r in D.build_performance_review_summary(staff, reviews).collect()} == {
        (1, "Tools", 2012, "F", 1, 3.0, 0, 0), (2, "Sales", 2013, "F", 1, 5.0, 1, 0), (2, "Sales", 2014, "F", 1, 4.0, 0, 1),
        (1, "Tools", 2012, "M", 1, 4.0, 0, 0), (1, "Tools", 2013, "M", 1, 1.0, 0, 1)}
    assert {tuple(r) for r in D.build_reviewer_calibration(reviews).collect()} == {(9, 3, 4.0, 4.0), (8, 1, 1.0, 1.0)}
    # Employee 1 went from 3 to 5 around training 1, employee 2 from 4 to 1 around training 2.
    assert [tuple(r) for r in D.build_rating_change_after_training(attendance, reviews).collect()] == [("craft", 2, 3.5, 3.0)]
    # Employee 1 was reviewed in 2014, 3 has no known department, 2 waits since October and 4 since hiring.
    assert {tuple(r) for r in D.build_overdue_reviews(staff, reviews).collect()} == {
        (2, 1, day("2013-10-01"), 456), (4, 1, None, 366)}


def test_a_too_long_name_keeps_the_previous_training_fact(spark, tmp_path):
    root = str(tmp_path)
    D.fact_training_attendance(spark, data_dir("sf0.001"), root)
    before = load.read_table(spark, root, "fact_training_attendance").count()
    assert before > 0 and spark.read.parquet(f"{root}/quarantine_training_attendance").where("reason is null").count() == 0
    rows = spark.createDataFrame([(1, "x" * 101, 1, day("2014-01-01"))], "training_id long, training_name string, employee_id long, attended_on date")
    with pytest.raises(LoadRefused):
        load.load_table(rows, "fact_training_attendance", f"{root}/fact_training_attendance")
    assert load.read_table(spark, root, "fact_training_attendance").count() == before


def test_master_records_follow_chains_but_not_phones(spark):
    def person(i, first, emails, phones, modified):
        return dict(business_entity_id=i, first_name=first, last_name="Li", email_addresses=emails,
                    phones=phones and [dict(number=n) for n in phones], modified_date=moment(modified))

    src = sources(spark, person=[
        person(1, "Ann", ["a@x.org"], ["1"], "2012-01-01"), person(2, "ann ", [" A@x.org", "b@x.org", None], ["2", None], "2013-01-01"),
        person(3, "ANN", ["B@X.org"], None, "2013-01-01"), person(4, "Bob", ["a@x.org"], ["1"], "2012-01-01"),
        person(5, None, None, [], "2012-01-01")])
    found = {tuple(map(lambda v: tuple(v) if isinstance(v, list) else v, r))
             for r in identity.build_person_master(src, identity.build_person_master_map(src)).collect()}
    assert found == {(1, (1, 2, 3), "ann ", "Li", ("a@x.org", "b@x.org"), ("1", "2")), (4, (4,), "Bob", "Li", ("a@x.org",), ("1",)),
                     (5, (5,), None, "Li", (), ())}


def test_month_close_takes_the_revision_known_then(spark):
    def order(i, revision, total, modified, ordered="2014-01-05"):
        return dict(sales_order_id=i, revision_number=revision, total_due=Decimal(total), modified_date=moment(modified), order_date=moment(ordered))

    src = sources(spark, order_header=[
        order(1, 1, 10, "2014-01-05"), order(1, 1, 10, "2014-01-05"), order(1, 2, 11, "2014-01-31T23:59:59"), order(1, 3, 15, "2014-02-01"),
        order(2, 1, 100, "2014-02-01"), order(3, 1, 7, "2014-01-06"), order(4, 1, 5, "2014-03-01", "2014-02-28")])
    assert sorted(tuple(r) for r in sales.build_month_close_restatement(src).collect()) == [
        (day("2014-01-01"), Decimal(18), Decimal(122), 1, 1), (day("2014-02-01"), Decimal(0), Decimal(5), 1, 0)]


def test_load_history_keeps_earlier_runs(spark):
    rows = load.warehouse_load_history(spark, data_dir("odd")).collect()
    runs = [{tuple(r)[1:4] + (tuple(r.failing_checks),) for r in rows if r.run_id == n} for n in (1, 2)]
    assert len(rows) == 28 and len(runs[0]) == 14 and runs[0] == runs[1]
    assert all(r.written == (not r.failing_checks) for r in rows)
