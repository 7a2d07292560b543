"""Warehouse loads on the hand-sized fixture, checked against results worked
out by hand."""

from decimal import Decimal

import pytest

from fixture import golden_sources
from starloom.plans import dimensions as D
from starloom.plans import facts as T
from starloom.plans import reports as R
from starloom.plans.facts import Dimensions


@pytest.fixture(scope="module")
def dims(spark):
    return Dimensions(golden_sources(spark))


EXPECTED_ROWS = {
    "dim_employee": 6, "dim_training": 7, "dim_manager": 3, "dim_department": 3, "dim_job_role": 6,
    "dim_sales": 5, "dim_product_sales": 4, "dim_customer": 7,
}
EXPECTED_FACT_ROWS = {
    "fact_man_power": 8, "fact_employee_performance": 5, "fact_manager_sales": 2,
    "fact_employee_training": 10, "fact_internet_sales": 4,
}


@pytest.mark.parametrize("name", sorted(EXPECTED_ROWS))
def test_dimension_row_counts(dims, name):
    assert dims[name].count() == EXPECTED_ROWS[name]


@pytest.mark.parametrize("name", sorted(EXPECTED_FACT_ROWS))
def test_fact_row_counts(dims, name):
    assert T.BUILDERS[name](dims).count() == EXPECTED_FACT_ROWS[name]


def test_training_numbering_and_duration(dims):
    rows = sorted((r.training_id, r.department_id, r.training_duration, r.training_name, r.training_location)
                  for r in dims["dim_training"].collect())
    assert [r[1] for r in rows] == [3, 1, 3, 12, 1, 3, 3]
    assert [r[2] for r in rows] == [23, 21, 23, 22, 21, 23, 23]
    assert rows[0][3] == "Training 1" and rows[3][4] == "Location 12"


def test_manager_names_keep_the_space_for_a_missing_last_name(dims):
    names = {r.manager_id: r.manager_name for r in dims["dim_manager"].collect()}
    assert set(names) == {1, 4, 6}
    assert names[6] == "Sam "


def test_department_headcount_counts_assignment_rows(dims):
    got = {(r.department_id, r.number_of_employees) for r in dims["dim_department"].collect()}
    assert got == {(1, 2), (3, 4), (12, 1)}


def test_job_roles_are_numbered_by_title_then_department(dims):
    got = [(r.job_role_id, r.job_title, r.department_id) for r in dims["dim_job_role"].orderBy("job_role_id").collect()]
    assert [t for _, t, _ in got] == ["assistant manager", "Buyer", "Engineering Manager", "Sales Manager",
                                      "Sales Representative", "Sales Representative"]
    assert [d for _, _, d in got][-2:] == [1, 3]


def test_salesperson_rounding_and_left_joins(dims):
    rows = {(r.sales_person_id, str(r.quota_date)): r for r in dims["dim_sales"].collect()}
    assert rows[(1, "2013-01-01")].current_total_sales == Decimal("30.01")
    assert rows[(1, "2013-04-01")].current_total_sales == Decimal("30.01")
    assert rows[(2, "2013-01-01")].commission_pct == Decimal("0.02")
    assert rows[(2, "2013-01-01")].sales_last_year == Decimal("1000.01")
    assert rows[(5, "2013-01-01")].commission_pct == Decimal("0.01")
    assert rows[(5, "2013-01-01")].current_total_sales is None


def test_customer_total_is_rounded_once(dims):
    totals = {r.sales_order_id: r.total_due for r in dims["dim_customer"].collect()}
    assert totals[103] == Decimal("100.00")
    assert 104 not in totals  # customer 23 has no phone


def test_manpower_counts_titles_company_wide(dims):
    got = {(r.department_id, r.manager_id, r.job_role_id, r.number_of_employees)
           for r in T.build_fact_man_power(dims).collect()}
    assert got == {(1, 4, 3, 1), (1, 4, 5, 3), (3, 1, 1, 1), (3, 1, 4, 1), (3, 1, 6, 3), (3, 6, 1, 1),
                   (3, 6, 4, 1), (3, 6, 6, 3)}


def test_training_fact_matches_ids_to_row_numbers(dims):
    rows = T.build_fact_employee_training(dims).where("employee_id = 4").collect()
    assert {r.training_category for r in rows} == {"Purchasing"}
    assert {r.department_name for r in rows} == {"Engineering"}


def test_quota_outside_calendar_is_dropped(dims):
    dates = {str(r.quota_date) for r in T.build_fact_employee_performance(dims).collect()}
    assert "2015-01-01" not in dates


def test_internet_sales_repeats_order_total(dims):
    rows = T.build_fact_internet_sales(dims).collect()
    assert {(r.address_id, r.product_id) for r in rows} == {(1, 1), (1, 3), (2, 1), (2, 3)}
    assert {r.total_due for r in rows} == {Decimal("100.00")}
    assert {r.list_price for r in rows} == {Decimal("2.35")}


def test_report_row_counts(dims):
    counts = [
        R.report_employee_performance_of(T.build_fact_employee_performance(dims)).count(),
        R.report_employee_training_of(T.build_fact_employee_training(dims)).count(),
        R.report_internet_sales_of(T.build_fact_internet_sales(dims)).count(),
        R.report_man_power_of(T.build_fact_man_power(dims)).count(),
        R.report_manager_sales_of(T.build_fact_manager_sales(dims)).count(),
    ]
    assert counts == [5, 6, 4, 8, 2]


def test_member_properties(dims):
    props = R.report_man_power_properties_of(R.report_man_power_of(T.build_fact_man_power(dims)))
    rows = props.where("fact_man_power_id = 1").collect()
    assert {r.attribute for r in rows} == {"Department Name", "Fact Man Power ID", "Job Title", "Manager Name",
                                           "Number Of Employees"}
    key = [r for r in rows if r.attribute == "Fact Man Power ID"][0]
    assert key.member_caption == "1"
    assert key.member_unique_name == "[Fact Man Power].[Fact Man Power ID].&[1]"


def test_calendar_spot_values(spark):
    cal = {str(r.full_date_alternate_key): r for r in D.build_dim_date(spark).collect()}
    assert len(cal) == 1826
    for day, week, weekday, name in [("2010-01-01", 1, 6, "Friday"), ("2010-01-03", 2, 1, "Sunday"),
                                     ("2012-02-29", 9, 4, "Wednesday"), ("2014-12-31", 53, 4, "Wednesday")]:
        r = cal[day]
        assert (r.week_of_month, r.day_of_week, r.day_name) == (week, weekday, name)
