"""Physical plans of the jobs stay on the JVM and avoid Cartesian products."""

import pytest

from starloom.catalog import jobs
from support import data_dir

# Jobs whose result is a plan over the sources (not a summary already computed).
PLANNED = sorted(set(jobs()) - {"build_warehouse", "create_warehouse_schema", "ingest_sources"})


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_evaluation_and_no_cartesian_product(spark, name):
    plan = _plan(jobs()[name](spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_scans_are_pruned(spark):
    plan = _plan(jobs()["sales_by_territory_month"](spark, data_dir("sf0.001")))
    assert "comment" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_current_orders_are_limited_before_the_shuffle(spark):
    plan = _plan(jobs()["sales_by_territory_month"](spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_order_lines_are_repartitioned_once_by_order(spark):
    plan = _plan(jobs()["dim_product_sales"](spark, data_dir("sf0.001")))
    lines_and_headers = plan.count("REPARTITION_BY_NUM")
    assert lines_and_headers == 2 and "REPARTITION_BY_COL" not in plan


def test_open_assignment_filter_reaches_the_scan(spark):
    plan = _plan(jobs()["headcount_demographics"](spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNull(end_date)" in plan
