"""Invariants that tie the warehouse tables together, on every scale."""

import pytest
from pyspark.sql import functions as F

from starloom.plans.facts import Dimensions
from starloom.sources import Sources
from support import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_roster_totals_agree(spark, scale):
    d = Dimensions(Sources.read(spark, data_dir(scale)))
    departments = d["dim_department"].agg(F.sum("number_of_employees")).first()[0]
    roles = d["dim_job_role"].agg(F.sum("employee_count")).first()[0]
    trainings = d["dim_training"].count()
    assert departments == roles == trainings


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_surrogate_keys_are_dense(spark, scale):
    d = Dimensions(Sources.read(spark, data_dir(scale)))
    for name, key in [("dim_training", "training_id"), ("dim_job_role", "job_role_id")]:
        keys = sorted(r[0] for r in d[name].select(key).collect())
        assert keys == list(range(1, len(keys) + 1)), name


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_internet_sales_rows_are_online_orders_of_known_customers(spark, scale):
    from starloom.plans import facts

    d = Dimensions(Sources.read(spark, data_dir(scale)))
    fact = facts.build_fact_internet_sales(d)
    online = d["dim_product_sales"].where("online_order_flag = 1").select("sales_order_id").distinct()
    customers = d["dim_customer"].select("sales_order_id").distinct()
    assert fact.join(online, "sales_order_id", "left_anti").count() == 0
    assert fact.join(customers, "sales_order_id", "left_anti").count() == 0
