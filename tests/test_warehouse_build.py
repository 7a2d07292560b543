"""Full loads: failing tables are reported and not written, clean ones are."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from fixture import T0, golden_sources
from starloom.plans import load
from starloom.session import scratch_path
from starloom.sources import SOURCE_TABLES


def _failing(spark, extra=None):
    staged = load.stage_tables(golden_sources(spark, extra), scratch_path(spark, "staging"))
    return load._failing_tables(staged)


def test_clean_fixture_fails_nothing(spark):
    assert _failing(spark) == set()


@pytest.mark.parametrize("extra, fails, passes", [
    # A second stint of employee 2 in department 3 repeats a dimension key.
    ({"dept_history": [dict(business_entity_id=2, department_id=3, shift_id=1, start_date=dt.date(2011, 1, 1),
                            modified_date=T0)]}, {"dim_employee"}, {"dim_customer", "dim_date"}),
    # A salesperson without any quota gets a null quota date.
    ({"sales_person": [dict(business_entity_id=6, commission_pct=Decimal("0.01"), sales_last_year=Decimal(0),
                            bonus=Decimal(0), sales_ytd=Decimal(0), modified_date=T0)]}, {"dim_sales"}, set()),
    # Manager 1 also in department 1: the manager sales fact repeats (manager, quota date).
    ({"dept_history": [dict(business_entity_id=1, department_id=1, shift_id=1, start_date=dt.date(2011, 1, 1),
                            modified_date=T0)]}, {"fact_manager_sales"}, set()),
    # A second line of one product in one order is summed, not repeated.
    ({"order_detail": [dict(sales_order_id=103, sales_order_detail_id=99, product_id=1, order_qty=1,
                            special_offer_id=1, unit_price=Decimal(1), unit_price_discount=Decimal(0),
                            modified_date=T0)]}, set(), {"dim_product_sales"}),
])
def test_single_changes(spark, extra, fails, passes):
    failing = _failing(spark, extra)
    assert fails <= failing
    assert not (passes & failing)


def test_second_phone_repeats_the_customer_key(spark):
    src = golden_sources(spark)
    person = src.person
    from pyspark.sql import functions as F

    two_phones = person.withColumn("phones", F.when(
        F.col("business_entity_id") == 21,
        F.array_union("phones", F.array(F.struct(F.lit("555-0").alias("number"), F.lit("home").alias("kind")))),
    ).otherwise(F.col("phones")))
    frames = {name: src.table(name) for name in SOURCE_TABLES} | {"person": two_phones}
    from starloom.sources import Sources

    staged = load.stage_tables(Sources.of(spark, frames), scratch_path(spark, "staging"))
    assert "dim_customer" in load._failing_tables(staged)


def test_long_product_name_passes_its_dimension_but_not_the_fact(spark):
    src = golden_sources(spark)
    from pyspark.sql import functions as F
    from starloom.sources import Sources

    long_name = src.product.withColumn(
        "name", F.when(F.col("product_id") == 1, F.lit("P" * 60)).otherwise(F.col("name")))
    frames = {name: src.table(name) for name in SOURCE_TABLES} | {"product": long_name}
    failing = load._failing_tables(load.stage_tables(Sources.of(spark, frames), scratch_path(spark, "staging")))
    assert "fact_internet_sales" in failing
    assert "dim_product_sales" not in failing


def test_build_warehouse_reports_every_table(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    target = scratch_path(spark, "warehouse")
    result = {r.table_name: (r.row_count, r.written) for r in load.build_warehouse(spark, root, target).collect()}
    assert len(result) == 14
    for name, (rows, written) in result.items():
        if written:
            assert spark.read.parquet(f"{target}/{name}").count() == rows


def test_failed_table_keeps_previous_content(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    target = scratch_path(spark, "warehouse")
    load.create_warehouse_schema(spark, root, target)
    result = {r.table_name: r.written for r in load.build_warehouse(spark, root, target).collect()}
    for name, written in result.items():
        if not written:
            assert spark.read.parquet(f"{target}/{name}").count() == 0


def test_checks_read_a_stored_warehouse_and_leave_no_folders(spark, tmp_path):
    from starloom.session import shared_dir
    from support import data_dir

    written = {r.table_name for r in load.build_warehouse(spark, data_dir("sf0.001"), str(tmp_path)).collect() if r.written}
    stored = {tuple(r) for r in load.warehouse_primary_key_check(spark, "unused", str(tmp_path)).collect() if r.table_name in written}
    built = {tuple(r) for r in load.warehouse_primary_key_check(spark, data_dir("sf0.001")).collect() if r.table_name in written}
    assert stored == built and len(stored) == len(written) > 0
    assert not [name for name in os.listdir(shared_dir(spark).removeprefix("file:")) if name.startswith("staged-warehouse")]
