"""Key, reference and width checks, and loads that refuse bad tables."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.operators.checks import orphan_summary, primary_key_summary, width_violations
from starloom.operators.components import connected_components
from starloom.plans import load
from starloom.session import scratch_path


def test_primary_key_summary(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (3, None), (3, None), (3, None)],
                               "k long, s string")
    r = primary_key_summary(df, ["k", "s"]).first()
    assert (r.null_key_rows, r.repeated_keys, r.rows_in_repeats) == (4, 1, 2)


def test_orphans_exempt_nulls_and_count_values(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (9,), (None,)], "p long")
    parent = spark.createDataFrame([(1,), (3,)], "id long")
    r = orphan_summary(child, ["p"], parent, ["id"]).first()
    assert (r.orphan_rows, r.orphan_values) == (3, 2)


def test_orphans_are_counted_without_a_join_or_a_sort(spark):
    child, parent = (spark.range(n).select((F.col("id") * 2).alias("p")) for n in (9, 5))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be broadcast
    try:
        summary = orphan_summary(child, ["p"], parent, ["p"])
        plan = summary._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and "Sort" not in plan
        assert tuple(summary.first()) == (4, 4)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_width_ignores_trailing_spaces_and_counts_code_points(spark):
    df = spark.createDataFrame([("abc  ",), ("abcd",), ("日本語",), (None,)], "s string")
    assert width_violations(df, "s", 3).first().violating_rows == 1


def _dim_department(spark, rows):
    return spark.createDataFrame(rows, "department_id long, department_name string, number_of_employees long")


def test_load_refuses_repeated_keys_and_keeps_the_table(spark):
    target = scratch_path(spark, "dim_department")
    load.load_table(_dim_department(spark, [(1, "Sales", 3)]), "dim_department", target)
    with pytest.raises(load.LoadRefused):
        load.load_table(_dim_department(spark, [(2, "A", 1), (2, "B", 1)]), "dim_department", target)
    assert [tuple(r) for r in spark.read.parquet(target).collect()] == [(1, "Sales", 3)]


def test_load_refuses_over_wide_text(spark):
    target = scratch_path(spark, "dim_department")
    with pytest.raises(load.LoadRefused):
        load.load_table(_dim_department(spark, [(1, "x" * 51, 1)]), "dim_department", target)


def test_append_checks_old_and_new_rows_together(spark):
    target = scratch_path(spark, "dim_department")
    load.load_table(_dim_department(spark, [(1, "Sales", 3)]), "dim_department", target)
    with pytest.raises(load.LoadRefused):
        load.load_table(_dim_department(spark, [(1, "Sales", 3)]), "dim_department", target, mode="append")
    load.load_table(_dim_department(spark, [(2, "HR", 1)]), "dim_department", target, mode="append")
    assert spark.read.parquet(target).count() == 2


def test_create_schema_writes_empty_typed_tables(spark):
    from support import data_dir

    root = scratch_path(spark, "warehouse")
    layout = load.create_warehouse_schema(spark, data_dir("sf0.001"), root)
    assert layout.select("table_name").distinct().count() == 14
    t = spark.read.parquet(f"{root}/fact_internet_sales")
    assert t.count() == 0
    assert dict(t.dtypes)["list_price"] == "decimal(18,2)"
    assert t.schema["product_name"].metadata == {"width": 50}


def test_schema_drift_fails_before_writing(spark, tmp_path):
    import shutil

    from starloom.sources import SchemaDriftError, ingest_sources
    from support import data_dir

    root = tmp_path / "sources"
    root.mkdir()
    for name in ["department", "employee"]:
        shutil.copy(f"{data_dir('sf0.001')}/{name}.parquet", root / f"{name}.parquet")
    bad = spark.read.parquet(str(root / "department.parquet")).drop("name")
    bad.write.parquet(str(tmp_path / "department_bad"))
    (root / "department.parquet").unlink()
    shutil.copytree(tmp_path / "department_bad", root / "department.parquet")
    target = tmp_path / "typed"
    with pytest.raises(SchemaDriftError, match="missing column name"):
        ingest_sources(spark, str(root), str(target), names=["employee", "department"])
    assert not target.exists()


def _fact_row(spark, amount, manager=7):
    return spark.createDataFrame(
        [(1, manager, "Ann Lee", "Sales Manager", dt.date(2010, 1, 4), dt.date(2011, 7, 1), Decimal(amount), Decimal("10.00"))],
        "department_id bigint, manager_id bigint, manager_name string, job_title string, hire_date date, "
        "quota_date date, quota decimal(19,4), total_sales decimal(18,2)")


def _parents(spark):
    return {
        "dim_manager": spark.createDataFrame([(7, 1)], "manager_id bigint, department_id bigint"),
        "dim_sales": spark.createDataFrame([(7, dt.date(2011, 7, 1))], "sales_person_id bigint, quota_date date"),
        "dim_date": spark.createDataFrame([(dt.date(2011, 7, 1),)], "full_date_alternate_key date"),
    }


def test_load_conforms_types_and_refuses_orphans(spark):
    target = scratch_path(spark, "table")
    load.load_table(_fact_row(spark, "1.2350"), "fact_manager_sales", target, parents=_parents(spark))
    assert [r.quota for r in spark.read.parquet(target).collect()] == [Decimal("1.24")]
    with pytest.raises(load.LoadRefused, match="dim_manager"):
        load.load_table(_fact_row(spark, "5", manager=8), "fact_manager_sales", target, parents=_parents(spark))
    assert [r.manager_id for r in spark.read.parquet(target).collect()] == [7]


def test_a_failing_write_leaves_the_table(spark):
    target = scratch_path(spark, "table")
    load.load_table(_dim_department(spark, [(1, "Sales", 3)]), "dim_department", target)
    broken = _dim_department(spark, [(2, "HR", 1)]).withColumn("department_id", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        load.load_table(broken, "dim_department", target)
    assert [r.department_id for r in spark.read.parquet(target).collect()] == [1]


def test_a_long_chain_is_one_component(spark):
    chain = list(range(1000))
    random.Random(3).shuffle(chain)
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "a int, b int")
    found = connected_components(edges, "a", "b").collect()
    assert len(found) == 1000 and {r.component for r in found} == {0}
