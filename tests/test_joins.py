"""Joins that deal one hot key over several tasks."""

from pyspark.sql import functions as F

from fixture import golden_sources
from starloom.operators.joins import busy_keys, spread_join
from starloom.plans import facts, reports
from starloom.plans.dimensions import build_reachable_customers
from starloom.plans.facts import Dimensions


def test_one_hot_key_fills_several_tasks_and_keeps_all_rows(spark):
    many = spark.range(2000).select(F.when(F.col("id") < 1990, 1).when(F.col("id") < 1999, F.col("id")).alias("k"), "id")
    few = spark.createDataFrame([(1, "a"), (1, "b"), (1995, "c"), (5, "d"), (None, "e")], "k long, v string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = spread_join(many, few, "k", "id")
        assert joined.columns == ["k", "id", "v"]
        assert joined.where("k = 1").select(F.spark_partition_id()).distinct().count() > 2
        assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, many.join(few, "k").collect()))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_reports_without_the_repeats_equal_those_over_the_facts(spark):
    src = golden_sources(spark)
    d = Dimensions(src)
    slim = Dimensions(src, {"dim_customer": build_reachable_customers(src)})
    for report, full, lean in [
            (reports.report_employee_training_of, facts.build_fact_employee_training(d), facts.build_managed_trainings(d)),
            (reports.report_internet_sales_of, facts.build_fact_internet_sales(d), facts.build_fact_internet_sales(slim))]:
        rows = sorted(map(str, report(full).collect()))
        assert rows and rows == sorted(map(str, report(lean).collect()))


def test_a_small_input_with_a_large_result_fills_several_tasks(spark):
    many = spark.range(2000).select(F.lit(1).alias("k"), "id").coalesce(1)
    few = spark.range(50).select(F.lit(1).alias("k"), F.col("id").alias("v")).coalesce(1)
    joined = spread_join(many, few, "k", "id")
    assert joined.select(F.spark_partition_id()).distinct().count() > 2 and joined.count() == 100_000


def test_only_busy_keys_are_dealt(spark):
    many = spark.range(2000).select(F.when(F.col("id") < 1000, 1).otherwise(F.col("id") % 20 + 2).alias("k"), "id")
    few = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c"), (3, "d"), (99, "e"), (None, "f")], "k long, v string")
    busy = busy_keys(many, "k", at_least=500)
    assert [r.k for r in busy.collect()] == [1]
    joined = spread_join(many, few, "k", "id", busy=busy)
    assert joined.columns == ["k", "id", "v"]
    tasks = [r.k for r in joined.select("k", F.spark_partition_id()).distinct().collect()]
    assert tasks.count(1) > 2 and tasks.count(3) == 1
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, many.join(few, "k").collect()))
