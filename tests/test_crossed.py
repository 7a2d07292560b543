"""Tables kept as two parts give the same checks as their rows."""

import random

import pytest

from fixture import golden_sources
from starloom.operators.checks import orphan_summary, primary_key_summary
from starloom.operators.crossed import COPIES, Crossed
from starloom.plans import load
from starloom.session import scratch_path


def _crossed(spark, seed=5):
    """Made-up rows with repeated and null keys; departments 1 and 2 share a name."""
    rnd = random.Random(seed)
    names = {1: "A", 2: "A", 3: "B", 4: None, 5: "C"}
    left = [(rnd.choice([*range(12), None]), d, names[d]) for d in (rnd.randint(1, 5) for _ in range(60))]
    right = [(rnd.choice([*range(8), None]), rnd.randint(1, 4)) for _ in range(25)]
    return Crossed(spark.createDataFrame(left, "t long, d long, name string"), spark.createDataFrame(right, "m long, d long"), "d", "t")


@pytest.mark.parametrize("keys", [["t", "m", "name"], ["t", "m"], ["d", "t", "m"]])
def test_keys_are_counted_as_in_the_rows(spark, keys):
    table = _crossed(spark)
    assert table.key_summary(keys).first().asDict() == primary_key_summary(table.rows(), keys).first().asDict()


def test_orphans_are_counted_as_in_the_rows(spark):
    table = _crossed(spark)
    parent = spark.createDataFrame([(1, 1), (2, 3), (5, 2)], "m long, d long")
    assert orphan_summary(table.having(["m", "d"]), ["m", "d"], parent, ["m", "d"], COPIES).first() == orphan_summary(table.rows(), ["m", "d"], parent, ["m", "d"]).first()


def test_an_empty_table_has_no_rows(spark):
    table = _crossed(spark)
    empty = Crossed(table.left.where("false"), table.right, "d", "t")
    assert tuple(empty.key_summary(["t", "m"]).first()) == (0, 0, 0, 0)


def test_the_training_fact_is_checked_before_its_rows_are_built(spark):
    staged = load.stage_tables(golden_sources(spark), scratch_path(spark, "staging"))
    assert isinstance(staged["fact_employee_training"], Crossed)


def test_wide_texts_are_counted_as_in_the_rows(spark):
    """Made-up texts, one of them too wide for the training fact."""
    left = spark.createDataFrame([(1, "t" * 51, "A", "c", "l", 7), (1, "t", "A", "c", "l", 8)],
                                 "department_id long, training_name string, department_name string, training_category string, training_location string, employee_id long")
    table = Crossed(left, spark.createDataFrame([(1, 3), (1, 4)], "department_id long, manager_id long"), "department_id", "employee_id")
    found, expected = (load.string_width_report({"fact_employee_training": t}).collect() for t in (table, table.rows()))
    assert found == expected and [r.violating_rows for r in found if r.column_name == "training_name"] == [2]
