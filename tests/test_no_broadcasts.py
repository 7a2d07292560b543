"""Jobs that work in rounds send no table through the driver.  All rows are made up."""

import pytest

from starloom.operators.balance import balance
from starloom.operators.influence import influence


@pytest.fixture
def no_broadcasts(spark):
    """A broadcast of even one row fails."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_influence_broadcasts_nothing(spark, no_broadcasts):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 2.0), (3, 2, 1.0)], "a long, b long, w double")
    assert influence(edges, "a", "b", "w", tolerance=0.5).count() == 3


def test_balance_broadcasts_nothing(spark, no_broadcasts):
    items = spark.createDataFrame([(i, i + 1, 1) for i in range(6)], "item long, weight int, own long")
    owners = spark.createDataFrame([(1,), (2,)], "owner long")
    assert {r["at"] for r in balance(items, owners).collect()} == {1, 2}
