"""Dense keys and global ranks do not depend on how rows are partitioned."""

import pytest
from pyspark.sql import functions as F

from starloom.operators.numbering import number_rows


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_row_numbers_are_dense_and_ordered(spark, partitions):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 5000).alias("k")).repartition(partitions)
    out = number_rows(df, ["k"], "n").collect()
    pairs = sorted((r.n, r.k) for r in out)
    assert [n for n, _ in pairs] == list(range(1, 5001))
    assert [k for _, k in pairs] == sorted(k for _, k in pairs)


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_ranks_share_ties_and_skip(spark, partitions):
    values = [5, 3, 3, 9, 1, 3, 9, 7] * 50
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v long").repartition(partitions)
    out = {r.i: r.r for r in number_rows(df, ["v"], "r", method="rank").collect()}
    ordered = sorted(values)
    for i, v in enumerate(values):
        assert out[i] == ordered.index(v) + 1


def test_descending_order_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, 7), (4, None)], "i long, v long")
    out = {r.i: r.n for r in number_rows(df, [("v", "desc_nulls_last"), "i"], "n").collect()}
    assert out == {3: 1, 2: 2, 1: 3, 4: 4}


def test_empty_input(spark):
    df = spark.createDataFrame([], "k long")
    assert number_rows(df, ["k"], "n").count() == 0


def test_copies_and_hot_ties_are_numbered_exactly(spark, monkeypatch):
    from starloom.operators import numbering

    monkeypatch.setattr(numbering, "COPY_CHUNK", 7)
    rows = [(1, "a")] * 40 + [(2, "b")] * 3 + [(2, "c")] * 20 + [(3, "d")]
    df = spark.createDataFrame(rows, "k long, s string").repartition(5)
    dense = sorted((r.n, r.k) for r in number_rows(df, ["k"], "n").collect())
    assert [n for n, _ in dense] == list(range(1, 65))
    assert [k for _, k in dense] == sorted(k for k, _ in rows)
    ranks = sorted((r.k, r.r) for r in number_rows(df, ["k"], "r", method="rank").collect())
    assert ranks == sorted([(1, 1)] * 40 + [(2, 41)] * 23 + [(3, 64)])


def test_a_hot_group_of_copies_spreads_over_partitions(spark):
    from pyspark.sql import functions as F

    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # tiny data would otherwise be merged into one partition
    try:
        hot = spark.range(0, 3000).select(F.lit(7).cast("long").alias("k"))
        rest = spark.range(0, 6000).select((F.col("id") % 50).alias("k"))
        df = hot.unionByName(rest).repartition(6)
        numbered = number_rows(df, ["k"], "n")
        per_partition = numbered.where("k = 7").groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert numbered.select("n").distinct().count() == 9000
        assert max(r["count"] for r in per_partition) < 3120 / 2
    finally:
        spark.conf.set(key, before)
