"""The incrementally maintained internet sales fact equals a full rebuild,
whatever the batching, with late lines, revisions and replays."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixture import golden_sources
from starloom.plans import facts, incremental
from starloom.plans.facts import Dimensions
from starloom.session import scratch_path
from starloom.sources import Sources

UTC = dt.timezone.utc


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def arrivals(spark):
    src = golden_sources(spark)
    headers = src.order_header
    # Order 103 is revised in the last batch and stops being an online order.
    revision = (headers.where("sales_order_id = 103")
                .withColumn("revision_number", F.lit(2))
                .withColumn("online_order_flag", F.lit(False)))
    header_batches = [headers.where("sales_order_id <= 102"), headers.where("sales_order_id >= 103"), revision]
    lines = src.order_detail
    # The line of product 3 in order 103 arrives one batch late.
    line_batches = [lines.where("sales_order_id <= 102"),
                    lines.where("sales_order_id >= 103 AND product_id <> 3"),
                    lines.where("sales_order_id = 103 AND product_id = 3")]
    return src, header_batches, line_batches


def _full_rebuild(spark, src, header_batches, line_batches):
    all_headers = header_batches[0].unionByName(header_batches[1]).unionByName(header_batches[2])
    all_lines = line_batches[0].unionByName(line_batches[1]).unionByName(line_batches[2])
    frames = {name: src.table(name) for name in ("sales_customer", "person", "person_address", "product",
                                                 "product_subcategory")}
    frames["order_header"], frames["order_detail"] = all_headers, all_lines
    return facts.build_fact_internet_sales(Dimensions(Sources.of(spark, frames)))


@pytest.mark.parametrize("replay", [None, 0, 1])
def test_incremental_equals_rebuild(spark, arrivals, replay):
    src, header_batches, line_batches = arrivals
    job = incremental.InternetSalesIncremental(spark, scratch_path(spark, "internet_sales"), src)
    for i, (h, l) in enumerate(zip(header_batches, line_batches)):
        job.apply(i, h, l)
        if i == 1:
            online = {r.sales_order_id for r in job.read().collect()}
            assert 103 in online  # still online before its revision arrives
    if replay is not None:
        job.apply(replay, header_batches[replay], line_batches[replay])
    assert _rows(job.read()) == _rows(_full_rebuild(spark, src, header_batches, line_batches))


def test_quarantine_reasons(spark):
    from decimal import Decimal

    from starloom.sources import SOURCE_SCHEMAS

    src = golden_sources(spark)
    fields = SOURCE_SCHEMAS["order_detail"].fieldNames()

    def line(detail, order, qty, price, discount):
        row = dict(sales_order_id=order, sales_order_detail_id=detail, product_id=1, order_qty=qty,
                   special_offer_id=1, unit_price=Decimal(price), unit_price_discount=Decimal(discount),
                   modified_date=dt.datetime(2013, 1, 1, tzinfo=UTC))
        return tuple(row.get(f) for f in fields)

    # Made-up lines, one per rule, plus a valid one repeated.
    lines = spark.createDataFrame([
        line(1, 100, 0, "1", "0"), line(2, 100, 1, "-1", "0"), line(3, 100, 1, "1", "1"),
        line(4, 999, 1, "1", "0"), line(5, 100, -2, "-1", "2"), line(6, 100, 1, "1", "0.1"),
        line(6, 100, 1, "1", "0.1"),
    ], SOURCE_SCHEMAS["order_detail"])
    got = {r.sales_order_detail_id: r.reason
           for r in incremental.classify_order_lines(lines, src.order_header).collect()}
    assert got == {1: "bad_quantity", 2: "bad_price", 3: "bad_discount", 4: "unknown_order",
                   5: "bad_quantity", 6: None}
