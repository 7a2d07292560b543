"""Streaming ingest with hand-built arrivals: revisions, late lower revisions,
repeats and a restart between files.  All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from starloom.session import scratch_path
from starloom.sources import SOURCE_SCHEMAS
from starloom.streaming import orders as streams

UTC = dt.timezone.utc


def _header(order, revision, day, online, total, arrived):
    fields = SOURCE_SCHEMAS["order_header"].fieldNames()
    row = dict(sales_order_id=order, revision_number=revision,
               order_date=dt.datetime(2013, 1, day, tzinfo=UTC), online_order_flag=online,
               total_due=Decimal(total), sub_total=Decimal(total), customer_id=1, status=5,
               modified_date=dt.datetime(2013, 2, arrived, tzinfo=UTC))
    return tuple(row.get(f) for f in fields)


def _line(order, detail, product):
    fields = SOURCE_SCHEMAS["order_detail"].fieldNames()
    row = dict(sales_order_id=order, sales_order_detail_id=detail, product_id=product, order_qty=1,
               special_offer_id=1, unit_price=Decimal(1), unit_price_discount=Decimal(0),
               modified_date=dt.datetime(2013, 2, 1, tzinfo=UTC))
    return tuple(row.get(f) for f in fields)


# Three arrival files: order 2 is revised in the second file (moving to another
# day), its first revision is replayed late in the third file, and order 1
# arrives twice.
HEADER_FILES = [
    [_header(1, 1, 5, True, "10.0000", 1), _header(2, 1, 5, False, "20.0000", 1)],
    [_header(2, 2, 6, True, "25.0000", 2), _header(1, 1, 5, True, "10.0000", 2)],
    [_header(2, 1, 5, False, "20.0000", 3), _header(3, 1, 7, False, "5.5000", 3)],
]


def _land_in_two_runs(spark, rows_per_file, table, run):
    landing = scratch_path(spark, "landing")
    checkpoint = scratch_path(spark, "checkpoint")
    for i, rows in enumerate(rows_per_file):
        spark.createDataFrame(rows, SOURCE_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(landing)
        if i == 0:
            run(landing, checkpoint)  # stop after the first file, then restart below
    run(landing, checkpoint)
    run(landing, checkpoint)  # a run with nothing new changes nothing


def test_current_orders_keep_the_highest_revision(spark):
    table = scratch_path(spark, "current")
    _land_in_two_runs(spark, HEADER_FILES, "order_header",
                      lambda landing, cp: streams.run_current_orders_stream(spark, landing, cp, table))
    got = {r.sales_order_id: (r.revision_number, r.total_due) for r in streams.current_orders_view(spark, table).collect()}
    assert got == {1: (1, Decimal("10.0000")), 2: (2, Decimal("25.0000")), 3: (1, Decimal("5.5000"))}


def test_daily_sales_move_with_revisions_and_ignore_late_old_ones(spark):
    state = scratch_path(spark, "daily")
    _land_in_two_runs(spark, HEADER_FILES, "order_header",
                      lambda landing, cp: streams.run_daily_sales_stream(spark, landing, cp, state))
    got = {str(r.order_day): (r.orders, r.online_orders, r.total_due) for r in streams.daily_sales_view(spark, state).collect()}
    assert got == {
        "2013-01-05": (1, 1, Decimal("10.0000")),
        "2013-01-06": (1, 1, Decimal("25.0000")),
        "2013-01-07": (1, 0, Decimal("5.5000")),
    }


def test_order_lines_are_stored_once(spark):
    table = scratch_path(spark, "lines")
    files = [[_line(1, 10, 7), _line(1, 11, 8)], [_line(1, 10, 7), _line(2, 12, 7)], [_line(1, 11, 8)]]
    _land_in_two_runs(spark, files, "order_detail",
                      lambda landing, cp: streams.run_order_lines_stream(spark, landing, cp, table))
    ids = sorted(r.sales_order_detail_id for r in streams.order_lines_view(spark, table).collect())
    assert ids == [10, 11, 12]


@pytest.mark.parametrize("replay", [0, 1, 2])
def test_upserts_are_idempotent_under_replay(spark, replay):
    from starloom.plans import incremental

    table = scratch_path(spark, "upsert")
    batches = [spark.createDataFrame(rows, SOURCE_SCHEMAS["order_header"]) for rows in HEADER_FILES]
    for i, batch in enumerate(batches):
        incremental.upsert_order_headers(spark, table, batch, i)
    incremental.upsert_order_headers(spark, table, batches[replay], replay)
    got = {r.sales_order_id: r.revision_number for r in incremental.current_order_headers(spark, table).collect()}
    assert got == {1: 1, 2: 2, 3: 1}


def test_continuous_mode_returns_a_stoppable_query(spark):
    landing = scratch_path(spark, "landing")
    for rows in HEADER_FILES:
        spark.createDataFrame(rows, SOURCE_SCHEMAS["order_header"]).coalesce(1).write.mode("append").parquet(landing)
    table = scratch_path(spark, "current")
    query = streams.run_current_orders_stream(spark, landing, scratch_path(spark, "checkpoint"), table,
                                              files_per_batch=None, available_now=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = {r.sales_order_id: r.revision_number for r in streams.current_orders_view(spark, table).collect()}
    assert got == {1: 1, 2: 2, 3: 1}
