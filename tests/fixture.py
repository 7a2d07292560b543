"""A hand-sized set of source tables with known warehouse results.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starloom.sources import SOURCE_SCHEMAS, Sources

T0 = dt.datetime(2013, 1, 1, tzinfo=dt.timezone.utc)


def _rows(name, records):
    fields = SOURCE_SCHEMAS[name].fieldNames()
    return [tuple(r.get(f) for f in fields) for r in records]


def golden_sources(spark, extra=None):
    d = dt.date.fromisoformat
    money = Decimal
    tables = {
        "department": [dict(department_id=i, name=n, group_name="G", modified_date=T0)
                       for i, n in [(1, "Engineering"), (3, "Sales"), (12, "Purchasing"), (16, "Executive")]],
        "employee": [dict(business_entity_id=i, job_title=t, hire_date=d("2009-06-01"), gender="M",
                          marital_status="S", birth_date=d("1980-01-01"), national_id_number=str(i),
                          login_id=f"u{i}", salaried_flag=True, vacation_hours=10, sick_leave_hours=5,
                          current_flag=True, modified_date=T0, org_node=None)
                     for i, t in [(1, "Sales Manager"), (2, "Sales Representative"), (3, "Buyer"),
                                  (4, "Engineering Manager"), (5, "Sales Representative"), (6, "assistant manager")]],
        "dept_history": [dict(business_entity_id=e, department_id=dep, shift_id=1, start_date=d("2010-01-01"),
                              end_date=None, modified_date=T0)
                         for e, dep in [(1, 3), (2, 1), (2, 3), (3, 12), (4, 1), (5, 3), (6, 3)]],
        "person": [dict(business_entity_id=i, person_type="EM", first_name=("Sam" if i == 6 else f"First{i}"),
                        last_name=(None if i == 6 else f"Last{i}"), email_promotion=0,
                        email_addresses=([f"p{i}@example.com"] if i >= 21 else []),
                        phones=([{"number": f"555-{i}", "kind": "cell"}] if i in (21, 22) else []),
                        modified_date=T0)
                   for i in [1, 2, 3, 4, 5, 6, 21, 22, 23]],
        "person_address": [dict(business_entity_id=p, address_id=a, address_type="Home", address_line1="x",
                                city="c", state_code="s", postal_code="p", country_code="US", modified_date=T0)
                           for p, a in [(21, 1), (21, 2), (22, 3), (23, 4)]],
        "sales_person": [dict(business_entity_id=i, commission_pct=money(c), sales_last_year=money(y),
                              bonus=money(0), sales_ytd=money(0), modified_date=T0)
                         for i, c, y in [(1, "0", "0"), (2, "0.0150", "1000.0050"), (5, "0.0120", "0")]],
        "sales_quota_history": [dict(business_entity_id=i, quota_date=d(q), sales_quota=money(v), modified_date=T0)
                                for i, q, v in [(1, "2013-01-01", 100), (1, "2013-04-01", 200),
                                                (2, "2013-01-01", 50), (2, "2015-01-01", 60),
                                                (5, "2013-01-01", 70)]],
        "sales_customer": [dict(customer_id=i, territory_id=1, account_number=f"AC{i}", modified_date=T0)
                           for i in [21, 22, 23]],
        "order_header": [dict(sales_order_id=o, revision_number=1, customer_id=c, sales_person_id=s,
                              online_order_flag=on, total_due=money(t), sub_total=money(t), tax_amt=money(0),
                              freight=money(0), order_date=T0, due_date=T0, ship_date=T0, status=5,
                              territory_id=1, modified_date=T0)
                         for o, c, s, on, t in [(100, 21, 1, False, "10.0040"), (101, 21, 1, False, "20.0040"),
                                                (102, 22, 2, False, "5"), (103, 21, None, True, "99.9950"),
                                                (104, 23, None, True, "7")]],
        "order_detail": [dict(sales_order_id=o, sales_order_detail_id=k, product_id=p, order_qty=q,
                              special_offer_id=1, unit_price=money(1), unit_price_discount=money(0),
                              modified_date=T0)
                         for k, (o, p, q) in enumerate([(100, 1, 1), (103, 1, 2), (103, 2, 5), (103, 3, 1),
                                                        (104, 1, 1)])],
        "product": [dict(product_id=p, name=f"Product {p}", standard_cost=money(1), list_price=money("2.345"),
                         product_subcategory_id=s, product_number=str(p), make_flag=True,
                         finished_goods_flag=True, safety_stock_level=1, sell_start_date=T0, modified_date=T0)
                    for p, s in [(1, 1), (2, None), (3, 2)]],
        "product_subcategory": [dict(product_subcategory_id=s, product_category_id=1, name=f"Sub {s}",
                                     category_name="Bikes", modified_date=T0) for s in [1, 2]],
    }
    for name, extra_rows in (extra or {}).items():
        tables[name] = tables[name] + extra_rows
    frames = {name: spark.createDataFrame(_rows(name, recs), SOURCE_SCHEMAS[name]) for name, recs in tables.items()}
    return Sources.of(spark, frames)
