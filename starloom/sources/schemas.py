"""Declared schemas of the raw source tables.

Ids are 64-bit, money is decimal(19,4), timestamps are UTC instants and dates
are calendar dates.  Person rows carry their e-mail addresses and phones as
nested lists.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(19, 4)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, StructType] = {
    "department": _schema(
        ("department_id", LongType()),
        ("name", StringType()),
        ("group_name", StringType()),
        ("modified_date", TimestampType()),
    ),
    "employee": _schema(
        ("business_entity_id", LongType()),
        ("national_id_number", StringType()),
        ("login_id", StringType()),
        ("org_node", StringType()),
        ("job_title", StringType()),
        ("birth_date", DateType()),
        ("marital_status", StringType()),
        ("gender", StringType()),
        ("hire_date", DateType()),
        ("salaried_flag", BooleanType()),
        ("vacation_hours", IntegerType()),
        ("sick_leave_hours", IntegerType()),
        ("current_flag", BooleanType()),
        ("modified_date", TimestampType()),
    ),
    "dept_history": _schema(
        ("business_entity_id", LongType()),
        ("department_id", LongType()),
        ("shift_id", LongType()),
        ("start_date", DateType()),
        ("end_date", DateType()),
        ("modified_date", TimestampType()),
    ),
    "person": _schema(
        ("business_entity_id", LongType()),
        ("person_type", StringType()),
        ("title", StringType()),
        ("first_name", StringType()),
        ("middle_name", StringType()),
        ("last_name", StringType()),
        ("email_promotion", IntegerType()),
        ("email_addresses", ArrayType(StringType(), True)),
        ("phones", ArrayType(StructType([
            StructField("number", StringType(), True),
            StructField("kind", StringType(), True),
        ]), True)),
        ("modified_date", TimestampType()),
    ),
    "person_address": _schema(
        ("business_entity_id", LongType()),
        ("address_id", LongType()),
        ("address_type", StringType()),
        ("address_line1", StringType()),
        ("city", StringType()),
        ("state_code", StringType()),
        ("postal_code", StringType()),
        ("country_code", StringType()),
        ("modified_date", TimestampType()),
    ),
    "sales_person": _schema(
        ("business_entity_id", LongType()),
        ("territory_id", LongType()),
        ("sales_quota", MONEY),
        ("bonus", MONEY),
        ("commission_pct", DecimalType(10, 4)),
        ("sales_ytd", MONEY),
        ("sales_last_year", MONEY),
        ("modified_date", TimestampType()),
    ),
    "sales_quota_history": _schema(
        ("business_entity_id", LongType()),
        ("quota_date", DateType()),
        ("sales_quota", MONEY),
        ("modified_date", TimestampType()),
    ),
    "sales_customer": _schema(
        ("customer_id", LongType()),
        ("person_id", LongType()),
        ("store_id", LongType()),
        ("territory_id", LongType()),
        ("account_number", StringType()),
        ("modified_date", TimestampType()),
    ),
    "order_header": _schema(
        ("sales_order_id", LongType()),
        ("revision_number", IntegerType()),
        ("order_date", TimestampType()),
        ("due_date", TimestampType()),
        ("ship_date", TimestampType()),
        ("status", IntegerType()),
        ("online_order_flag", BooleanType()),
        ("sales_order_number", StringType()),
        ("purchase_order_number", StringType()),
        ("account_number", StringType()),
        ("customer_id", LongType()),
        ("sales_person_id", LongType()),
        ("territory_id", LongType()),
        ("bill_to_address_id", LongType()),
        ("ship_to_address_id", LongType()),
        ("ship_method_id", LongType()),
        ("sub_total", MONEY),
        ("tax_amt", MONEY),
        ("freight", MONEY),
        ("total_due", MONEY),
        ("comment", StringType()),
        ("modified_date", TimestampType()),
    ),
    "order_detail": _schema(
        ("sales_order_id", LongType()),
        ("sales_order_detail_id", LongType()),
        ("carrier_tracking_number", StringType()),
        ("order_qty", IntegerType()),
        ("product_id", LongType()),
        ("special_offer_id", LongType()),
        ("unit_price", MONEY),
        ("unit_price_discount", MONEY),
        ("modified_date", TimestampType()),
    ),
    "product": _schema(
        ("product_id", LongType()),
        ("name", StringType()),
        ("product_number", StringType()),
        ("make_flag", BooleanType()),
        ("finished_goods_flag", BooleanType()),
        ("color", StringType()),
        ("safety_stock_level", IntegerType()),
        ("standard_cost", MONEY),
        ("list_price", MONEY),
        ("size", StringType()),
        ("weight", DecimalType(8, 2)),
        ("product_subcategory_id", LongType()),
        ("sell_start_date", TimestampType()),
        ("sell_end_date", TimestampType()),
        ("modified_date", TimestampType()),
    ),
    "product_subcategory": _schema(
        ("product_subcategory_id", LongType()),
        ("product_category_id", LongType()),
        ("name", StringType()),
        ("category_name", StringType()),
        ("modified_date", TimestampType()),
    ),
}

# The twelve tables that the warehouse is built from.
SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# Trainings and reviews feed their own facts and need not be there for the warehouse.
SOURCE_SCHEMAS |= {
    "employee_review": _schema(
        ("business_entity_id", LongType()),
        ("review_date", DateType()),
        ("reviewer_id", LongType()),
        ("rating", IntegerType()),
        ("modified_date", TimestampType()),
    ),
    "training": _schema(
        ("training_id", LongType()),
        ("name", StringType()),
        ("category", StringType()),
        ("location", StringType()),
        ("duration_hours", IntegerType()),
        ("modified_date", TimestampType()),
    ),
    "training_attendance": _schema(
        ("business_entity_id", LongType()),
        ("training_id", LongType()),
        ("attended_on", DateType()),
        ("hours", DecimalType(6, 2)),
    ),
}

# Natural key of each source table, used by the source data-quality report.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "department": ("department_id",),
    "employee": ("business_entity_id",),
    "dept_history": ("business_entity_id", "department_id", "start_date"),
    "person": ("business_entity_id",),
    "person_address": ("business_entity_id", "address_id", "address_type"),
    "sales_person": ("business_entity_id",),
    "sales_quota_history": ("business_entity_id", "quota_date"),
    "sales_customer": ("customer_id",),
    "order_header": ("sales_order_id", "revision_number"),
    "order_detail": ("sales_order_detail_id",),
    "product": ("product_id",),
    "product_subcategory": ("product_subcategory_id",),
}

# References between source tables: (child, column, parent, parent column).
SOURCE_REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("dept_history", "department_id", "department", "department_id"),
    ("dept_history", "business_entity_id", "employee", "business_entity_id"),
    ("employee", "business_entity_id", "person", "business_entity_id"),
    ("sales_person", "business_entity_id", "employee", "business_entity_id"),
    ("sales_quota_history", "business_entity_id", "sales_person", "business_entity_id"),
    ("sales_customer", "person_id", "person", "business_entity_id"),
    ("order_header", "customer_id", "sales_customer", "customer_id"),
    ("order_header", "sales_person_id", "sales_person", "business_entity_id"),
    ("order_detail", "sales_order_id", "order_header", "sales_order_id"),
    ("order_detail", "product_id", "product", "product_id"),
    ("product", "product_subcategory_id", "product_subcategory", "product_subcategory_id"),
)
