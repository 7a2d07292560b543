"""Dimension loads: from normalised sources to the nine warehouse dimensions.

Each builder takes ``Sources`` and returns a lazy DataFrame in the table's
declared schema.  The *roster* - every department-history row joined to its
employee and department, dates ignored - feeds five of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import day_name, full_name, money2, title_key, week_of_year_sunday
from starloom.operators.joins import busy_keys, deal_alike, spread_join
from starloom.operators.numbering import number_rows
from starloom.operators.revisions import current_orders, distinct_lines, latest_quotas
from starloom.plans.specs import TABLES, conform
from starloom.sources import Sources

CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2014, 12, 31)


def roster(src: Sources, employee: DataFrame | None = None) -> DataFrame:
    """Assignment rows: dept_history x employee x department (inner, all dates,
    repeats kept).  ``employee`` may be a pre-filtered employee table."""
    employee = src.employee if employee is None else employee
    history = src.dept_history.select("business_entity_id", "department_id")
    departments = src.department.select("department_id", F.col("name").alias("department_name"))
    return (history
            .join(employee, "business_entity_id")
            .join(departments, "department_id"))


def build_dim_employee(src: Sources) -> DataFrame:
    """One row per employee and assignment, buyers and untitled employees left out."""
    employees = (src.employee
                 .where(F.col("job_title").isNotNull() & (title_key("job_title") != F.lit("buyer")))
                 .select("business_entity_id", "job_title", "hire_date", "gender", "marital_status"))
    persons = src.person.select("business_entity_id", "first_name", "last_name")
    rows = roster(src, employees).join(persons, "business_entity_id")
    return conform(rows.withColumnRenamed("business_entity_id", "employee_id"), TABLES["dim_employee"])


def build_dim_training(src: Sources) -> DataFrame:
    """One invented training per assignment, numbered by employee then department."""
    rows = roster(src, src.employee.select("business_entity_id"))
    numbered = number_rows(rows, ["business_entity_id", "department_id"], "training_id")
    out = numbered.select(
        "training_id",
        F.concat(F.lit("Training "), F.col("training_id").cast("string")).alias("training_name"),
        "department_id",
        F.col("department_name").alias("training_category"),
        F.concat(F.lit("Location "), F.col("department_id").cast("string")).alias("training_location"),
        (F.lit(20) + F.col("department_id") % 10).alias("training_duration"),
    )
    return conform(out, TABLES["dim_training"])


def build_dim_manager(src: Sources) -> DataFrame:
    """Every assignment of an employee whose title contains 'manager' (any case)."""
    managers = (src.employee
                .where(F.lower(F.col("job_title")).contains("manager"))
                .select("business_entity_id", "job_title", "hire_date"))
    persons = src.person.select("business_entity_id", "first_name", "last_name")
    rows = roster(src, managers).join(persons, "business_entity_id")
    out = rows.select(
        F.col("business_entity_id").alias("manager_id"),
        full_name("first_name", "last_name").alias("manager_name"),
        "department_id",
        F.col("job_title").alias("manager_job_title"),
        F.col("hire_date").alias("manager_hire_date"),
    )
    return conform(out, TABLES["dim_manager"])


def build_dim_department(src: Sources) -> DataFrame:
    """Departments with their count of assignment rows, past and present."""
    rows = roster(src, src.employee.select("business_entity_id"))
    out = (rows.groupBy("department_id", "department_name")
           .agg(F.count(F.lit(1)).alias("number_of_employees")))
    return conform(out, TABLES["dim_department"])


def build_dim_job_role(src: Sources) -> DataFrame:
    """One row per title (case and trailing spaces ignored) and department,
    numbered by title then department."""
    rows = roster(src, src.employee.select("business_entity_id", "job_title"))
    groups = (rows.groupBy(title_key("job_title").alias("title_key"), "department_id")
              .agg(F.min("job_title").alias("job_title"), F.count(F.lit(1)).alias("employee_count")))
    numbered = number_rows(groups, [("title_key", "asc_nulls_first"), "department_id"], "job_role_id")
    return conform(numbered, TABLES["dim_job_role"])


def build_dim_sales(src: Sources) -> DataFrame:
    """Every salesperson with each of their quotas and their all-time order total.

    Orders are summed per salesperson before the join: joining first would
    multiply quotas by orders, and a salesperson with a large share of orders
    would land in one task.
    """
    people = src.sales_person.select("business_entity_id", "commission_pct", "sales_last_year")
    quotas = latest_quotas(src.sales_quota_history)
    totals = (current_orders(src.order_header, ["sales_person_id", "total_due"])
              .where(F.col("sales_person_id").isNotNull())
              .groupBy(F.col("sales_person_id").alias("business_entity_id"))
              .agg(F.sum("total_due").alias("current_total_sales")))
    rows = people.join(quotas, "business_entity_id", "left").join(totals, "business_entity_id", "left")
    out = rows.select(
        F.col("business_entity_id").alias("sales_person_id"),
        money2("sales_quota").alias("quota"),
        "quota_date",
        money2("commission_pct").alias("commission_pct"),
        money2("sales_last_year").alias("sales_last_year"),
        money2("current_total_sales").alias("current_total_sales"),
    )
    return conform(out, TABLES["dim_sales"])


def build_dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    ``week_of_month`` holds the week of the year (weeks start on Sunday and
    1 January is in week 1); ``day_of_week`` is 1 for Sunday to 7 for Saturday.
    """
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    calendar = spark.range(days).select(d.alias("d"))
    out = calendar.select(
        F.col("d").alias("full_date_alternate_key"),
        F.year("d").alias("date_year"),
        F.month("d").alias("date_month"),
        F.quarter("d").alias("date_quarter"),
        F.dayofweek("d").alias("day_of_week"),
        week_of_year_sunday("d").alias("week_of_month"),
        day_name("d").alias("day_name"),
    )
    return conform(out, TABLES["dim_date"])


def build_dim_product_sales(src: Sources) -> DataFrame:
    """One row per product and order with prices, quantity, labels and online flag.

    Lines and current orders are both hash-partitioned on sales_order_id once;
    the dedup, the per-(order, product) sum and the join to the order headers
    all reuse that partitioning, so lines are shuffled a single time.
    """
    lines, headers = deal_alike("sales_order_id", src.order_detail, src.order_header)
    lines = (distinct_lines(lines, ["sales_order_id", "product_id", "order_qty"])
             .groupBy("sales_order_id", "product_id")
             .agg(F.sum("order_qty").cast("int").alias("order_qty")))
    subcategories = (src.product_subcategory.where(F.col("category_name").isNotNull())
                     .select("product_subcategory_id",
                             F.col("name").alias("product_subcategory"),
                             F.col("category_name").alias("product_category")))
    products = (src.product.select("product_id", F.col("name").alias("product_name"), "standard_cost",
                                   "list_price", "product_subcategory_id")
                .join(subcategories, "product_subcategory_id"))
    orders = current_orders(headers, ["sales_order_id", "online_order_flag"])
    rows = lines.join(orders, "sales_order_id").join(products, "product_id")
    out = rows.withColumn("online_order_flag", F.col("online_order_flag").cast("int"))
    return conform(out, TABLES["dim_product_sales"])


def build_dim_customer(src: Sources) -> DataFrame:
    """One row per customer, order, address, e-mail and phone.

    customer_id doubles as the person id.
    """
    contacts = (src.person
                .select(F.col("business_entity_id").alias("customer_id"),
                        full_name("first_name", "last_name").alias("customer_name"),
                        F.explode("email_addresses").alias("customer_email_address"), "phones")
                .select("customer_id", "customer_name", "customer_email_address",
                        F.explode("phones").alias("phone"))
                .select("customer_id", "customer_name", "customer_email_address",
                        F.col("phone.number").alias("phone_number")))
    return _customer_orders(src, contacts)


def build_reachable_customers(src: Sources) -> DataFrame:
    """The customer dimension without its contacts: one row per customer, order and address, for
    customers with an e-mail and a phone.  Enough for whatever reads no contact columns and counts no rows."""
    reachable = (src.person.where((F.size("email_addresses") > 0) & (F.size("phones") > 0))
                 .select(F.col("business_entity_id").alias("customer_id")))
    return _customer_orders(src, reachable)


def _customer_orders(src: Sources, contacts: DataFrame) -> DataFrame:
    """Customers with their addresses and ``contacts``, a handful of rows each, joined to their
    orders last, those of a customer with very many orders in shares, so that they fill several tasks."""
    customers = src.sales_customer.select("customer_id", "territory_id", "account_number")
    addresses = src.person_address.select(F.col("business_entity_id").alias("customer_id"), "address_id")
    orders = current_orders(src.order_header, ["sales_order_id", "customer_id", "total_due"])
    rows = spread_join(orders, customers.join(addresses, "customer_id").join(contacts, "customer_id"), "customer_id", "sales_order_id",
                       busy=busy_keys(src.order_header, "customer_id"))
    return conform(rows.withColumn("total_due", money2("total_due")), TABLES["dim_customer"])


BUILDERS = {
    "dim_employee": build_dim_employee,
    "dim_training": build_dim_training,
    "dim_manager": build_dim_manager,
    "dim_department": build_dim_department,
    "dim_job_role": build_dim_job_role,
    "dim_sales": build_dim_sales,
    "dim_date": lambda src: build_dim_date(src.spark),
    "dim_product_sales": build_dim_product_sales,
    "dim_customer": build_dim_customer,
}


# Jobs over source files: (spark, source folder) -> DataFrame.

def dim_employee(spark: SparkSession, root: str) -> DataFrame:
    """Employee dimension: one row per employee and department assignment, buyers left out."""
    return build_dim_employee(Sources.read(spark, root))


def dim_training(spark: SparkSession, root: str) -> DataFrame:
    """Training dimension: one invented training per assignment, numbered by employee."""
    return build_dim_training(Sources.read(spark, root))


def dim_manager(spark: SparkSession, root: str) -> DataFrame:
    """Manager dimension: assignments of employees whose title contains 'manager'."""
    return build_dim_manager(Sources.read(spark, root))


def dim_department(spark: SparkSession, root: str) -> DataFrame:
    """Department dimension with its count of assignment rows, past and present."""
    return build_dim_department(Sources.read(spark, root))


def dim_job_role(spark: SparkSession, root: str) -> DataFrame:
    """Job-role dimension: one numbered row per title and department with its roster count."""
    return build_dim_job_role(Sources.read(spark, root))


def dim_sales(spark: SparkSession, root: str) -> DataFrame:
    """Salesperson dimension: one row per salesperson and quota with the all-time order total."""
    return build_dim_sales(Sources.read(spark, root))


def dim_date(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Calendar dimension, one row per day of 2010-2014."""
    return build_dim_date(spark)


def dim_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Product sales: one row per product and current order with prices and quantity."""
    return build_dim_product_sales(Sources.read(spark, root))


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: one row per customer, order, address, e-mail and phone."""
    return build_dim_customer(Sources.read(spark, root))
