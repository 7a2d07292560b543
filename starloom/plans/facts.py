"""Fact loads: built from dimension rows only, copying their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import money2, title_key
from starloom.operators.crossed import Crossed
from starloom.operators.joins import spread_join
from starloom.operators.numbering import number_rows
from starloom.plans import dimensions as dims
from starloom.plans.specs import TABLES, conform
from starloom.sources import Sources


class Dimensions:
    """The dimension rows a fact is built from, each built once on first use."""

    def __init__(self, src: Sources, frames: dict[str, DataFrame] | None = None):
        self.src = src
        self._frames = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = dims.BUILDERS[name](self.src)
        return self._frames[name]


def _in_calendar(c: str):
    return F.col(c).between(F.lit(dims.CALENDAR_START), F.lit(dims.CALENDAR_END))


def build_fact_man_power(d: Dimensions) -> DataFrame:
    """Per department, manager and job role: manager rows times the company-wide
    count of employee rows holding the role's title.

    Both factors are counted before joining, so the join sees one row per
    (department, manager) and per title instead of all employee rows.  Departments are few, so
    each one's managers are dealt over several tasks.
    """
    managers = (d["dim_manager"].groupBy("department_id", "manager_id")
                .agg(F.count(F.lit(1)).alias("manager_rows"), F.min("manager_name").alias("manager_name")))
    holders = (d["dim_employee"].groupBy(title_key("job_title").alias("title_key"))
               .agg(F.count(F.lit(1)).alias("holders")))
    roles = d["dim_job_role"].select("job_role_id", "department_id", "job_title",
                                     title_key("job_title").alias("title_key"))
    departments = d["dim_department"].select("department_id", "department_name")
    roles = roles.join(holders, "title_key").join(departments, "department_id")
    rows = (spread_join(managers, roles, "department_id", "manager_id")
            .withColumn("number_of_employees", F.col("manager_rows") * F.col("holders")))
    numbered = number_rows(rows, ["department_id", "manager_id", "job_role_id"], "fact_man_power_id")
    return conform(numbered, TABLES["fact_man_power"])


def build_fact_employee_performance(d: Dimensions) -> DataFrame:
    """Salesperson quotas inside the calendar, once per department row of the
    employee, numbered by employee, department and quota date."""
    sales = d["dim_sales"].where(_in_calendar("quota_date"))
    employees = d["dim_employee"].select(F.col("employee_id").alias("sales_person_id"), "department_id",
                                         F.col("first_name").alias("name"), "hire_date")
    rows = sales.join(employees, "sales_person_id")
    numbered = number_rows(rows, ["sales_person_id", "department_id", "quota_date"], "fact_personel_sales_id")
    return conform(numbered, TABLES["fact_employee_performance"])


def build_fact_manager_sales(d: Dimensions) -> DataFrame:
    """Each manager assignment with the manager's own quotas inside the calendar."""
    sales = (d["dim_sales"].where(_in_calendar("quota_date"))
             .select(F.col("sales_person_id").alias("manager_id"), "quota_date", "quota",
                     F.col("current_total_sales").alias("total_sales")))
    managers = d["dim_manager"].select("department_id", "manager_id", "manager_name",
                                       F.col("manager_job_title").alias("job_title"),
                                       F.col("manager_hire_date").alias("hire_date"))
    return conform(managers.join(sales, "manager_id"), TABLES["fact_manager_sales"])


def matched_trainings(d: Dimensions) -> DataFrame:
    """Each employee row with its department and the training whose id equals the employee id."""
    employees = d["dim_employee"].select("employee_id", "department_id")
    trainings = d["dim_training"].select(F.col("training_id"), "training_name", "training_category",
                                         "training_duration", "training_location")
    departments = d["dim_department"].select("department_id", "department_name")
    return employees.join(trainings, employees.employee_id == trainings.training_id).join(departments, "department_id")


def cross_employee_training(d: Dimensions) -> Crossed:
    """Each employee row with its matched training, to be repeated for every manager row of the
    employee's department.  Departments are few, so each one's employees are dealt over several tasks."""
    return Crossed(matched_trainings(d), d["dim_manager"].select("department_id", "manager_id"), "department_id", "employee_id")


def build_fact_employee_training(d: Dimensions) -> DataFrame:
    """The training fact: employees times managers per department."""
    return conform(cross_employee_training(d).rows(), TABLES["fact_employee_training"])


def build_managed_trainings(d: Dimensions) -> DataFrame:
    """The training fact without its managers: one row per employee row whose department has a manager."""
    rows = matched_trainings(d).join(d["dim_manager"].select("department_id"), "department_id", "left_semi")
    return conform(rows, TABLES["fact_employee_training"])


def build_fact_internet_sales(d: Dimensions) -> DataFrame:
    """Online order products joined to the ordering customer's rows.

    Both inputs are order-grained, so this is a shuffle join on sales_order_id;
    the online filter is applied before it.
    """
    products = (d["dim_product_sales"].where(F.col("online_order_flag") == 1)
                .select("product_id", "product_name", "product_category", "product_subcategory",
                        "sales_order_id", money2("list_price").alias("list_price")))
    customers = d["dim_customer"].select("customer_id", "address_id", "sales_order_id", "total_due")
    return conform(customers.join(products, "sales_order_id"), TABLES["fact_internet_sales"])


BUILDERS = {
    "fact_man_power": build_fact_man_power,
    "fact_employee_performance": build_fact_employee_performance,
    "fact_manager_sales": build_fact_manager_sales,
    "fact_employee_training": build_fact_employee_training,
    "fact_internet_sales": build_fact_internet_sales,
}

# Facts that grow with the product of their parts: a load checks the parts and builds rows only if they pass.
CROSSED = {"fact_employee_training": cross_employee_training}


def fact_man_power(spark: SparkSession, root: str) -> DataFrame:
    """Manpower fact: company-wide title counts per department, manager and job role."""
    return build_fact_man_power(Dimensions(Sources.read(spark, root)))


def fact_employee_performance(spark: SparkSession, root: str) -> DataFrame:
    """Employee performance fact: calendar quotas per department row of each salesperson."""
    return build_fact_employee_performance(Dimensions(Sources.read(spark, root)))


def fact_manager_sales(spark: SparkSession, root: str) -> DataFrame:
    """Manager sales fact: each manager assignment with the manager's own quotas."""
    return build_fact_manager_sales(Dimensions(Sources.read(spark, root)))


def fact_employee_training(spark: SparkSession, root: str) -> DataFrame:
    """Training fact: employee, matched training and every manager of the department."""
    return build_fact_employee_training(Dimensions(Sources.read(spark, root)))


def fact_internet_sales(spark: SparkSession, root: str) -> DataFrame:
    """Internet sales fact: online order products joined to the customer's rows."""
    return build_fact_internet_sales(Dimensions(Sources.read(spark, root)))
