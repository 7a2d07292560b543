"""Attribute browse reports over the five facts.

Each report crosses attribute levels of one fact, which returns the existing
combinations: a distinct projection planned as one hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.members import attribute_members, attribute_tuples, member_properties, non_empty_tuples
from starloom.plans import dimensions, facts
from starloom.plans.facts import Dimensions
from starloom.sources import Sources

EMPLOYEE_PERFORMANCE_ATTRIBUTES = ["commission_pct", "current_total_sales", "department_id",
                                   "fact_personel_sales_id", "hire_date", "name", "quota", "sales_last_year"]
EMPLOYEE_TRAINING_ATTRIBUTES = ["department_name", "training_category", "training_duration", "training_id",
                                "training_location", "training_name"]
INTERNET_SALES_ATTRIBUTES = ["address_id", "customer_id", "list_price", "product_category", "product_name",
                             "product_subcategory", "sales_order_id", "total_due"]
MAN_POWER_ATTRIBUTES = ["department_name", "fact_man_power_id", "job_title", "manager_name",
                        "number_of_employees"]
MANAGER_SALES_ATTRIBUTES = ["department_id", "hire_date", "job_title", "manager_id", "manager_name", "quota",
                            "total_sales"]

# Display names of the manpower attributes, paired with their columns.
MAN_POWER_CAPTIONS = [
    ("Department Name", "department_name"),
    ("Fact Man Power ID", "fact_man_power_id"),
    ("Job Title", "job_title"),
    ("Manager Name", "manager_name"),
    ("Number Of Employees", "number_of_employees"),
]


def report_employee_performance_of(fact: DataFrame) -> DataFrame:
    """Existing attribute combinations of an employee performance fact."""
    return non_empty_tuples(fact, EMPLOYEE_PERFORMANCE_ATTRIBUTES)


def report_employee_training_of(fact: DataFrame) -> DataFrame:
    """Existing attribute combinations of a training fact; per-manager copies collapse."""
    return attribute_tuples(fact, EMPLOYEE_TRAINING_ATTRIBUTES)


def report_internet_sales_of(fact: DataFrame) -> DataFrame:
    """Existing attribute combinations of an internet sales fact."""
    return attribute_tuples(fact, INTERNET_SALES_ATTRIBUTES)


def report_man_power_of(fact: DataFrame) -> DataFrame:
    """Existing attribute combinations of a manpower fact."""
    return attribute_tuples(fact, MAN_POWER_ATTRIBUTES)


def report_manager_sales_of(fact: DataFrame) -> DataFrame:
    """Existing attribute combinations of a manager sales fact, without quota date."""
    return attribute_tuples(fact, MANAGER_SALES_ATTRIBUTES)


def report_man_power_properties_of(report: DataFrame) -> DataFrame:
    """Caption and unique member name of each attribute of each manpower report row."""
    return member_properties(report, "Fact Man Power", "fact_man_power_id", MAN_POWER_CAPTIONS)


def _dims(spark: SparkSession, root: str) -> Dimensions:
    return Dimensions(Sources.read(spark, root))


def _internet_sales(spark: SparkSession, root: str) -> DataFrame:
    """The internet sales fact, each row once instead of once per e-mail and phone of the customer."""
    src = Sources.read(spark, root)
    return facts.build_fact_internet_sales(Dimensions(src, {"dim_customer": dimensions.build_reachable_customers(src)}))


def report_employee_performance(spark: SparkSession, root: str) -> DataFrame:
    """Browse report over the employee performance fact."""
    return report_employee_performance_of(facts.build_fact_employee_performance(_dims(spark, root)))


def report_employee_training(spark: SparkSession, root: str) -> DataFrame:
    """Browse report over the training fact."""
    return report_employee_training_of(facts.build_managed_trainings(_dims(spark, root)))


def report_internet_sales(spark: SparkSession, root: str) -> DataFrame:
    """Browse report over the internet sales fact: which products each customer bought online."""
    return report_internet_sales_of(_internet_sales(spark, root))


def report_man_power(spark: SparkSession, root: str) -> DataFrame:
    """Browse report over the manpower fact."""
    return report_man_power_of(facts.build_fact_man_power(_dims(spark, root)))


def report_manager_sales(spark: SparkSession, root: str) -> DataFrame:
    """Browse report over the manager sales fact."""
    return report_manager_sales_of(facts.build_fact_manager_sales(_dims(spark, root)))


def product_category_members(spark: SparkSession, root: str) -> DataFrame:
    """The members of the product-category attribute of the internet sales fact."""
    return attribute_members(_internet_sales(spark, root), "product_category")


def report_man_power_properties(spark: SparkSession, root: str) -> DataFrame:
    """Manpower browse report with member captions and unique names."""
    return report_man_power_properties_of(report_man_power(spark, root))
