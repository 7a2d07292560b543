"""One row for each current employee, with what the other tables know about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.development import build_fact_performance_review, build_fact_training_attendance
from starloom.plans.load import replace_table
from starloom.plans.org import build_org_hierarchy_paths
from starloom.session import scratch_path
from starloom.sources import Sources


def build_employee_profile(src: Sources) -> DataFrame:
    """Current employees with name, department, manager, reviews and trainings; what is missing is null, or 0 for counts.

    Current means an open assignment to a known department.  Of several the one that started last counts, then the smallest department.
    """
    key = "business_entity_id"
    departments = src.department.select("department_id", F.col("name").alias("department_name"))
    current = (src.dept_history.where("end_date is null").join(departments, "department_id")
               .groupBy(key).agg(F.max_by("department_name", F.struct("start_date", -F.col("department_id"))).alias("department_name")))
    reviews = (build_fact_performance_review(src).groupBy(F.col("employee_id").alias(key))
               .agg(F.count(F.lit(1)).alias("reviews"), F.max_by("rating", "review_date").cast("int").alias("last_rating"), F.avg("rating").alias("mean_rating")))
    trainings = (build_fact_training_attendance(src).groupBy(F.col("employee_id").alias(key))
                 .agg(F.countDistinct("training_id").alias("trainings"), F.sum("hours").cast("decimal(16,2)").alias("training_hours")))
    employees = src.employee.select(key, "job_title", "gender", "marital_status", "birth_date", "hire_date").join(current, key)
    known = (employees.join(src.person.select(key, "first_name", "last_name"), key, "left")
             .join(build_org_hierarchy_paths(src).select(key, "manager_id"), key, "left").join(reviews, key, "left").join(trainings, key, "left"))
    none = F.lit(0)
    return known.select(
        key, "first_name", "last_name", "job_title", "department_name", "manager_id", "gender", "marital_status", "birth_date", "hire_date",
        F.coalesce("reviews", none).cast("long").alias("reviews"), "last_rating", "mean_rating",
        F.coalesce("trainings", none).cast("long").alias("trainings"), F.coalesce("training_hours", none).cast("decimal(16,2)").alias("training_hours"))


def employee_profile(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Store one row for each current employee."""
    warehouse_root = (warehouse_root or scratch_path(spark, "warehouse")).rstrip("/")
    return replace_table(build_employee_profile(Sources.read(spark, root)), f"{warehouse_root}/employee_profile")
