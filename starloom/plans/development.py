"""Staff development: trainings that people attended and their performance reviews.

Both facts name the department an employee belonged to on the day itself, and put rows that
cannot be used into a quarantine table with the reason.  The analyses below them
work on the lazy fact rows and write nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from starloom.functions import title_key
from starloom.operators.influence import influence
from starloom.operators.revisions import latest_rows
from starloom.plans.load import load_table, read_table, replace_table
from starloom.plans.org import build_org_hierarchy_paths
from starloom.plans.specs import TABLES, conform
from starloom.session import scratch_path
from starloom.sources import Sources

AS_OF = dt.date(2014, 12, 31)
LONGEST_WAIT_SINCE = dt.date(2013, 12, 31)


def with_department_on(src: Sources, rows: DataFrame, day: str) -> DataFrame:
    """``rows`` with the department_id and department_name of their business_entity_id on the date ``day``.

    Of several assignments the one that started last counts, then the smallest department; null if there is none.
    """
    history = src.dept_history.select("business_entity_id", "department_id", "start_date", "end_date")
    covers = (F.col("start_date") <= F.col(day)) & (F.col("end_date").isNull() | (F.col("end_date") >= F.col(day)))
    held = (rows.select("business_entity_id", day).distinct().join(history, "business_entity_id").where(covers)
            .groupBy("business_entity_id", day)
            .agg(F.max(F.struct("start_date", (-F.col("department_id")).alias("negated"))).alias("latest"))
            .select("business_entity_id", day, (-F.col("latest.negated")).alias("department_id")))
    departments = src.department.select("department_id", F.col("name").alias("department_name"))
    return rows.join(held, ["business_entity_id", day], "left").join(departments, "department_id", "left")


def judged_attendance(src: Sources) -> DataFrame:
    """Attendance rows, repeats once, with their training and a ``reason`` if they name an unknown employee or training."""
    trainings = src.training.select("training_id", F.col("name").alias("training_name"), F.col("category").alias("training_category"),
                                    F.col("duration_hours").alias("training_duration"),
                                    F.col("location").alias("training_location"), F.lit(True).alias("known_training"))
    employees = src.employee.select("business_entity_id", F.lit(True).alias("known_employee"))
    reason = (F.when(F.col("known_employee").isNull(), "unknown employee")
              .when(F.col("known_training").isNull(), "unknown training"))
    return (src.training_attendance.distinct()
            .join(trainings, "training_id", "left").join(employees, "business_entity_id", "left")
            .withColumn("reason", reason).drop("known_training", "known_employee"))


def build_fact_training_attendance(src: Sources, judged: DataFrame | None = None) -> DataFrame:
    """One row per employee, training and day attended; people who signed up but did not come are left out."""
    judged = judged_attendance(src) if judged is None else judged
    came = judged.where(F.col("reason").isNull() & (F.col("hours").isNull() | (F.col("hours") > 0)))
    rows = with_department_on(src, came, "attended_on").withColumnRenamed("business_entity_id", "employee_id")
    return conform(rows, TABLES["fact_training_attendance"])


def judged_reviews(src: Sources) -> DataFrame:
    """The latest version of each review, with a ``reason`` if it is unfinished, invalid or of an unknown employee."""
    employees = src.employee.select("business_entity_id", F.lit(True).alias("known_employee"))
    reason = (F.when(F.col("known_employee").isNull(), "unknown employee")
              .when(F.col("rating").isNull(), "unfinished")
              .when(~F.col("rating").between(1, 5), "invalid rating"))
    return (latest_rows(src.employee_review, ["business_entity_id", "review_date"], ["modified_date"])
            .join(employees, "business_entity_id", "left").withColumn("reason", reason).drop("known_employee"))


def build_fact_performance_review(src: Sources, judged: DataFrame | None = None) -> DataFrame:
    """One row per valid review with the department on that day and the employee's previous valid rating."""
    judged = judged_reviews(src) if judged is None else judged
    earlier = F.lag("rating").over(Window.partitionBy("business_entity_id").orderBy("review_date"))
    valid = judged.where(F.col("reason").isNull()).withColumn("previous_rating", earlier)
    rows = with_department_on(src, valid, "review_date").withColumnRenamed("business_entity_id", "employee_id")
    return conform(rows, TABLES["fact_performance_review"])


def build_training_participation(attendance: DataFrame) -> DataFrame:
    """Distinct trainings and employees per department and training category (case and trailing spaces ignored)."""
    return (attendance.groupBy("department_id", "department_name", title_key("training_category").alias("training_category"))
            .agg(F.countDistinct("training_id").alias("trainings"), F.countDistinct("employee_id").alias("employees")))


def build_performance_review_summary(src: Sources, reviews: DataFrame) -> DataFrame:
    """Reviews, their mean rating, and ratings that rose or fell, per department, year and gender."""
    employees = src.employee.select(F.col("business_entity_id").alias("employee_id"), F.upper(F.trim("gender")).alias("gender"))
    return (reviews.join(employees, "employee_id")
            .groupBy("department_id", "department_name", F.year("review_date").alias("review_year"), "gender")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating"),
                 F.count_if(F.col("rating") > F.col("previous_rating")).alias("improved"),
                 F.count_if(F.col("rating") < F.col("previous_rating")).alias("declined")))


def build_reviewer_calibration(reviews: DataFrame) -> DataFrame:
    """Each reviewer's mean rating beside the mean that all reviewers gave in the same departments and years.

    Ratings are summed per reviewer, department and year first, so the join to the
    means moves these sums and no single reviews.
    """
    given = (reviews.where(F.col("reviewer_id") != F.col("employee_id"))
             .groupBy("reviewer_id", "department_id", F.year("review_date").alias("year"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")))
    peers = (given.groupBy(F.col("department_id").alias("peer_department"), F.col("year").alias("peer_year"))
             .agg((F.sum("total") / F.sum("n")).alias("peer_mean")))
    same = F.col("department_id").eqNullSafe(F.col("peer_department")) & (F.col("year") == F.col("peer_year"))
    return (given.join(peers, same).groupBy("reviewer_id")
            .agg(F.sum("n").alias("reviews"), (F.sum("total") / F.sum("n")).alias("mean_rating"),
                 (F.sum(F.col("n") * F.col("peer_mean")) / F.sum("n")).alias("expected_rating")))


def build_rating_change_after_training(attendance: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean rating before the first and after the last day of a training, per training category."""
    taken = (attendance.groupBy("employee_id", "training_id", title_key("training_category").alias("training_category"))
             .agg(F.min("attended_on").alias("first_day"), F.max("attended_on").alias("last_day")))

    def dated(when: Column) -> Column:
        return F.when(when, F.col("review_date"))

    pairs = (taken.join(reviews.select("employee_id", "review_date", "rating"), "employee_id")
             .groupBy("employee_id", "training_id", "training_category")
             .agg(F.max_by("rating", dated(F.col("review_date") < F.col("first_day"))).alias("before"),
                  F.min_by("rating", dated(F.col("review_date") > F.col("last_day"))).alias("after"))
             .where(F.col("before").isNotNull() & F.col("after").isNotNull()))
    return (pairs.groupBy("training_category")
            .agg(F.count(F.lit(1)).alias("participations"), F.avg("before").alias("mean_before"), F.avg("after").alias("mean_after")))


def build_overdue_reviews(src: Sources, reviews: DataFrame) -> DataFrame:
    """Current staff whose last valid review, or hiring if there is none, lies over a year back, with their manager."""
    current = (src.dept_history.where(F.col("end_date").isNull())
               .join(src.department.select("department_id"), "department_id", "left_semi"))
    staff = src.employee.select("business_entity_id", "hire_date").join(current, "business_entity_id", "left_semi")
    last = (reviews.where(F.col("review_date") <= F.lit(AS_OF)).groupBy(F.col("employee_id").alias("business_entity_id"))
            .agg(F.max("review_date").alias("last_review_date")))
    managers = build_org_hierarchy_paths(src).select("business_entity_id", "manager_id")
    since = F.coalesce("last_review_date", "hire_date")
    return (staff.join(last, "business_entity_id", "left").where(since < F.lit(LONGEST_WAIT_SINCE))
            .join(managers, "business_entity_id", "left")
            .select("business_entity_id", "manager_id", "last_review_date", F.datediff(F.lit(AS_OF), since).alias("days_waiting")))


def build_reviewer_influence(reviews: DataFrame) -> DataFrame:
    """Per person who reviewed or was reviewed: distinct reviewers, and how highly they are rated by people who are rated highly.

    Reviews without a reviewer, and of oneself, do not count.  A reviewer's weight for a colleague is the mean rating given.
    """
    given = (reviews.where("reviewer_id is not null and reviewer_id != employee_id")
             .groupBy("reviewer_id", "employee_id").agg(F.avg("rating").alias("rating")))
    reviewers = given.groupBy("employee_id").agg(F.count(F.lit(1)).alias("reviewers"))
    scores = influence(given, "reviewer_id", "employee_id", "rating").withColumnRenamed("node", "business_entity_id")
    return (scores.join(reviewers, F.col("business_entity_id") == F.col("employee_id"), "left")
            .select("business_entity_id", F.coalesce("reviewers", F.lit(0)).cast("long").alias("reviewers"), "score"))


def _load_fact(src: Sources, name: str, judged: DataFrame, columns: list[str], quarantine: str, build, warehouse_root: str | None) -> DataFrame:
    """Write the rows set aside and the fact, both from one stored judgement, and return the stored fact."""
    root = (warehouse_root or scratch_path(src.spark, "warehouse")).rstrip("/")
    path = scratch_path(src.spark, "judged")
    judged.write.parquet(path)
    judged = src.spark.read.parquet(path)
    replace_table(judged.where(F.col("reason").isNotNull()).select(*columns, "reason"), f"{root}/{quarantine}")
    load_table(build(src, judged), name, f"{root}/{name}")
    return read_table(src.spark, root, name)


def fact_training_attendance(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Load the trainings that people attended; rows naming unknown employees or trainings go to quarantine_training_attendance."""
    src = Sources.read(spark, root)
    return _load_fact(src, "fact_training_attendance", judged_attendance(src), src.training_attendance.columns,
                      "quarantine_training_attendance", build_fact_training_attendance, warehouse_root)


def fact_performance_review(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Load the valid performance reviews; unfinished and invalid ones go to quarantine_employee_review."""
    src = Sources.read(spark, root)
    return _load_fact(src, "fact_performance_review", judged_reviews(src), src.employee_review.columns,
                      "quarantine_employee_review", build_fact_performance_review, warehouse_root)


def training_participation(spark: SparkSession, root: str) -> DataFrame:
    """Trainings and employees covered by attendance, per department and training category."""
    return build_training_participation(build_fact_training_attendance(Sources.read(spark, root)))


def performance_review_summary(spark: SparkSession, root: str) -> DataFrame:
    """Performance reviews per department, year and gender."""
    src = Sources.read(spark, root)
    return build_performance_review_summary(src, build_fact_performance_review(src))


def reviewer_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Generous and harsh reviewers: mean ratings beside what their departments' reviewers gave."""
    return build_reviewer_calibration(build_fact_performance_review(Sources.read(spark, root)))


def rating_change_after_training(spark: SparkSession, root: str) -> DataFrame:
    """Ratings before and after trainings, per training category."""
    src = Sources.read(spark, root)
    return build_rating_change_after_training(build_fact_training_attendance(src), build_fact_performance_review(src))


def overdue_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Current staff waiting for a review for more than a year at the end of 2014."""
    src = Sources.read(spark, root)
    return build_overdue_reviews(src, build_fact_performance_review(src))


def reviewer_influence(spark: SparkSession, root: str) -> DataFrame:
    """People whose work is rated highly by colleagues who are themselves rated highly."""
    return build_reviewer_influence(build_fact_performance_review(Sources.read(spark, root)))
