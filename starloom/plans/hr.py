"""HR analytics over current and historical department assignments."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import safe_ratio
from starloom.operators.numbering import number_rows
from starloom.session import publish
from starloom.sources import Sources

AS_OF = dt.date(2014, 12, 31)
SERIES_START = dt.date(2010, 1, 1)
SERIES_MONTHS = 60

# Age bands: (label, lowest age included), youngest first.
AGE_BANDS = [("under 25", 0), ("25-34", 25), ("35-44", 35), ("45-54", 45), ("55 and over", 55)]


def _clean_code(c: str):
    """Single-letter codes compare upper-cased without surrounding spaces."""
    return F.upper(F.trim(F.col(c)))


def current_assignments(src: Sources, employee_columns: list[str]) -> DataFrame:
    """(department_name, business_entity_id, employee columns) for open
    assignments (null end_date) in departments that exist."""
    history = src.dept_history.where(F.col("end_date").isNull()).select("business_entity_id", "department_id")
    departments = src.department.select("department_id", F.col("name").alias("department_name"))
    employees = src.employee.select("business_entity_id", *employee_columns)
    return history.join(departments, "department_id").join(employees, "business_entity_id")


def build_headcount_demographics(src: Sources) -> DataFrame:
    """Distinct current employees by department, gender and marital status,
    with subtotals per (department, gender), per department and overall."""
    rows = (current_assignments(src, ["gender", "marital_status"])
            .select("department_name", "business_entity_id",
                    _clean_code("gender").alias("gender"), _clean_code("marital_status").alias("marital_status")))
    grouped = rows.rollup("department_name", "gender", "marital_status").agg(
        F.countDistinct("business_entity_id").alias("headcount"),
        (F.lit(3) - F.grouping("department_name") - F.grouping("gender") - F.grouping("marital_status"))
        .cast("int").alias("grouping_level"))
    return grouped.select("grouping_level", "department_name", "gender", "marital_status", "headcount")


def age_years(birth, as_of: dt.date = AS_OF):
    """Whole years completed on ``as_of``."""
    ref = F.lit(as_of)
    not_yet = (F.month(birth) > F.month(ref)) | ((F.month(birth) == F.month(ref)) & (F.dayofmonth(birth) > F.dayofmonth(ref)))
    return F.year(ref) - F.year(birth) - F.when(not_yet, 1).otherwise(0)


def age_band(age):
    """Age band label of an age in whole years."""
    expr = None
    for label, low in reversed(AGE_BANDS):
        cond = age >= low
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def build_age_band_headcount(src: Sources, as_of: dt.date = AS_OF) -> DataFrame:
    """Distinct current employees per department, gender and age band."""
    rows = current_assignments(src, ["gender", "birth_date"])
    banded = rows.select("department_name", "business_entity_id", _clean_code("gender").alias("gender"),
                         age_band(age_years(F.col("birth_date"), as_of)).alias("age_band"))
    return (banded.groupBy("department_name", "gender", "age_band")
            .agg(F.countDistinct("business_entity_id").alias("headcount")))


def build_headcount_by_hire_year(src: Sources) -> DataFrame:
    """Current employees per department and hire year, with a running total."""
    rows = current_assignments(src, ["hire_date"])
    per_year = (rows.groupBy("department_name", F.year("hire_date").alias("hire_year"))
                .agg(F.countDistinct("business_entity_id").alias("employees")))
    # A department has one row per hire year: the running window is small.
    running = Window.partitionBy("department_name").orderBy("hire_year").rowsBetween(Window.unboundedPreceding, 0)
    return per_year.withColumn("cumulative_employees", F.sum("employees").over(running).cast("long"))


def build_leave_balance_by_department(src: Sources) -> DataFrame:
    """Mean leave balances and salaried share of current staff per department."""
    rows = (current_assignments(src, ["vacation_hours", "sick_leave_hours", "salaried_flag"])
            .dropDuplicates(["department_name", "business_entity_id"]))
    return rows.groupBy("department_name").agg(
        F.count(F.lit(1)).alias("employees"),
        F.avg("vacation_hours").alias("avg_vacation_hours"),
        F.avg("sick_leave_hours").alias("avg_sick_leave_hours"),
        F.avg(F.col("salaried_flag").cast("double")).alias("salaried_share"),
    )


def build_employee_tenure_stats(src: Sources, as_of: dt.date = AS_OF) -> DataFrame:
    """Tenure in days on ``as_of``; the median is exact (its buffer holds one
    count per distinct tenure value, bounded by the number of days)."""
    rows = (current_assignments(src, ["hire_date"])
            .where(F.col("hire_date") <= F.lit(as_of))
            .select("department_name", "business_entity_id",
                    F.datediff(F.lit(as_of), F.col("hire_date")).alias("days"))
            .dropDuplicates(["department_name", "business_entity_id"]))
    return rows.groupBy("department_name").agg(
        F.count(F.lit(1)).alias("employees"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"),
        F.avg("days").alias("mean_days"),
        F.median("days").cast("double").alias("median_days"),
    )


def build_department_transfers(src: Sources) -> DataFrame:
    """Moves between departments per year from consecutive assignment rows."""
    rows = src.dept_history.select("business_entity_id", "department_id", "start_date").distinct()
    order = Window.partitionBy("business_entity_id").orderBy("start_date", "department_id")
    paired = rows.select("department_id", "start_date",
                         F.lag("department_id").over(order).alias("from_department_id"))
    moves = paired.where(F.col("from_department_id").isNotNull()
                         & (F.col("from_department_id") != F.col("department_id")))
    return (moves.groupBy("from_department_id", F.col("department_id").alias("to_department_id"),
                          F.year("start_date").alias("transfer_year"))
            .agg(F.count(F.lit(1)).alias("transfers")))


def _month_index(d):
    return (F.year(d) - SERIES_START.year) * 12 + F.month(d) - SERIES_START.month


def build_headcount_month_end(src: Sources, start: dt.date = SERIES_START, months: int = SERIES_MONTHS) -> DataFrame:
    """Employees assigned to each department on every month end of the series.

    Each assignment expands to the month ends it covers (at most ``months``),
    so no row meets a calendar join; departments x month ends come from the
    department table expanded by a fixed sequence.
    """
    last = months - 1
    history = (src.dept_history
               .where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
               .select("business_entity_id", "department_id", "start_date", "end_date"))
    end_month = F.when(F.col("end_date").isNull(), F.lit(last)).otherwise(
        _month_index(F.col("end_date")) - F.when(F.col("end_date") == F.last_day("end_date"), 0).otherwise(1))
    spans = history.select("business_entity_id", "department_id",
                           F.greatest(_month_index(F.col("start_date")), F.lit(0)).alias("first_i"),
                           F.least(end_month, F.lit(last)).alias("last_i"))
    covered = (spans.where(F.col("first_i") <= F.col("last_i"))
               .select("business_entity_id", "department_id",
                       F.explode(F.sequence("first_i", "last_i")).alias("i"))
               .groupBy("department_id", "i")
               .agg(F.countDistinct("business_entity_id").alias("headcount")))
    grid = src.department.select("department_id", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("i"))
    out = grid.join(covered, ["department_id", "i"], "left")
    month_end = F.last_day(F.add_months(F.lit(start), F.col("i").cast("int")))
    return out.select("department_id", month_end.alias("month_end"),
                      F.coalesce(F.col("headcount"), F.lit(0)).cast("long").alias("headcount"))


def build_employee_department_scd2(src: Sources) -> DataFrame:
    """Versioned assignment rows with validity dates and a dense key."""
    stints = (src.dept_history
              .where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
              .dropDuplicates(["business_entity_id", "department_id", "start_date"])
              .select("business_entity_id", "department_id", "shift_id", "start_date", "end_date"))
    departments = src.department.select("department_id", F.col("name").alias("department_name"))
    rows = stints.join(departments, "department_id", "left")
    numbered = number_rows(rows, ["business_entity_id", "start_date", "department_id"], "assignment_key")
    return numbered.select(
        "assignment_key", "business_entity_id", "department_id", "department_name",
        F.col("shift_id").cast("int").alias("shift_id"),
        F.col("start_date").alias("valid_from"), F.col("end_date").alias("valid_to"),
        F.col("end_date").isNull().alias("is_current"))


def build_employee_turnover_by_year(src: Sources) -> DataFrame:
    """Per department and year: employees assigned on 1 January, employees
    whose assignment there starts or ends during the year, and the leaver rate.

    Years run from the first assignment's start to the last change in the
    history.  Each assignment expands only to the years it touches, and every
    department gets every year, zeros included.
    """
    history = (src.dept_history
               .where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
               .select("business_entity_id", "department_id", "start_date", "end_date"))
    first, last = history.agg(F.min(F.year("start_date")), F.max(F.greatest(F.year("start_date"), F.year("end_date")))).first()
    if first is None:
        first, last = 1, 0
    # Years whose 1 January the assignment covers.
    first_covered = F.year("start_date") + F.when(
        (F.month("start_date") == 1) & (F.dayofmonth("start_date") == 1), 0).otherwise(1)
    last_covered = F.coalesce(F.year("end_date"), F.lit(last))
    covered = (history
               .select("business_entity_id", "department_id",
                       F.greatest(first_covered, F.lit(first)).alias("a"),
                       F.least(last_covered, F.lit(last)).alias("b"))
               .where(F.col("a") <= F.col("b"))
               .select("business_entity_id", "department_id", F.explode(F.sequence("a", "b")).alias("year"))
               .groupBy("department_id", "year").agg(F.countDistinct("business_entity_id").alias("headcount_start")))

    def moves(date_col: str, alias: str) -> DataFrame:
        return (history.where(F.year(date_col).between(first, last))
                .groupBy("department_id", F.year(date_col).alias("year"))
                .agg(F.countDistinct("business_entity_id").alias(alias)))

    grid = src.department.select("department_id", F.col("name").alias("department_name"),
                                 F.explode(F.array(*map(F.lit, range(first, last + 1))).cast("array<int>")).alias("year"))
    rows = (grid.join(covered, ["department_id", "year"], "left")
            .join(moves("start_date", "joiners"), ["department_id", "year"], "left")
            .join(moves("end_date", "leavers"), ["department_id", "year"], "left"))
    zero = F.lit(0).cast("long")
    out = rows.select("department_id", "department_name", F.col("year").cast("int").alias("year"),
                      F.coalesce("headcount_start", zero).alias("headcount_start"),
                      F.coalesce("joiners", zero).alias("joiners"), F.coalesce("leavers", zero).alias("leavers"))
    return out.withColumn("leaver_rate", safe_ratio(F.col("leavers"), F.col("headcount_start")))


def write_employee_assignment(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write the assignment dimension to ``target``, in place of an earlier version, and return it."""
    staged = f"{target.rstrip('/')}-staged-{uuid.uuid4().hex}"
    build_employee_department_scd2(Sources.read(spark, root)).write.parquet(staged)
    publish(spark, staged, target)
    return spark.read.parquet(target)


def headcount_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Current headcount by department, gender and marital status with subtotals."""
    return build_headcount_demographics(Sources.read(spark, root))


def age_band_headcount(spark: SparkSession, root: str) -> DataFrame:
    """Current headcount by department, gender and age band at the end of 2014."""
    return build_age_band_headcount(Sources.read(spark, root))


def headcount_by_hire_year(spark: SparkSession, root: str) -> DataFrame:
    """Current employees per department by hire-year cohort with a running total."""
    return build_headcount_by_hire_year(Sources.read(spark, root))


def leave_balance_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Average vacation and sick leave and salaried share of current staff."""
    return build_leave_balance_by_department(Sources.read(spark, root))


def employee_tenure_stats(spark: SparkSession, root: str) -> DataFrame:
    """Tenure distribution of current staff per department at the end of 2014."""
    return build_employee_tenure_stats(Sources.read(spark, root))


def department_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Moves between departments per year from assignment history."""
    return build_department_transfers(Sources.read(spark, root))


def headcount_month_end(spark: SparkSession, root: str) -> DataFrame:
    """Employees assigned to each department on every month end of 2010-2014."""
    return build_headcount_month_end(Sources.read(spark, root))


def employee_department_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Versioned assignment dimension with validity dates and a dense key."""
    return build_employee_department_scd2(Sources.read(spark, root))


def employee_turnover_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Headcount on 1 January, joiners, leavers and leaver rate per department and year."""
    return build_employee_turnover_by_year(Sources.read(spark, root))
