"""How long people work in a department, and with whom."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans.hr import AS_OF
from starloom.sources import Sources

_BUCKET_DAYS = 365
_DIGITS = 20  # binary digits of a day's number, from 1970 back or on


def merged_stays(src: Sources, as_of: dt.date = AS_OF) -> DataFrame:
    """(business_entity_id, department_id, first, last): unbroken stretches of days, numbered from 1970, up to ``as_of``.

    Open and later ends count as ``as_of``.  Rows that end before they start are left out; repeated, overlapping and
    adjoining rows of a person become one stretch.
    """
    end = F.least(F.coalesce("end_date", F.lit(as_of)), F.lit(as_of))
    rows = (src.dept_history.where("end_date is null or end_date >= start_date").where(F.col("start_date") <= F.lit(as_of))
            .select("business_entity_id", "department_id", F.unix_date("start_date").alias("first"), F.unix_date(end).alias("last")).distinct())
    own = Window.partitionBy("business_entity_id", "department_id").orderBy("first", "last")
    reached = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    return (rows.withColumn("breaks", F.when(F.col("first") > reached + 1, 1).otherwise(0))
            .withColumn("stretch", F.sum("breaks").over(own))
            .groupBy("business_entity_id", "department_id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .drop("stretch"))


def _presence(people: DataFrame) -> DataFrame:
    """Per department and day on which somebody starts or ends there: running totals, before that day and up to its end.

    ``days_*`` are person-days worked so far; ``came_upto`` and ``left_before`` count people with a single stretch.
    One row per department and calendar day at most, however many people there are.
    """
    stretches = people.select("department_id", F.size("stays").alias("n"), F.explode("stays").alias("stay"))

    def events(day: str, sign: int) -> DataFrame:
        single = (F.col("n") == 1).cast("long")
        return stretches.select("department_id", F.col(f"stay.{day}").alias("day"), F.lit(sign).alias("sign"), single.alias("single"))

    def total(value: Column, sign: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("sign") == sign, value)), F.lit(0)).cast("long")

    day = F.col("day").cast("long")
    per_day = events("first", 1).unionByName(events("last", -1)).groupBy("department_id", "day").agg(
        total(F.lit(1), 1).alias("starts"), total(day, 1).alias("start_days"), total(F.lit(1), -1).alias("ends"), total(day, -1).alias("end_days"),
        total(F.col("single"), 1).alias("came"), total(F.col("single"), -1).alias("left"))
    order = Window.partitionBy("department_id").orderBy("day")
    upto, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)

    def worked(span, until: Column) -> Column:
        """Person-days up to and including the day ``until``."""
        started = (until + 1) * F.sum("starts").over(span) - F.sum("start_days").over(span)
        return F.coalesce(started - until * F.sum("ends").over(span) + F.sum("end_days").over(span), F.lit(0))

    return per_day.select("department_id", "day", worked(upto, day).alias("days_upto"), worked(before, day - 1).alias("days_before"),
                          F.sum("came").over(upto).alias("came_upto"), F.coalesce(F.sum("left").over(before), F.lit(0)).alias("left_before"))


def _apart(once: DataFrame, returners: DataFrame) -> DataFrame:
    """(department_id, stays, apart): for stays of either table, how many people of the other one share no day with them.

    Someone with one stretch misses a returner if it lies inside a gap of theirs, that is if it starts after the gap's
    last day before and ends before its first day after.  A start is later than a day if, at the highest binary digit in which they
    differ, it has the 1; so both meet at that digit's number, where running totals over days compare the ends.
    """
    def day(c: str) -> Column:
        return F.col(c) + F.lit(1 << _DIGITS)

    def at_digits(rows: DataFrame, start: str, digit: int) -> DataFrame:
        """One row for each binary digit of ``start`` that equals ``digit``, with the number up to there that ends in 1."""
        number = F.expr(f"shiftright({start}, place)")
        return (rows.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(_DIGITS + 1)))).where(number % 2 == digit)
                .withColumn("number", number + (1 - digit)))

    stretches = at_digits(once.select("department_id", "stays", "n", F.inline("stays")).select(
        "department_id", "stays", "n", day("first").alias("start"), day("last").alias("day")), "start", 1)
    edges = F.arrays_zip(F.concat(F.array(F.lit(-(1 << _DIGITS))), F.col("stays.last")).alias("left"),
                         F.concat(F.col("stays.first"), F.array(F.lit(1 << _DIGITS))).alias("back"))
    gaps = at_digits(returners.select("department_id", "stays", "n", F.inline(edges)).toDF("department_id", "stays", "n", "left", "back").select(
        "department_id", "stays", "n", day("left").alias("start"), day("back").alias("day")), "start", 0)

    place = ["department_id", "place", "number"]
    zero = F.lit(0).cast("long")
    per_day = (stretches.select(*place, "day", F.col("n").alias("inside"), zero.alias("around"))
               .unionByName(gaps.select(*place, "day", zero.alias("inside"), F.col("n").alias("around")))
               .groupBy(*place, "day").agg(F.sum("inside").alias("inside"), F.sum("around").alias("around")))
    order = Window.partitionBy(*place).orderBy("day")
    totals = per_day.select(*place, "day", F.sum("inside").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("inside"),
                            F.sum("around").over(order.rowsBetween(1, Window.unboundedFollowing)).alias("around"))

    def missed(rows: DataFrame, total: str) -> DataFrame:
        return rows.join(totals, [*place, "day"]).groupBy("department_id", "stays").agg(F.coalesce(F.sum(total), F.lit(0)).alias("apart"))

    return missed(stretches, "around").unionByName(missed(gaps, "inside"))


def _met_with_returners(people: DataFrame) -> DataFrame:
    """(department_id, stays, met): colleagues of everyone who left and came back, and how many such people the others met.

    People with equal stretches are compared as one.  Only those who came back are compared in pairs, as they are few: their
    stretches meet in buckets of a year, then by their exact days.  The others are counted by those they did not meet.
    """
    shapes = people.groupBy("department_id", "stays").agg(F.count(F.lit(1)).alias("n"))
    once, returners = shapes.where(F.size("stays") == 1), shapes.where(F.size("stays") > 1)

    def spread(side: str) -> DataFrame:
        stay = returners.select("department_id", F.col("stays").alias(f"{side}_stays"), F.col("n").alias(f"{side}_n"), F.explode("stays").alias(side))
        years = F.sequence(F.floor(F.col(f"{side}.first") / _BUCKET_DAYS), F.floor(F.col(f"{side}.last") / _BUCKET_DAYS))
        return stay.withColumn("bucket", F.explode(years))

    pairs = (spread("a").join(spread("b"), ["department_id", "bucket"]).where("a.first <= b.last and b.first <= a.last")
             .select("department_id", "a_stays", "b_stays", "b_n").distinct())
    returned = pairs.groupBy("department_id", F.col("a_stays").alias("stays")).agg((F.sum("b_n") - 1).alias("returned"))
    single = F.size("stays") == 1
    sizes = shapes.groupBy("department_id").agg(F.coalesce(F.sum(F.when(single, F.col("n"))), F.lit(0)).alias("once"),
                                                F.coalesce(F.sum(F.when(~single, F.col("n"))), F.lit(0)).alias("returners"))
    others = F.when(single, F.col("returners")).otherwise(F.col("once"))
    return (shapes.join(sizes, "department_id").join(_apart(once, returners), ["department_id", "stays"], "left")
            .join(returned, ["department_id", "stays"], "left")
            .select("department_id", "stays", (others - F.coalesce("apart", F.lit(0)) + F.coalesce("returned", F.lit(0))).alias("met")))


def build_colleague_overlap(src: Sources, as_of: dt.date = AS_OF) -> DataFrame:
    """Per employee and department: days worked there, colleagues, and the days shared with them, summed.

    Shared days follow from running totals of everybody's days, so pairs of people are never listed.  So do
    the colleagues of people with one unbroken stretch; only those who came back are compared with others.
    """
    people = (merged_stays(src, as_of).groupBy("business_entity_id", "department_id")
              .agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("stays")))
    presence = _presence(people)
    starts = presence.select("department_id", F.col("day").alias("first"), "days_before", "left_before")
    ends = presence.select("department_id", F.col("day").alias("last"), "days_upto", "came_upto")
    totals = (people.select("business_entity_id", "department_id", "stays", F.inline("stays"))
              .join(starts, ["department_id", "first"]).join(ends, ["department_id", "last"])
              .groupBy("business_entity_id", "department_id", "stays")
              .agg(F.sum(F.col("last") - F.col("first") + 1).alias("days"), F.sum(F.col("days_upto") - F.col("days_before")).alias("present"),
                   F.sum(F.col("came_upto") - F.col("left_before") - 1).alias("singles")))
    met = F.coalesce("met", F.lit(0))
    return (totals.join(_met_with_returners(people), ["department_id", "stays"], "left")
            .select("business_entity_id", "department_id", F.col("days").cast("long").alias("days_assigned"),
                    (F.when(F.size("stays") == 1, F.col("singles")).otherwise(0) + met).cast("long").alias("colleagues"),
                    (F.col("present") - F.col("days")).cast("long").alias("shared_days")))


def build_department_retention_curve(src: Sources, as_of: dt.date = AS_OF) -> DataFrame:
    """Per department and joining year the share of people still there after each number of days.

    The estimate counts those who are still there as observed up to ``as_of`` only (the product-limit estimator).
    Every stay counts for itself, also a second one of the same person.
    """
    stays = (src.dept_history.distinct().where("end_date is null or end_date >= start_date").where(F.col("start_date") <= F.lit(as_of))
             .select("department_id", F.year("start_date").alias("joined_year"), "start_date",
                     F.when(F.col("end_date") <= F.lit(as_of), F.col("end_date")).alias("ended")))
    lengths = (stays.groupBy("department_id", "joined_year", F.datediff(F.coalesce("ended", F.lit(as_of)), "start_date").alias("days_stayed"))
               .agg(F.count(F.lit(1)).alias("stays"), F.count("ended").alias("departures")))
    start = stays.select("department_id", "joined_year").distinct().select("*", F.lit(0).alias("days_stayed"), F.lit(0).alias("stays"), F.lit(0).alias("departures"))
    lengths = lengths.unionByName(start).groupBy("department_id", "joined_year", "days_stayed").agg(
        F.sum("stays").alias("stays"), F.sum("departures").alias("departures"))
    # One row per cohort and length in days: windows over these are small.
    cohort = Window.partitionBy("department_id", "joined_year").orderBy("days_stayed")
    at_risk = F.sum("stays").over(cohort.rowsBetween(0, Window.unboundedFollowing))
    return (lengths.withColumn("at_risk", at_risk).where("departures > 0 or days_stayed = 0")
            .withColumn("retention", F.product(1 - F.col("departures") / F.col("at_risk")).over(cohort.rowsBetween(Window.unboundedPreceding, 0)))
            .select("department_id", "joined_year", "days_stayed", "at_risk", "departures", "retention"))


def colleague_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Days, colleagues and shared days of every employee in every department."""
    return build_colleague_overlap(Sources.read(spark, root))


def department_retention_curve(spark: SparkSession, root: str) -> DataFrame:
    """How long people stay in a department, per department and joining year."""
    return build_department_retention_curve(Sources.read(spark, root))
