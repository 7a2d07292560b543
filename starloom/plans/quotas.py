"""Sales quotas with two times: the days a quota applies to, and when that was known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans.load import replace_table
from starloom.session import scratch_path
from starloom.sources import Sources


def build_quota_history_as_known(src: Sources) -> DataFrame:
    """Per salesperson and quota date one row for every span of time in which its quota and its end were known unchanged.

    A quota applies up to the next quota date known at the time.  A correction or a newly recorded date closes
    the span before it (``known_to``) and opens another; rows known earlier are never rewritten otherwise.
    """
    recorded = src.sales_quota_history.select(F.col("business_entity_id").alias("sales_person_id"), F.col("quota_date").alias("valid_from"),
                                              F.col("modified_date").alias("known_from"), "sales_quota")
    dates = recorded.groupBy("sales_person_id", "valid_from").agg(F.min("known_from").alias("first_known"))
    later = dates.select("sales_person_id", F.col("valid_from").alias("valid_to"), F.col("first_known").alias("next_known"))
    # What becomes known about a quota date: its quota, or a later date that ends it.  A salesperson has a few dates a year.
    ends = (dates.join(later, "sales_person_id").where("valid_to > valid_from")
            .select("sales_person_id", "valid_from", F.greatest("first_known", "next_known").alias("known_from"), F.lit(None).cast("decimal(19,4)").alias("sales_quota"), "valid_to"))
    facts = (recorded.withColumn("valid_to", F.lit(None).cast("date")).unionByName(ends)
             .groupBy("sales_person_id", "valid_from", "known_from").agg(F.max("sales_quota").alias("sales_quota"), F.min("valid_to").alias("valid_to")))
    order = Window.partitionBy("sales_person_id", "valid_from").orderBy("known_from")
    known = facts.select("sales_person_id", "valid_from", "known_from", F.last("sales_quota", ignorenulls=True).over(order).alias("sales_quota"),
                         F.min("valid_to").over(order).alias("valid_to"))
    state = F.struct("sales_quota", "valid_to")
    changes = known.withColumn("before", F.lag(state).over(order)).where(~F.col("before").eqNullSafe(state))
    return changes.select("sales_person_id", "valid_from", "valid_to", "known_from", F.lead("known_from").over(order).alias("known_to"), "sales_quota")


def quota_on(history: DataFrame, day, moment) -> DataFrame:
    """The quota of every salesperson on ``day``, as the records stood at ``moment``."""
    day, moment = F.lit(day), F.lit(moment)
    return history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
                         & (F.col("known_from") <= moment) & (F.col("known_to").isNull() | (F.col("known_to") > moment)))


def quota_history_as_known(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Store the quota history with valid and recorded times, and return it."""
    warehouse_root = (warehouse_root or scratch_path(spark, "warehouse")).rstrip("/")
    return replace_table(build_quota_history_as_known(Sources.read(spark, root)), f"{warehouse_root}/quota_history_as_known")
