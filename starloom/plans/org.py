"""Org chart: levels, managers and team roll-ups from slash-path positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import SUM4
from starloom.operators.hierarchy import descendant_counts, level, parent_path
from starloom.operators.revisions import current_orders
from starloom.sources import Sources


def _placed(src: Sources) -> DataFrame:
    return src.employee.where(F.col("org_node").isNotNull()).select("business_entity_id", "org_node")


def build_org_hierarchy_paths(src: Sources) -> DataFrame:
    """Each placed employee's level and direct manager (the smallest id holding
    the parent path; null at the top or when nobody holds it)."""
    placed = _placed(src)
    holders = (placed.groupBy(F.col("org_node").alias("parent"))
               .agg(F.min("business_entity_id").alias("manager_id")))
    rows = placed.select("business_entity_id", "org_node", level(F.col("org_node")).alias("org_level"),
                         parent_path(F.col("org_node")).alias("parent"))
    return rows.join(holders, "parent", "left").select("business_entity_id", "org_node", "org_level", "manager_id")


def build_team_headcount_rollup(src: Sources) -> DataFrame:
    """Direct and total reports of every employee heading part of the chart."""
    placed = _placed(src)
    counts = descendant_counts(placed, "org_node")
    return placed.join(counts, "org_node").select(
        "business_entity_id", "org_node",
        F.col("direct_descendants").cast("long").alias("direct_reports"),
        F.col("all_descendants").cast("long").alias("all_reports"))


def build_team_sales_rollup(src: Sources) -> DataFrame:
    """Sales of each manager's whole team: own orders plus every descendant's.

    Orders are summed per salesperson first; the hierarchy then moves one
    number per employee up its ancestor paths.
    """
    own = (current_orders(src.order_header, ["sales_person_id", "sub_total"])
           .where(F.col("sales_person_id").isNotNull())
           .groupBy(F.col("sales_person_id").alias("business_entity_id"))
           .agg(F.sum("sub_total").alias("own_sales")))
    placed = _placed(src).join(own, "business_entity_id", "left")
    counts = descendant_counts(placed, "org_node", F.col("own_sales"))
    team = placed.join(counts, "org_node")
    total = F.coalesce(F.col("own_sales"), F.lit(0)) + F.coalesce(F.col("descendant_weight"), F.lit(0))
    return team.select(
        F.col("business_entity_id").alias("manager_id"),
        (F.col("all_descendants") + 1).cast("long").alias("team_size"),
        total.cast(SUM4).alias("team_sales"))


def org_hierarchy_paths(spark: SparkSession, root: str) -> DataFrame:
    """Level and direct manager of every placed employee."""
    return build_org_hierarchy_paths(Sources.read(spark, root))


def team_headcount_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Direct and total reports of every employee heading part of the org chart."""
    return build_team_headcount_rollup(Sources.read(spark, root))


def team_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Sales credited to each manager's whole team."""
    return build_team_sales_rollup(Sources.read(spark, root))
