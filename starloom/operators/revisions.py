"""Picking the live version of revised or repeated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, keys: Sequence[str], newest_first: Sequence[str]) -> DataFrame:
    """One row per key: the first by ``newest_first`` (each descending).

    Planned as a window with a row limit of one, which Spark turns into a
    partial group limit before the shuffle, so repeats and old versions are
    dropped map-side.
    """
    order = [F.col(c).desc_nulls_last() for c in newest_first]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rv_rank", F.row_number().over(w)).where("_rv_rank = 1").drop("_rv_rank")


def current_orders(order_header: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per sales_order_id the header row with the highest revision_number.

    Rows with equal id and revision are copies, so which one survives does not
    matter.  Only ``columns`` are carried through the shuffle.
    """
    columns = list(columns or order_header.columns)
    needed = list(dict.fromkeys(["sales_order_id", "revision_number", *columns]))
    return latest_rows(order_header.select(*needed), ["sales_order_id"], ["revision_number"]).select(*columns)


def distinct_lines(order_detail: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Order lines with exact repeated rows counted once.

    Rows that agree on sales_order_detail_id are copies, so deduplicating the
    id together with just the needed columns equals deduplicating whole rows,
    and keeps the shuffle narrow.
    """
    columns = list(columns or order_detail.columns)
    needed = list(dict.fromkeys(["sales_order_detail_id", *columns]))
    return order_detail.select(*needed).distinct().select(*columns)


def latest_quotas(quota_history: DataFrame) -> DataFrame:
    """Per (business_entity_id, quota_date) the quota with the latest modified_date.

    A hash aggregate with map-side combining; rows equal in person, date and
    modification time are copies.
    """
    return (quota_history
            .groupBy("business_entity_id", "quota_date")
            .agg(F.max_by("sales_quota", "modified_date").alias("sales_quota")))
