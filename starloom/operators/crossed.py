"""Tables that repeat each row of one part for each row of another with the same value, kept as these parts.

Such a table grows with the product of its parts, and so would the work of checking it.  How often keys repeat and how
many rows have a certain value follow from the parts alone, so that rows are only built for a table that passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import spread_join

COPIES = "_copies"


@dataclass(frozen=True)
class Crossed:
    """The table of all rows of ``left`` and ``right`` that agree on the column ``on``, not built yet."""

    left: DataFrame
    right: DataFrame
    on: str
    spread_by: str  # a column of ``left`` that varies among rows with one value of ``on``

    def rows(self) -> DataFrame:
        """The table itself."""
        return spread_join(self.left, self.right, self.on, self.spread_by)

    def having(self, columns: Sequence[str]) -> DataFrame:
        """Rows of the part that has all of ``columns``, each with the number of the table's rows that it makes, ``COPIES``."""
        for part, other in ((self.left, self.right), (self.right, self.left)):
            if set(columns) <= set(part.columns):
                return part.join(other.groupBy(self.on).agg(F.count(F.lit(1)).alias(COPIES)), self.on)
        raise ValueError(f"{', '.join(columns)} are spread over both parts")

    def key_summary(self, keys: Sequence[str]) -> DataFrame:
        """What ``primary_key_summary`` tells of the table; either part has some of ``keys``.

        Halves of a key whose rows lie alike over the values of ``on`` repeat alike, so they are counted as one.
        """
        def alike(part: DataFrame, own: list[str], side: str) -> DataFrame:
            rows = part.dropna(subset=own).groupBy(*own, self.on).agg(F.count(F.lit(1)).alias(f"{side}_n"))
            lie = rows.groupBy(*own).agg(F.array_sort(F.collect_list(F.struct(self.on, f"{side}_n"))).alias(side))
            return lie.groupBy(side).agg(F.count(F.lit(1)).alias(f"{side}_keys")).select("*", F.inline(side))

        left = [k for k in keys if k in self.left.columns]
        met = (alike(self.left, left, "l").join(alike(self.right, [k for k in keys if k not in left], "r"), self.on)
               .groupBy("l", "r", "l_keys", "r_keys").agg(F.sum(F.col("l_n") * F.col("r_n")).alias("n"))
               .select("n", (F.col("l_keys") * F.col("r_keys")).alias("keys")))
        whole = self.having(self.right.columns).agg(F.coalesce(F.sum(COPIES), F.lit(0)).alias("rows"))
        repeated = F.when(F.col("n") > 1, F.col("keys"))
        found = met.agg(F.coalesce(F.sum(F.col("keys") * F.col("n")), F.lit(0)).alias("set"), F.coalesce(F.sum(repeated), F.lit(0)).alias("repeated_keys"),
                        F.coalesce(F.sum(repeated * F.col("n")), F.lit(0)).alias("rows_in_repeats"))
        return whole.crossJoin(found).select((F.col("rows") - F.col("set")).alias("null_key_rows"), "repeated_keys", "rows_in_repeats", "rows")  # one row each
