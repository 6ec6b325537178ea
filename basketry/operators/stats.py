"""Exact statistics that stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: list[str], value: str, alias: str = "median") -> DataFrame:
    """Interpolated median of ``value`` per group, NULL values skipped, NULL for an empty group.

    Instead of buffering every value of a group in one task, values are first
    counted (a partial aggregate on each executor), and the two middle values
    are found from running counts over the much smaller frequency table.
    Groups without any non-NULL value are not in the result.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")))
    by_value = Window.partitionBy(*keys).orderBy(value)
    whole = Window.partitionBy(*keys)
    ranked = (counts
              .withColumn("_upto", F.sum("_n").over(by_value.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_total", F.sum("_n").over(whole)))
    lower = F.floor((F.col("_total") - 1) / 2)
    upper = F.ceil((F.col("_total") - 1) / 2)

    def first_above(k):
        """Smallest value whose running count passes 0-based rank ``k``."""
        return F.min(F.when(F.col("_upto") > k, F.col(value)))

    return ranked.groupBy(*keys).agg(
        ((first_above(lower).cast("double") + first_above(upper).cast("double")) / 2).alias(alias))
