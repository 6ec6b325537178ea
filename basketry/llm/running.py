"""Running totals inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: str, order: list[str], value: str, name: str, n_rows: int,
                  part_rows: int = 20_000) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over the rows of the same group that come before.

    The order is fixed but arbitrary: groups are dealt into parts by a hash of
    ``order``, ordered by those columns inside a part. So a group that holds
    most rows is summed by many tasks, and only part totals meet. NULL is a
    group of its own.
    """
    parts = max(n_rows // part_rows, 1)
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    totals = dealt.groupBy(group, "_part").agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col(group).alias("_group"), F.col("_part").alias("_p"),
                           F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_p")))
            .withColumn(name, F.col("_start") + F.col("_inside"))
            .drop("_part", "_inside", "_group", "_p", "_start"))
