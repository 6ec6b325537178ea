"""Monthly movement of the loyalty programme."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_OPEN_END = dt.date(9999, 12, 31)


def merged_spells(subscriptions: DataFrame) -> DataFrame:
    """(user_id, start, end): days from start to before end, with overlapping and touching spells of a user as one.

    A spell that ends on or before its first day covers no day and is left out.
    """
    spells = (subscriptions.select("user_id", F.col("start_date").alias("start"), F.coalesce("inactive_date", F.lit(_OPEN_END)).alias("end"))
              .where("start < end").distinct())
    by_start = Window.partitionBy("user_id").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (spells.withColumn("_new", F.coalesce((F.col("start") > reached).cast("int"), F.lit(1)))
            .withColumn("_spell", F.sum("_new").over(by_start))
            .groupBy("user_id", "_spell").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_spell"))


def subscriber_churn(subscriptions: DataFrame, last_month: dt.date) -> DataFrame:
    """Per month: subscribers at its start, joined, returned, lost and at its end, and the share lost.

    Who counts in a month is settled by its last day. A spell that covers the
    last days of some months in a row therefore adds one user in the first of
    them and takes one off in the month after the last; all other figures are
    running sums of these changes.
    """
    last_month = last_month.replace(day=1)
    # the first month whose last day the spell covers, and the month after the last such
    joined = F.trunc("start", "month")
    left = F.trunc("end", "month")
    spells = merged_spells(subscriptions)
    first_day = F.min("start").over(Window.partitionBy("user_id")).alias("first_day")
    closing = spells.select("user_id", joined.alias("joined"), left.alias("left"), first_day).where("joined < left")
    # an absence that covers no last day is none
    by_month = Window.partitionBy("user_id").orderBy("joined")
    runs = (closing.withColumn("_stayed", F.coalesce(F.lag("left").over(by_month) == F.col("joined"), F.lit(False)))
            .withColumn("_stays", F.coalesce(F.lead("joined").over(by_month) == F.col("left"), F.lit(False))))
    came = runs.where("not _stayed").groupBy(F.col("joined").alias("month")).agg(
        F.count("*").alias("joined"), F.count_if(F.col("first_day") < F.col("joined")).alias("returned"), F.lit(0).cast("long").alias("lost"))
    went = runs.where("not _stays").groupBy(F.col("left").alias("month")).agg(
        F.lit(0).cast("long").alias("joined"), F.lit(0).cast("long").alias("returned"), F.count("*").alias("lost"))
    months = subscriptions.agg(F.trunc(F.min("start_date"), "month").alias("first")).where(F.col("first") <= F.lit(last_month)).select(
        F.explode(F.sequence("first", F.lit(last_month), F.expr("interval 1 month"))).alias("month"))
    moved = came.union(went).groupBy("month").agg(*[F.sum(c).alias(c) for c in ("joined", "returned", "lost")])
    moved = months.join(moved, "month", "left").na.fill(0)
    change = F.sum(F.col("joined") - F.col("lost")).over(Window.orderBy("month"))  # one row a month
    return (moved.withColumn("closing", change).withColumn("opening", F.col("closing") - F.col("joined") + F.col("lost"))
            .select("month", "opening", "joined", "returned", "lost", "closing",
                    F.try_divide(F.col("lost").cast("double"), F.col("opening")).alias("churn_rate")))
