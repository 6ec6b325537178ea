"""Comparing the members of groups with each other, in blocks of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, sizes: DataFrame, key: str, member: str, block_rows: int, task_rows: int,
                total: int) -> DataFrame:
    """Lay out ``members`` so that any two of a group meet in one task, however large the group is.

    ``sizes`` has (``key``, ``n_members``). A group is dealt into blocks of
    about ``block_rows`` rows; each pair of blocks, and each block with itself,
    is one piece of work named by (``key``, ``left``, ``right``), and a row goes
    to every piece of its block (``block``). ``task`` gathers pieces into
    about ``total / task_rows`` groups for ``applyInPandas``.
    """
    count = F.ceil(F.col("n_members") / block_rows).cast("int")
    tasks = max(total // task_rows, 1)
    block = F.pmod(F.xxhash64(member, F.lit("block")), F.col("n_blocks")).cast("int")
    return (members.join(sizes.select(key, count.alias("n_blocks")), key)
            .withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
            .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
            .withColumn("task", F.pmod(F.xxhash64(key, "left", "right"), F.lit(tasks)))
            .drop("other", "n_blocks"))
