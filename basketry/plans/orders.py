"""Order table jobs: the stored line table and euro amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import orders
from basketry.sources.sinks import output_root, overwrite_table
from basketry.sources.tables import Tables


def order_lines_table(spark: SparkSession, tables_dir: str, keep_empty: bool = False,
                      out_dir: str | None = None) -> DataFrame:
    """Flatten current orders to lines and replace the line table, partitioned by order date."""
    path = (out_dir or f"{output_root(spark)}/order_lines").rstrip("/") + "/lines"
    lines = orders.order_lines(Tables(spark, tables_dir).order_facts, keep_empty)
    # Rebalance on the partition column: adaptive execution then sizes the
    # write tasks, splitting busy days and merging quiet ones, so each day
    # folder gets a few well-sized files rather than one file per task.
    return overwrite_table(lines.hint("rebalance", "registered_date"), path, partition_by=["registered_date"])


def orders_in_eur(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return orders.orders_in_eur(t.order_facts, t.countries, t.fx_rates)
