"""Load and merge jobs that maintain the stored order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.sources import order_table
from basketry.sources.sinks import output_root
from basketry.sources.tables import table_path


def order_facts_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw order files of ``tables_dir`` into ``<out>/table`` and ``<out>/quarantine``."""
    out = (out_dir or f"{output_root(spark)}/order_facts_load").rstrip("/")
    return order_table.load_orders(spark, table_path(tables_dir, "order_facts"), f"{out}/table", f"{out}/quarantine")


def order_facts_merge(spark: SparkSession, table_dir: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of order versions into the stored order table at ``table_dir``."""
    return order_table.merge_orders(spark, table_dir, batch)
