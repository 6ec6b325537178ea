"""The stored order table: a checked load of raw order files and an idempotent merge of new versions.

The table holds one row per order, its latest version, and is kept by day of
registration (see ``day_tables``).  Loading fails when the files do not fit
the declared schema instead of letting Spark fill or coerce columns, and
rows without a user or a store go to a quarantine table with the reason.
Merging rewrites only the date partitions that the batch touches, so a
small batch against a large table moves only those days.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators.orders import current_orders
from basketry.sources.day_tables import read_days, replace_days
from basketry.sources.tables import ORDER_FACTS

PARTITION_COLUMN = "registered_date"


class SchemaMismatch(ValueError):
    """Stored files do not fit the declared schema."""


def _mismatches(declared: T.DataType, stored: T.DataType, path: str) -> list[str]:
    if isinstance(declared, T.StructType):
        if not isinstance(stored, T.StructType):
            return [f"{path or 'row'}: declared {declared.simpleString()}, stored {stored.simpleString()}"]
        stored_fields = {f.name: f.dataType for f in stored.fields}
        problems = []
        for field in declared.fields:
            name = f"{path}.{field.name}" if path else field.name
            if field.name not in stored_fields:
                problems.append(f"{name}: missing")
            else:
                problems += _mismatches(field.dataType, stored_fields[field.name], name)
        return problems
    if isinstance(declared, T.ArrayType):
        if not isinstance(stored, T.ArrayType):
            return [f"{path}: declared {declared.simpleString()}, stored {stored.simpleString()}"]
        return _mismatches(declared.elementType, stored.elementType, f"{path}[]")
    if declared != stored:
        return [f"{path}: declared {declared.simpleString()}, stored {stored.simpleString()}"]
    return []


def check_files_fit(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every file under ``path`` stores every declared column with its type.

    Each file is read by itself, as a merged schema hides a column that only
    some files lack; only footers are read.
    """
    problems = []
    for file in spark.read.schema(schema).parquet(path).inputFiles():
        problems += [f"{file}: {p}" for p in _mismatches(schema, spark.read.parquet(file).schema, "")]
    if problems:
        raise SchemaMismatch("; ".join(problems[:20]))


def invalid_reason() -> F.Column:
    """Why an order row cannot be loaded, or NULL when it can."""
    return (F.when(F.col("user.id").isNull(), F.lit("missing user.id"))
            .when(F.col("restaurant.id").isNull(), F.lit("missing restaurant.id")))


def write_order_table(orders: DataFrame, path: str) -> None:
    """Make ``orders`` the whole table, kept by day."""
    replace_days(orders.select(*ORDER_FACTS.fieldNames()), path, PARTITION_COLUMN)


def read_order_table(spark: SparkSession, path: str, only: Collection | None = None) -> DataFrame:
    """The stored order table with the columns and types of the raw order schema; with ``only``, those days."""
    return read_days(spark, path, ORDER_FACTS, PARTITION_COLUMN, only)


def load_orders(spark: SparkSession, raw_path: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Load raw order files into the order table and quarantine invalid rows; returns the stored table.

    The raw files are scanned twice (valid and invalid rows) rather than
    cached, since the raw input can exceed cluster memory.  Both outputs are
    replaced whole, so a rerun gives the same tables.
    """
    check_files_fit(spark, raw_path, ORDER_FACTS)
    raw = spark.read.schema(ORDER_FACTS).parquet(raw_path).withColumn("_reason", invalid_reason())
    (raw.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
     .write.mode("overwrite").parquet(quarantine_path))
    valid = current_orders(raw.where(F.col("_reason").isNull()).drop("_reason"))
    write_order_table(valid, table_path)
    return read_order_table(spark, table_path)


def merge_orders(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Merge order versions into the table at ``table_path``; an older or equal version changes nothing.

    Only the days holding a batch order, in the table or in the batch, are read
    whole and replaced, all in one step: after a stop the merge can be repeated.
    """
    table = read_order_table(spark, table_path)
    batch = batch.select(*ORDER_FACTS.fieldNames())
    stored_days = table.join(batch.select("order_id").distinct(), "order_id", "left_semi").select(PARTITION_COLUMN)
    days = [r[0] for r in stored_days.unionByName(batch.select(PARTITION_COLUMN)).distinct().collect()]
    merged = current_orders(read_order_table(spark, table_path, days).unionByName(batch))
    replace_days(merged, table_path, PARTITION_COLUMN, days)
    return read_order_table(spark, table_path)
