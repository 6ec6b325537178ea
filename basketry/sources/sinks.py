"""Where jobs write, and how: whole-table replacement.

Output tables go under one root folder.  It is the session setting
``basketry.output.dir`` when present, else Spark's warehouse folder, both of
which name shared storage on a cluster.  Every write replaces its table whole
(``mode("overwrite")``), so a rerun never leaves rows of two runs behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_SETTING = "basketry.output.dir"


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables that jobs write."""
    root = spark.conf.get(OUTPUT_DIR_SETTING, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from the warehouse only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or f"{output_root(spark)}/_checkpoints")
    return sc.getCheckpointDir()


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return the stored rows.

    The returned frame reads the table back with the columns in the order and
    types of ``df``; partition columns come back from the folder names.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_back(df.sparkSession, path, df)


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the checkpoint folder and read it back.

    Whatever uses the result several times doesn't compute it again, also
    after an executor is lost.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return read_back(spark, path, df)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a stored table with the column order and types of ``like``."""
    # with the schema given, a table without rows can be read too
    stored = spark.read.schema(like.schema).parquet(path)
    return stored.select([stored[f.name].cast(f.dataType).alias(f.name) for f in like.schema.fields])
