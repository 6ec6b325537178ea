"""Tables kept by day, whose days are replaced in one step.

New rows of the touched days go to a fresh folder, ``rows/batch=<id>``. Then one
small file under ``published`` names, for every day of the table, the folder
that holds it now. Readers follow the newest such list. So a stop at any moment
leaves the table as it was before or as it is after, never in between; a run
that was stopped can simply be repeated. A day without rows drops off the list,
and other days' files stay untouched.

Folders and lists that no list in use names any more are left for the table's
owner to clear. A table takes one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

_LIST = "version long, day string, batch string"


def _published(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """Number of the newest list, and the batch that holds each day; 0 and nothing for a new table."""
    try:
        lists = spark.read.schema(_LIST).parquet(f"{path}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    newest = lists.agg(F.max("version")).first()[0] or 0
    # a calendar has few days, so they fit on the driver
    return newest, {r.day: r.batch for r in lists.where((F.col("version") == newest) & F.col("day").isNotNull()).collect()}


def read_days(spark: SparkSession, path: str, schema: StructType, day: str, only: Collection | None = None) -> DataFrame:
    """The table as last published, with the columns of ``schema``; with ``only``, just the rows of those days."""
    path = path.rstrip("/")
    wanted = None if only is None else {str(d) for d in only}
    folders = [f"{path}/rows/batch={batch}/{day}={d}" for d, batch in sorted(_published(spark, path)[1].items())
               if wanted is None or d in wanted]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{path}/rows").parquet(*folders).select(*schema.fieldNames())


def write_days(rows: DataFrame, path: str, day: str) -> tuple[str, list]:
    """Write ``rows`` to a folder that no reader looks into yet; returns its batch id and the days that have rows.

    A busy day is split over several tasks, a quiet one gets one file.
    """
    batch, path = uuid.uuid4().hex, path.rstrip("/")
    folder = f"{path}/rows/batch={batch}"
    rows.hint("rebalance", day).write.partitionBy(day).parquet(folder)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return batch, [r[0] for r in stored.select(day).distinct().collect()]


def publish_days(spark: SparkSession, path: str, batch: str, days: Collection, replaced: Collection | None) -> None:
    """Let readers find ``days`` in ``batch``; ``replaced`` days without rows there are gone. None replaces all days."""
    version, current = _published(spark, path.rstrip("/"))
    gone = None if replaced is None else {str(d) for d in replaced}
    kept = {} if gone is None else {d: b for d, b in current.items() if d not in gone}
    listed = kept | {str(d): batch for d in days}
    rows = [(version + 1, d, b) for d, b in listed.items()] or [(version + 1, None, None)]
    # one file, which appears at once or not at all
    spark.createDataFrame(rows, _LIST).coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/published")


def replace_days(rows: DataFrame, path: str, day: str, replaced: Collection | None = None) -> None:
    """Make ``rows`` all there is for the ``replaced`` days, or for the whole table if they are None."""
    batch, days = write_days(rows, path, day)
    publish_days(rows.sparkSession, path, batch, days, replaced)
