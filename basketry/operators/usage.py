"""Warehouse query-log reports: who uses which table, and how."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_TABLE_PATTERN = "%reports.fresh_badges%"


def has_tables(col: str = "referenced_tables"):
    """The log row references at least one table (NULL or empty lists do not)."""
    return F.coalesce(F.size(F.col(col)) > 0, F.lit(False))


def matches_pattern(pattern: str):
    """Lower-cased query text matches a SQL LIKE pattern ('%' any run, '_' any one character)."""
    return F.lower(F.col("query")).like(pattern)


def table_usage_audit(query_log: DataFrame, as_of: dt.date, pattern: str = DEFAULT_TABLE_PATTERN,
                      months: int = 6) -> DataFrame:
    """Distinct person, date and query text touching a table name in the last ``months`` months, by date."""
    return (query_log
            .where(has_tables() & (F.col("execution_date") >= F.add_months(F.lit(as_of), -months))
                   & matches_pattern(pattern))
            .select("user_email", "execution_date", "query").distinct()
            .orderBy("execution_date"))


def table_usage_summary(query_log: DataFrame) -> DataFrame:
    """Monthly distinct people, runs and distinct query texts per referenced table (lower-cased, trimmed)."""
    names = F.array_distinct(F.filter(F.transform("referenced_tables", lambda t: F.lower(F.trim(t))),
                                      lambda t: t.isNotNull()))
    per_table = (query_log.where(F.col("referenced_tables").isNotNull())
                 .select("user_email", "query", F.trunc("execution_date", "month").alias("month"),
                         F.explode(names).alias("table_name")))
    return per_table.groupBy("table_name", "month").agg(
        F.count_distinct("user_email").alias("users"),
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("query").alias("distinct_queries"))


def analyst_activity(query_log: DataFrame) -> DataFrame:
    """Per person or service account: active days, runs, distinct queries and share of runs without tables."""
    return query_log.groupBy("user_email").agg(
        F.min("execution_date").alias("first_date"),
        F.max("execution_date").alias("last_date"),
        F.count_distinct("execution_date").alias("active_days"),
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("query").alias("distinct_queries"),
        F.avg(F.when(has_tables(), F.lit(0.0)).otherwise(F.lit(1.0))).alias("no_table_share"))


# comments and strings, whichever opens first
_SKIPPED = r"""(?s)--[^\n]*|/\*.*?\*/|'[^']*'|"[^"]*\""""
_QUOTED = r"`[^`]*`"
_TABLE = r"`([^`]*)`(?:\s*(?:as\s+)?([a-z0-9_]+))?"
_REFERENCE = r"(?<![a-z0-9_.])([a-z0-9_]+)\.([a-z0-9_]+)"


def _found(text: Column, pattern: str, first: str, second: str) -> Column:
    """All matches of ``pattern`` as structs of its two groups; a group that took no part is ''."""
    return F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias(first),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(2)).alias(second))


def column_usage(query_log: DataFrame) -> DataFrame:
    """Who queries which column of each table: runs and latest date per table, column and person.

    A backquoted name with a dot is a table, and the word after it its alias
    in that text; ``alias.column`` is a reference to its column. Names come in
    lower case; comments and strings don't count. Columns written without an
    alias can't be told apart between tables and are left out. A text that is
    NULL or names no table gives nothing.

    Each text is searched where it is read, and only the counts are shuffled.
    """
    read = query_log.select("user_email", "execution_date", F.regexp_replace(F.lower("query"), _SKIPPED, " ").alias("_text"))
    # a quoted name leaves its mark, so that nothing grows together across it
    plain = F.regexp_replace("_text", _QUOTED, "`")
    parts = read.select("user_email", "execution_date",
                        F.filter(_found(F.col("_text"), _TABLE, "name", "alias"),
                                 lambda t: F.contains(t["name"], F.lit(".")) & (t["alias"] != "")).alias("_tables"),
                        F.array_distinct(_found(plain, _REFERENCE, "alias", "name")).alias("_references"))
    used = F.flatten(F.transform("_tables", lambda t: F.transform(
        F.filter("_references", lambda r: r["alias"] == t["alias"]),
        lambda r: F.struct(t["name"].alias("table_name"), r["name"].alias("column_name")))))
    rows = parts.select("user_email", "execution_date", F.explode(F.array_distinct(used)).alias("_used"))
    return rows.groupBy("_used.table_name", "_used.column_name", "user_email").agg(
        F.count(F.lit(1)).alias("runs"), F.max("execution_date").alias("last_date"))
