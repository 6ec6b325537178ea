"""Ratings, badges and the product feed, against their DuckDB statements and hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry.functions import rules


def test_ladder_edges(spark):
    df = spark.createDataFrame(
        [("ar", 99), ("ar", 249), ("ar", 250), ("ar", 399), ("ar", 400), ("ar", 34000),
         ("cl", 99), ("cl", 100), ("cl", 499), ("cl", 34000), (None, 50), (None, 300)],
        "pais string, units bigint")
    got = [(r.bucket, r.ok) for r in df.select(
        rules.sales_bucket(F.col("units"), F.col("pais")).alias("bucket"),
        rules.meets_threshold(F.col("units"), F.col("pais")).alias("ok")).collect()]
    assert got == [(0, False), (200, False), (250, True), (250, True), (400, True), (34000, True),
                   (0, False), (100, True), (300, True), (21000, True), (0, False), (300, None)]
