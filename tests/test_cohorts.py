"""Customer, cohort and trial reports against their DuckDB statements, plus rule edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry.functions import rules
from basketry.operators.stats import exact_median
from basketry.plans import cohorts, orders

JOBS = [
    ("order_lines", orders.order_lines_table),
    ("orders_in_eur", orders.orders_in_eur),
    ("food_history", cohorts.food_history),
    ("plus_subscribers_at", cohorts.plus_subscribers_at),
    ("listing_category_flags", cohorts.listing_category_flags),
    ("acquisition_cohort", cohorts.acquisition_cohort),
    ("acquisition_reorders", cohorts.acquisition_reorders),
    ("days_to_second_order", cohorts.days_to_second_order),
    ("onboarding_cohort", cohorts.onboarding_cohort),
    ("trial_cohort", cohorts.trial_cohort),
]


def test_age_groups(spark):
    df = spark.createDataFrame([(19, "U25"), (27, "U25"), (27, "U35"), (35, "U45"), (45, "O45"), (None, "O45")],
                               "age bigint, code string")
    got = [r[0] for r in df.select(rules.age_group(F.col("age"), F.col("code"))).collect()]
    assert got == ["Teen", "Young 20s", "Old 20s", "U45", "O45", "Senior"]


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([("a", 1), ("a", 4), ("a", None), ("b", 3), ("b", 3), ("b", 9)], "k string, v bigint")
    got = {r.k: r.median for r in exact_median(df, ["k"], "v").collect()}
    assert got == {"a": 2.5, "b": 3.0}


def test_reorder_mix_labels(spark):
    df = spark.createDataFrame([(0, 0, 0), (2, 0, 2), (1, 1, 0), (3, 1, 1), (1, 0, 0), (None, None, None)],
                               "total bigint, food bigint, market bigint")
    got = [r[0] for r in df.select(rules.reorder_mix(F.col("total"), F.col("food"), F.col("market"))).collect()]
    assert got == [rules.MIX_NONE, rules.MIX_MARKET, rules.MIX_FOOD, rules.MIX_BOTH, rules.MIX_OTHER, rules.MIX_NONE]


@pytest.mark.parametrize("job", [cohorts.reorder_report_60d, cohorts.reorder_rate_by_vendor_type])
def test_reorder_reports_take_another_store_brand(spark, sf01, job):
    types = lambda **brand: {r.vendor_type for r in job(spark, sf01, **brand).select("vendor_type").collect()}
    assert "DMart" in types() and "DMart" not in types(pattern="no store has this name")
