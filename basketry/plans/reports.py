"""Operational, sales, rating and query-log reports over a folder of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import rules
from basketry.operators import assortment, categories, duplicates, growth, prices, quality, reviews, sales, usage
from basketry.sources.sinks import output_root, overwrite_table
from basketry.sources.tables import Tables

REPORT_DATE = dt.date(2026, 2, 1)
SNAPSHOT_START = dt.date(2025, 7, 1)
SNAPSHOT_END = dt.date(2025, 7, 31)
RATES_FIRST_MONTH = dt.date(2025, 1, 1)
RATES_LAST_MONTH = dt.date(2026, 2, 1)


def order_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.order_restatements(Tables(spark, tables_dir).order_facts)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrival_report(Tables(spark, tables_dir).order_facts)


def star_answer_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate star answers; rejected answers are stored, with their status, as the quarantine table."""
    checked = quality.star_answer_validation(Tables(spark, tables_dir).survey_answers)
    path = (out_dir or f"{output_root(spark)}/star_answer_validation").rstrip("/") + "/quarantine"
    overwrite_table(checked.where(F.col("status") != "ok"), path)
    return checked


def snapshot_coverage(spark: SparkSession, tables_dir: str, start: dt.date = SNAPSHOT_START,
                      end: dt.date = SNAPSHOT_END) -> DataFrame:
    return quality.snapshot_coverage(Tables(spark, tables_dir).product_snapshots, start, end)


def fx_rate_coverage(spark: SparkSession, tables_dir: str, first_month: dt.date = RATES_FIRST_MONTH,
                     last_month: dt.date = RATES_LAST_MONTH) -> DataFrame:
    t = Tables(spark, tables_dir)
    return quality.fx_rate_coverage(t.countries, t.fx_rates, first_month, last_month)


def partner_vendor_types(spark: SparkSession, tables_dir: str, pattern: str = rules.OWN_BRAND_PATTERN) -> DataFrame:
    return quality.partner_vendor_types(Tables(spark, tables_dir).partners, pattern)


def partner_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.partner_conflicts(Tables(spark, tables_dir).partners)


def country_month_gmv_eur(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sales.country_month_gmv_eur(t.order_facts, t.countries, t.fx_rates)


def acquisition_monthly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sales.acquisition_monthly_retention(t.customer_orders, t.order_facts)


def store_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.store_daily_kpis(Tables(spark, tables_dir).order_facts)


def product_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.product_daily_sales(Tables(spark, tables_dir).order_facts)


def monthly_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sales.monthly_category_sales(t.order_facts, t.vendor_products)


def top_skus_per_chain(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sales.top_skus_per_chain(t.order_facts, t.vendor_products, top)


def incentive_usage_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sales.incentive_usage_by_country(t.incentives, t.order_facts)


def subscriber_order_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sales.subscriber_order_share(t.order_facts, t.subscriptions)


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.customer_order_summary(Tables(spark, tables_dir).order_facts)


def rating_by_chain_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reviews.rating_by_chain_category(t.survey_answers, t.vendor_products)


def low_rated_products_alert(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE, **limits) -> DataFrame:
    """Products rated badly of late; ``limits`` are those of ``reviews.low_rated_products``."""
    return reviews.low_rated_products(Tables(spark, tables_dir).survey_answers, as_of, **limits)


def rating_bayesian_average(spark: SparkSession, tables_dir: str, prior_weight: float = 10.0) -> DataFrame:
    return reviews.bayesian_average(Tables(spark, tables_dir).survey_answers, prior_weight)


def table_usage_audit(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE,
                      pattern: str = usage.DEFAULT_TABLE_PATTERN, months: int = 6) -> DataFrame:
    return usage.table_usage_audit(Tables(spark, tables_dir).query_log, as_of, pattern, months)


def table_usage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.table_usage_summary(Tables(spark, tables_dir).query_log)


def analyst_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.analyst_activity(Tables(spark, tables_dir).query_log)


def grocery_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly price index per country and category, in local currency."""
    t = Tables(spark, tables_dir)
    return prices.grocery_price_index(t.order_facts, t.vendor_products)


def store_assortment_gaps(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """Best-selling SKUs of its country that an own dark store doesn't list."""
    t = Tables(spark, tables_dir)
    return assortment.store_assortment_gaps(t.partners, t.vendor_products, t.order_facts, top)


def duplicate_skus(spark: SparkSession, tables_dir: str, min_similarity: float = 0.8) -> DataFrame:
    """SKUs that are one product under nearly the same name, which splits its sales."""
    return duplicates.duplicate_skus(Tables(spark, tables_dir).vendor_products, min_similarity)


def column_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whom to ask before a column is changed or dropped."""
    return usage.column_usage(Tables(spark, tables_dir).query_log)


def listing_category_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Category periods per store listing, stored as the history table in place of any earlier one."""
    history = categories.listing_category_history(Tables(spark, tables_dir).product_snapshots)
    return overwrite_table(history, out_dir or f"{output_root(spark)}/listing_category_history")


def gmv_growth_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend won from new, returning and growing customers against spend lost."""
    return growth.gmv_growth_accounting(Tables(spark, tables_dir).order_facts)


def rating_reorder_rate(spark: SparkSession, tables_dir: str, days: int = 60) -> DataFrame:
    """Whether buyers who rate a product or delivery badly come back less often."""
    t = Tables(spark, tables_dir)
    return growth.rating_reorder_rate(t.survey_answers, t.order_facts, days)
