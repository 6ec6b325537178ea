"""Customer, cohort and trial jobs over a folder of raw tables.

Default windows are the July 2025 cohort month, with subscription status
taken on its last day, reorders counted from its first day for 60 days and
trial follow-up running to the end of the year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from basketry.functions import rules
from basketry.operators import categories, cohorts, customers, subscriptions, trials
from basketry.sources.tables import Tables

WINDOW_START = dt.date(2025, 7, 1)
WINDOW_END = dt.date(2025, 7, 31)
PLUS_DAY = dt.date(2025, 7, 31)
FOLLOWUP_END = dt.date(2025, 12, 31)
HORIZON_DAYS = 60


def user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return customers.user_segments(t.users, t.countries)


def food_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.food_history(Tables(spark, tables_dir).customer_orders)


def plus_subscribers_at(spark: SparkSession, tables_dir: str, day: dt.date = PLUS_DAY) -> DataFrame:
    return customers.subscribers_at(Tables(spark, tables_dir).subscriptions, day)


def listing_category_flags(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START,
                           end: dt.date = WINDOW_END) -> DataFrame:
    return categories.listing_category_flags(Tables(spark, tables_dir).product_snapshots, start, end)


def acquisition_cohort(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START,
                       end: dt.date = WINDOW_END, pattern: str = rules.OWN_BRAND_PATTERN) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cohorts.acquisition_cohort(t.customer_orders, t.partners, start, end, pattern, every_version=True)


def acquisition_reorders(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START,
                         end: dt.date = WINDOW_END, horizon_days: int = HORIZON_DAYS,
                         pattern: str = rules.OWN_BRAND_PATTERN) -> DataFrame:
    t = Tables(spark, tables_dir)
    cohort = cohorts.acquisition_cohort(t.customer_orders, t.partners, start, end, pattern)
    return cohorts.orders_within_horizon(cohort, t.order_facts, t.countries, t.fx_rates, start, horizon_days)


def _reorder_per_user(spark: SparkSession, tables_dir: str, start: dt.date, end: dt.date,
                      horizon_days: int, pattern: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    cohort = cohorts.acquisition_cohort(t.customer_orders, t.partners, start, end, pattern)
    reorders = cohorts.orders_within_horizon(cohort, t.order_facts, t.countries, t.fx_rates, start, horizon_days)
    return cohorts.cohort_with_reorders(cohort, cohorts.reorder_totals(reorders))


def reorder_report_60d(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START,
                       end: dt.date = WINDOW_END, horizon_days: int = HORIZON_DAYS,
                       pattern: str = rules.OWN_BRAND_PATTERN) -> DataFrame:
    return cohorts.reorder_summary(_reorder_per_user(spark, tables_dir, start, end, horizon_days, pattern))


def reorder_rate_by_vendor_type(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START,
                                end: dt.date = WINDOW_END, horizon_days: int = HORIZON_DAYS,
                                pattern: str = rules.OWN_BRAND_PATTERN) -> DataFrame:
    return cohorts.reorder_rate(_reorder_per_user(spark, tables_dir, start, end, horizon_days, pattern))


def days_to_second_order(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START,
                         end: dt.date = WINDOW_END, pattern: str = rules.OWN_BRAND_PATTERN) -> DataFrame:
    t = Tables(spark, tables_dir)
    cohort = cohorts.acquisition_cohort(t.customer_orders, t.partners, start, end, pattern)
    return cohorts.days_to_second_order(cohort, t.order_facts)


def onboarding_cohort(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START,
                      end: dt.date = WINDOW_END, pattern: str = rules.OWN_BRAND_PATTERN) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cohorts.onboarding_cohort(t.customer_orders, t.partners, start, end, pattern)


def first_basket_categories(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START,
                            end: dt.date = WINDOW_END, plus_day: dt.date = PLUS_DAY,
                            pattern: str = rules.OWN_BRAND_PATTERN) -> DataFrame:
    t = Tables(spark, tables_dir)
    cohort = cohorts.onboarding_cohort(t.customer_orders, t.partners, start, end, pattern)
    return categories.first_basket_categories(cohort, t.order_facts, t.customer_orders, t.subscriptions, t.users,
                                              t.countries, t.product_snapshots, start, end, plus_day)


def trial_cohort(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START,
                 end: dt.date = WINDOW_END) -> DataFrame:
    return cohorts.trial_cohort(Tables(spark, tables_dir).customer_orders, start, end)


def trial_profiles(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END,
                   followup_end: dt.date = FOLLOWUP_END, plus_day: dt.date = PLUS_DAY) -> DataFrame:
    t = Tables(spark, tables_dir)
    return trials.trial_profiles(t.customer_orders, t.order_facts, t.users, t.countries, t.subscriptions,
                                 t.fx_rates, t.incentives, start, end, followup_end, plus_day)


def trial_first_order_economics(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START,
                                end: dt.date = WINDOW_END, followup_end: dt.date = FOLLOWUP_END,
                                plus_day: dt.date = PLUS_DAY) -> DataFrame:
    return trials.first_order_economics(trial_profiles(spark, tables_dir, start, end, followup_end, plus_day))


def trial_incentive_breakdown(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START,
                              end: dt.date = WINDOW_END, followup_end: dt.date = FOLLOWUP_END,
                              plus_day: dt.date = PLUS_DAY) -> DataFrame:
    return trials.incentive_breakdown(trial_profiles(spark, tables_dir, start, end, followup_end, plus_day))


def trial_reorder_frequency_bands(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START,
                                  end: dt.date = WINDOW_END, followup_end: dt.date = FOLLOWUP_END,
                                  plus_day: dt.date = PLUS_DAY) -> DataFrame:
    return trials.reorder_frequency_bands(trial_profiles(spark, tables_dir, start, end, followup_end, plus_day))


def marketing_voucher_orders(spark: SparkSession, tables_dir: str, start: dt.date = trials.VOUCHERS_FROM,
                             end: dt.date = trials.VOUCHERS_TO) -> DataFrame:
    """Each user's first order, flagged if a marketing voucher created from ``start`` to ``end`` was redeemed on it."""
    t = Tables(spark, tables_dir)
    firsts = t.customer_orders.where("acq").select("user_id", "order_id").distinct()
    return trials.with_voucher_flag(firsts, trials.marketing_vouchers(t.vouchers, start, end))


def incentive_reorder_lift(spark: SparkSession, tables_dir: str, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END,
                           followup_end: dt.date = FOLLOWUP_END, plus_day: dt.date = PLUS_DAY) -> DataFrame:
    """Whether trial users with an incentive on their first order reorder more often than like users without one."""
    return trials.incentive_reorder_lift(trial_profiles(spark, tables_dir, start, end, followup_end, plus_day))


def voucher_campaign_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each marketing voucher campaign brought."""
    t = Tables(spark, tables_dir)
    return trials.voucher_campaign_results(t.vouchers, t.order_facts, t.customer_orders, t.countries, t.fx_rates)


def grocery_adoption_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many acquired users try groceries within 60 days and buy them again."""
    return cohorts.grocery_adoption_funnel(Tables(spark, tables_dir).customer_orders)


def subscriber_churn(spark: SparkSession, tables_dir: str, last_month: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Monthly joins and losses of the loyalty programme."""
    return subscriptions.subscriber_churn(Tables(spark, tables_dir).subscriptions, last_month)
