"""Data-quality audits of the raw tables: versions, arrival delays, answers, snapshots, rates, stores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import rules

STAR_VALUES = ["1", "2", "3", "4", "5"]


def order_restatements(order_facts: DataFrame) -> DataFrame:
    """Orders with more than one distinct ``ingested_at``: first and last status, flag and arrival time.

    One grouped aggregate (partial on each executor) instead of a window;
    rows tied on ``ingested_at`` are exact copies, so ``min_by``/``max_by``
    are deterministic.
    """
    return (order_facts.groupBy("order_id").agg(
        F.count_distinct("ingested_at").alias("versions"),
        F.min_by("order_status", "ingested_at").alias("first_status"),
        F.max_by("order_status", "ingested_at").alias("last_status"),
        F.min_by("confirmed_order", "ingested_at").alias("first_confirmed"),
        F.max_by("confirmed_order", "ingested_at").alias("last_confirmed"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"))
        .where(F.col("versions") > 1))


def hours_between(later, earlier):
    """Fractional hours from ``earlier`` to ``later`` (timestamps)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def late_arrival_report(order_facts: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per order day: orders, orders first arriving more than ``late_hours`` late, and the longest delay."""
    per_order = order_facts.groupBy("order_id").agg(
        F.max_by("registered_date", "ingested_at").alias("registered_date"),
        F.max_by("registered_at", "ingested_at").alias("registered_at"),
        F.min("ingested_at").alias("first_arrival"))
    delayed = per_order.withColumn("_delay", hours_between(F.col("first_arrival"), F.col("registered_at")))
    return (delayed.groupBy("registered_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("_delay") > late_hours, F.lit(1))).alias("late_orders"),
        F.max("_delay").alias("max_delay_hours"))
        .withColumn("late_share", F.col("late_orders") / F.col("orders")))


def star_answer_validation(survey_answers: DataFrame, with_answered_at: bool = False) -> DataFrame:
    """Validate star answers per (order, product, question): a rating, or why the answer is rejected.

    ``none_selected``, ``several_selected`` (distinct selected options),
    ``not_a_rating`` (the one selected option is not '1'..'5'), else ``ok``.
    With ``with_answered_at`` the latest ``answered_at`` of the key is kept.
    """
    selected = F.col("option_selected") == F.lit(True)
    stars = survey_answers.where(F.col("question_category").startswith("stars-"))
    aggs = [F.count_distinct(F.when(selected, F.col("option_id"))).alias("_n_selected"),
            F.max(F.when(selected, F.col("option_id"))).alias("_option")]
    if with_answered_at:
        aggs.append(F.max("answered_at").alias("answered_at"))
    keyed = stars.groupBy("order_id", "id", "question_category").agg(*aggs)
    status = (F.when(F.col("_n_selected") == 0, "none_selected")
              .when(F.col("_n_selected") > 1, "several_selected")
              .when(~F.col("_option").isin(*STAR_VALUES), "not_a_rating")
              .otherwise("ok"))
    out = keyed.withColumn("status", status).withColumn(
        "rating", F.when(F.col("status") == "ok", F.col("_option").cast("int")))
    cols = ["order_id", "id", "question_category", "status", "rating"] + (["answered_at"] if with_answered_at else [])
    return out.select(*cols)


def valid_ratings(survey_answers: DataFrame, with_answered_at: bool = False) -> DataFrame:
    """Answers that validated to a 1-5 star rating."""
    return star_answer_validation(survey_answers, with_answered_at).where(F.col("status") == "ok")


def snapshot_coverage(product_snapshots: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per listing: first and last snapshot day in the window, days present, gaps, categories, NULL-category days.

    Rows are first reduced to one per listing and day (with that day's
    category set), so the per-listing step sees at most one row per day.
    """
    days = (product_snapshots
            .where(F.col("snapshot_date").between(F.lit(start), F.lit(end)))
            .groupBy("remote_vendor_id", "remote_product_id", "snapshot_date").agg(
                F.collect_set("master_category_names.level_one").alias("_cats")))
    per_listing = days.groupBy("remote_vendor_id", "remote_product_id").agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.count(F.lit(1)).alias("days_present"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_cats")))).cast("bigint").alias("categories"),
        F.count(F.when(F.size("_cats") == 0, F.lit(1))).alias("null_category_days"))
    gaps = (F.datediff("last_date", "first_date") + 1 - F.col("days_present")).cast("bigint")
    return per_listing.select("remote_vendor_id", "remote_product_id", "first_date", "last_date", "days_present",
                              gaps.alias("gap_days"), "categories", "null_category_days")


def fx_rate_coverage(countries: DataFrame, fx_rates: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """For every country and month start, whether one usable euro rate dated that day exists."""
    months = countries.select(
        "country_code", "currency_id",
        F.explode(F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    rates = fx_rates.groupBy("currency_id", F.col("currency_exchange_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rate_rows"),
        F.count_distinct("rate_eu").alias("distinct_rates"),
        F.max(F.abs("rate_eu")).alias("_largest"))
    joined = months.join(rates, ["currency_id", "month"], "left")
    status = (F.when(F.coalesce(F.col("rate_rows"), F.lit(0)) == 0, "missing")
              .when(F.col("_largest") == 0, "zero")
              .when(F.col("distinct_rates") > 1, "conflict")
              .otherwise("ok"))
    return joined.select("country_code", "currency_id", "month",
                         F.coalesce("rate_rows", F.lit(0)).alias("rate_rows"),
                         F.coalesce("distinct_rates", F.lit(0)).alias("distinct_rates"),
                         status.alias("status"))


def partner_vendor_types(partners: DataFrame, pattern: str = rules.OWN_BRAND_PATTERN) -> DataFrame:
    """Every distinct store record under the flag, name and vertical vendor-type schemes."""
    records = partners.select(
        "partner_id", "partner_name",
        F.col("business_type.business_type_description").alias("business_description"),
        "is_darkstore", "is_aaa", F.col("franchise.franchise_name").alias("franchise_name")).distinct()
    name, desc, aaa = F.col("partner_name"), F.col("business_description"), F.col("is_aaa")
    return records.select(
        "*",
        rules.vendor_type_by_flag(F.col("is_darkstore"), aaa).alias("flag_type"),
        rules.vendor_type_by_name(name, aaa, pattern).alias("name_type"),
        rules.vendor_type_by_vertical(desc, name, aaa, pattern).alias("vertical_type"))


def partner_conflicts(partners: DataFrame) -> DataFrame:
    """Stores whose dimension records disagree: versions, names, AAA disagreement and repeated rows."""
    versions = partners.groupBy(*partners.columns).agg(F.count(F.lit(1)).alias("_copies"))
    names = F.array_sort(F.collect_set("partner_name"))
    return (versions.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.when(F.size(names) > 0, F.array_join(names, " | ")).alias("names"),
        F.coalesce(F.max("is_aaa") & ~F.min("is_aaa"), F.lit(False)).alias("aaa_disagrees"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"))
        .where(F.col("versions") > 1))
