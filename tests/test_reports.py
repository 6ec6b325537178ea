"""Operational, sales, rating and query-log reports against their DuckDB statements and edge cases."""

from __future__ import annotations

import datetime as dt
import itertools
import re

import pytest

from basketry.operators import quality, usage
from basketry.plans import reports
from basketry.sources.tables import Tables

JOBS = [
    ("order_restatements", reports.order_restatements),
    ("late_arrival_report", reports.late_arrival_report),
    ("star_answer_validation", reports.star_answer_validation),
    ("snapshot_coverage", reports.snapshot_coverage),
    ("fx_rate_coverage", reports.fx_rate_coverage),
    ("partner_vendor_types", reports.partner_vendor_types),
    ("partner_conflicts", reports.partner_conflicts),
    ("country_month_gmv_eur", reports.country_month_gmv_eur),
    ("acquisition_monthly_retention", reports.acquisition_monthly_retention),
    ("store_daily_kpis", reports.store_daily_kpis),
    ("product_daily_sales", reports.product_daily_sales),
    ("monthly_category_sales", reports.monthly_category_sales),
    ("top_skus_per_chain", reports.top_skus_per_chain),
    ("incentive_usage_by_country", reports.incentive_usage_by_country),
    ("subscriber_order_share", reports.subscriber_order_share),
    ("customer_order_summary", reports.customer_order_summary),
    ("rating_by_chain_category", reports.rating_by_chain_category),
    ("low_rated_products_alert", reports.low_rated_products_alert),
    ("rating_bayesian_average", reports.rating_bayesian_average),
    ("table_usage_audit", reports.table_usage_audit),
    ("table_usage_summary", reports.table_usage_summary),
    ("analyst_activity", reports.analyst_activity),
    ("listing_category_history", reports.listing_category_history),
    ("gmv_growth_accounting", reports.gmv_growth_accounting),
    ("rating_reorder_rate", reports.rating_reorder_rate),
]


def test_usage_audit_comes_in_date_order(spark, sf01):
    dates = [r.execution_date for r in reports.table_usage_audit(spark, sf01, pattern="%select%").collect()]
    assert dates and dates == sorted(dates)


def test_like_pattern_underscore_is_a_wildcard(spark):
    log = spark.createDataFrame(
        [("u@x", dt.date(2025, 12, 1), "AXB", ["t1", "t2"]), ("u@x", dt.date(2025, 12, 1), "a_b", [])],
        "user_email string, execution_date date, query string, referenced_tables array<string>")
    got = usage.table_usage_audit(log, dt.date(2026, 2, 1), "%a_b%").collect()
    assert [r.query for r in got] == ["AXB"]


def test_star_validation_statuses(spark):
    # made-up survey answers covering each rejection reason
    rows = [("1", "p", "stars-product", "4", True), ("1", "p", "stars-product", "5", False),
            ("2", "p", "stars-product", "4", True), ("2", "p", "stars-product", "5", True),
            ("3", "p", "stars-product", "N/A", True), ("4", "p", "stars-product", "3", None),
            ("5", "p", "delivery-time", "3", True)]
    df = spark.createDataFrame(rows, "order_id string, id string, question_category string, option_id string, "
                                     "option_selected boolean").withColumn("answered_at", __import__(
                                         "pyspark.sql.functions", fromlist=["current_timestamp"]).current_timestamp())
    got = {r.order_id: (r.status, r.rating) for r in quality.star_answer_validation(df).collect()}
    assert got == {"1": ("ok", 4), "2": ("several_selected", None), "3": ("not_a_rating", None),
                   "4": ("none_selected", None)}


def test_column_usage_equals_a_scan_of_each_text(spark, sf01):
    """The stored texts and some made-up ones with comments, strings, quoted columns and shared aliases."""
    made = [
        "SELECT o.Total, o.total, x.a.b, `p.d.Orders`.id FROM `p.d.Orders` AS o JOIN `p.d.users` u ON u.id=o.user_id -- u.hidden",
        "select t.a, t.b /* t.c */, 't.d', \"t.e -- \" , t.f from `s.one` t union all select t.a from `s.two`  t",
        "select a.`x`, a.y, za.a.z, `a.q` from `s.one`\nas\na where a.y = '/*' and a.w = '*/'", "select c.d from `plain` c", "", None]
    log = Tables(spark, sf01).query_log
    log = log.unionByName(spark.createDataFrame([("p@x", dt.date(2025, 5, i + 1), q, None) for i, q in enumerate(made)] * 2, log.schema))
    want = {}
    for row in log.collect():
        text, plain, tables, i = (row["query"] or "").lower(), "", [], 0
        while i < len(text):
            ends = {"--": "\n", "/*": "*/", "'": "'", '"': '"'}
            mark = next((m for m in ends if text.startswith(m, i)), None)
            if mark:
                end = text.find(ends[mark], i + len(mark))
                i = len(text) if end < 0 else end + (0 if mark == "--" else len(ends[mark]))
                plain += " "
            else:
                plain, i = plain + text[i], i + 1
        pieces = plain.split("`")  # every second piece was quoted
        for name, rest in zip(pieces[1::2], pieces[2::2]):
            words = [w for w in rest.replace("\n", " ").split(" ") if w]
            if words and words[0] == "as" and len(words) > 1:
                words = words[1:]
            alias = "".join(itertools.takewhile(lambda c: c.isalnum() or c == "_", words[0])) if words else ""
            if alias and "." in name:
                tables.append((name, alias))
        used = set()
        for piece in pieces[::2]:
            for chain in "".join(c if c.isalnum() or c in "_." else " " for c in piece).split():
                parts = chain.split(".")
                if len(parts) > 1 and parts[1]:
                    used |= {(name, parts[1]) for name, alias in tables if alias == parts[0]}
        for name, column in used:
            runs, last = want.get((name, column, row.user_email), (0, dt.date.min))
            want[name, column, row.user_email] = runs + 1, max(last, row.execution_date)
    got = {(r.table_name, r.column_name, r.user_email): (r.runs, r.last_date) for r in usage.column_usage(log).collect()}
    assert got == want
    assert {k[:2] for k in got if k[2] == "p@x"} == {
        ("p.d.orders", "total"), ("p.d.orders", "user_id"), ("p.d.users", "id"), ("s.one", "a"), ("s.one", "b"), ("s.one", "f"),
        ("s.two", "a"), ("s.two", "b"), ("s.two", "f"), ("s.one", "y"), ("s.one", "w")}
