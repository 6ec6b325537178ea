"""Declared schemas of the raw marketplace tables and readers for them.

Tables live as Parquet under one folder, one ``<name>.parquet`` file or
directory per table.  Readers apply the declared schema so that Spark never
has to infer types, and so that a column that changed type fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 6)

ORDER_LINE = T.StructType([
    T.StructField("product", T.StructType([T.StructField("product_id", T.LongType())])),
    T.StructField("product_name", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("subtotal", MONEY),
    T.StructField("total", MONEY),
])

ORDER_FACTS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("registered_date", T.DateType()),
    T.StructField("registered_at", T.TimestampType()),
    T.StructField("user", T.StructType([T.StructField("id", T.LongType())])),
    T.StructField("restaurant", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StructType([
            T.StructField("currency", T.StructType([T.StructField("id", T.LongType())])),
        ])),
    ])),
    T.StructField("country", T.StructType([T.StructField("country_code", T.StringType())])),
    T.StructField("business_type_id", T.LongType()),
    T.StructField("business_type", T.StructType([T.StructField("business_type_name", T.StringType())])),
    T.StructField("confirmed_order", T.LongType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("total_amount", MONEY),
    T.StructField("discount_amount", MONEY),
    T.StructField("amount_no_discount", MONEY),
    T.StructField("qty_total_products", T.LongType()),
    T.StructField("details", T.ArrayType(ORDER_LINE)),
    T.StructField("ingested_at", T.TimestampType()),
])

PARTNERS = T.StructType([
    T.StructField("partner_id", T.LongType()),
    T.StructField("partner_name", T.StringType()),
    T.StructField("is_darkstore", T.BooleanType()),
    T.StructField("is_aaa", T.BooleanType()),
    T.StructField("shopper_type", T.StringType()),
    T.StructField("business_type", T.StructType([T.StructField("business_type_description", T.StringType())])),
    T.StructField("franchise", T.StructType([T.StructField("franchise_name", T.StringType())])),
])

VENDOR_PRODUCTS = T.StructType([
    T.StructField("remote_product_id", T.LongType()),
    T.StructField("remote_vendor_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("master_code", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("chain_name", T.StringType()),
    T.StructField("master_category_names", T.StructType([
        T.StructField("level_one", T.StringType()),
        T.StructField("level_two", T.StringType()),
    ])),
])

PRODUCT_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("remote_vendor_id", T.LongType()),
    T.StructField("remote_product_id", T.LongType()),
    T.StructField("master_category_names", T.StructType([T.StructField("level_one", T.StringType())])),
])

SURVEY_ANSWERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("question_category", T.StringType()),
    T.StructField("option_id", T.StringType()),
    T.StructField("option_selected", T.BooleanType()),
    T.StructField("answered_at", T.TimestampType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("country_id", T.LongType()),
    T.StructField("country", T.StructType([T.StructField("country_name", T.StringType())])),
    T.StructField("created_date", T.DateType()),
    T.StructField("income", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("age_group_merged", T.StringType()),
    T.StructField("gender_merged", T.StringType()),
])

COUNTRIES = T.StructType([
    T.StructField("country_id", T.LongType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("currency_id", T.LongType()),
    T.StructField("active", T.BooleanType()),
])

FX_RATES = T.StructType([
    T.StructField("currency_id", T.LongType()),
    T.StructField("currency_iso", T.StringType()),
    T.StructField("currency_exchange_date", T.DateType()),
    T.StructField("rate_eu", RATE),
])

CUSTOMER_ORDERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("cust_id", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("partner_id", T.LongType()),
    T.StructField("registered_date_partition", T.DateType()),
    T.StructField("business_type_id", T.LongType()),
    T.StructField("business", T.StringType()),
    T.StructField("acq", T.BooleanType()),
    T.StructField("qc_trial", T.BooleanType()),
    T.StructField("first_purchase_date_dmarts", T.DateType()),
    T.StructField("first_purchase_date_aaa", T.DateType()),
    T.StructField("nro_order_confirmed_restaurant", T.LongType()),
    T.StructField("nro_order_confirmed_coffee", T.LongType()),
])

SUBSCRIPTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("inactive_date", T.DateType()),
    T.StructField("plan", T.StringType()),
])

INCENTIVES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("registered_date", T.DateType()),
    T.StructField("discount_type", T.StringType()),
    T.StructField("discount_subtype", T.StringType()),
    T.StructField("amount", MONEY),
])

QUERY_LOG = T.StructType([
    T.StructField("user_email", T.StringType()),
    T.StructField("execution_date", T.DateType()),
    T.StructField("query", T.StringType()),
    T.StructField("referenced_tables", T.ArrayType(T.StringType())),
])

VOUCHERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_date", T.DateType()),
    T.StructField("redeemed_order_id", T.LongType()),
    T.StructField("is_care_campaign", T.BooleanType()),
    T.StructField("is_care_processed", T.BooleanType()),
    T.StructField("campaign_title", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "order_facts": ORDER_FACTS,
    "partners": PARTNERS,
    "vendor_products": VENDOR_PRODUCTS,
    "product_snapshots": PRODUCT_SNAPSHOTS,
    "survey_answers": SURVEY_ANSWERS,
    "users": USERS,
    "countries": COUNTRIES,
    "fx_rates": FX_RATES,
    "customer_orders": CUSTOMER_ORDERS,
    "subscriptions": SUBSCRIPTIONS,
    "incentives": INCENTIVES,
    "query_log": QUERY_LOG,
    "vouchers": VOUCHERS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the raw tables of one folder: ``Tables(spark, d).order_facts``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
