"""Order-level building blocks: current versions, order lines, euro amounts.

``order_facts`` holds one row per order *version*: an order can be restated
(later ``ingested_at``) and rows can repeat exactly.  Every report works on
the current version, the row with the latest ``ingested_at`` per order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ["product_id", "product_name", "quantity", "subtotal", "total"]


def current_orders(order_facts: DataFrame, where: Column | None = None) -> DataFrame:
    """Latest version of each order (rows tied on ``ingested_at`` are exact copies).

    A ``row_number() == 1`` filter lets Spark keep only the top row per order
    on each map task before the shuffle on ``order_id``.  Columns that later
    steps do not read are pruned through the window down to the scan.

    With ``where``, only orders whose latest version meets that condition come
    back. The latest ``ingested_at`` is then found from two narrow columns, so
    the condition reaches the scan of the full rows even if versions of one
    order differ in it.
    """
    if where is not None:
        newest = order_facts.groupBy(F.col("order_id").alias("_order")).agg(F.max("ingested_at").alias("_newest"))
        rows = order_facts.where(where)
        order_facts = rows.join(newest, rows["order_id"].eqNullSafe(F.col("_order"))
                                & rows["ingested_at"].eqNullSafe(F.col("_newest"))).drop("_order", "_newest")
    latest_first = Window.partitionBy("order_id").orderBy(F.col("ingested_at").desc())
    return (order_facts
            .withColumn("_version_rank", F.row_number().over(latest_first))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def order_header(orders: DataFrame) -> list[Column]:
    """Flat order columns shared by the line table and its stream upkeep."""
    return [
        F.col("order_id"),
        F.col("registered_date"),
        F.col("user.id").alias("user_id"),
        F.col("restaurant.id").alias("partner_id"),
        F.col("country.country_code").alias("country_code"),
        F.col("business_type_id"),
    ]


def explode_lines(orders: DataFrame, order_columns: list[Column], keep_empty: bool = False,
                  fields: list[str] = LINE_COLUMNS) -> DataFrame:
    """One row per element of ``details`` with its 1-based ``line_no`` and the flat line ``fields``.

    With ``keep_empty`` an order whose ``details`` is NULL or empty keeps one
    row whose ``line_no`` and line fields are NULL. Fields are taken out of the
    array before it is exploded, so that the scan reads no others.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    paths = {"product_id": "details.product.product_id"}
    lines = F.arrays_zip(*[F.col(paths.get(f, f"details.{f}")).alias(f) for f in fields])
    exploded = orders.select(*order_columns, lines.alias("_lines")).select("*", explode("_lines").alias("_pos", "_line")).drop("_lines")
    return exploded.select(
        *[c for c in exploded.columns if c not in ("_pos", "_line")],
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        *[F.col("_line")[f].alias(f) for f in fields],
    )


def order_lines(order_facts: DataFrame, keep_empty: bool = False) -> DataFrame:
    """The order-line table: current orders flattened to one row per line."""
    return explode_lines(current_orders(order_facts), order_header(order_facts), keep_empty)


def monthly_rates(countries: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Euro rate rows per country code and rate date (repeated rate rows are kept).

    Both inputs are fixed-size reference tables, so the result is broadcast.
    """
    return F.broadcast(
        countries.select("country_code", "currency_id")
        .join(fx_rates.select("currency_id", "currency_exchange_date", "rate_eu"), "currency_id")
        .select(F.col("country_code").alias("_rate_country"),
                F.col("currency_exchange_date").alias("_rate_date"),
                "rate_eu"))


def to_eur(amount: Column, rate: Column) -> Column:
    """Local amount over the euro rate; NULL for a NULL amount or a NULL or zero rate."""
    return F.when(rate != 0, amount.cast("double") / rate.cast("double"))


def with_eur_rate(orders: DataFrame, countries: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Attach ``rate_eu`` dated the first of the order's month; one row per matching rate row.

    ``orders`` needs ``country_code`` and ``registered_date``.  An order
    without a rate keeps one row with a NULL rate; there is no fallback to
    other dates.
    """
    rates = monthly_rates(countries, fx_rates)
    cond = ((orders["country_code"] == rates["_rate_country"])
            & (F.trunc(orders["registered_date"], "month") == rates["_rate_date"]))
    return orders.join(rates, cond, "left").drop("_rate_country", "_rate_date")


def orders_in_eur(order_facts: DataFrame, countries: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Current orders with paid, discount and gross amounts in euros."""
    orders = current_orders(order_facts).select(
        "order_id", "registered_date", F.col("country.country_code").alias("country_code"),
        "total_amount", "discount_amount", "amount_no_discount")
    rated = with_eur_rate(orders, countries, fx_rates)
    return rated.select(
        "order_id", "registered_date", "country_code", "rate_eu",
        to_eur(F.col("total_amount"), F.col("rate_eu")).alias("total_amount_eur"),
        to_eur(F.col("discount_amount"), F.col("rate_eu")).alias("discount_amount_eur"),
        to_eur(F.col("amount_no_discount"), F.col("rate_eu")).alias("amount_no_discount_eur"),
    )
