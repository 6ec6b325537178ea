"""Price index of groceries over matched products."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import rules
from basketry.operators.orders import current_orders, explode_lines


def monthly_prices(order_facts: DataFrame, vendor_products: DataFrame) -> DataFrame:
    """(country_code, level_one, product_id, month, units, price): the mean price paid for each product."""
    orders = current_orders(order_facts).where(
        (F.col("confirmed_order") == 1) & F.col("business_type_id").isin(*rules.RETAIL_BUSINESS_TYPE_IDS))
    lines = explode_lines(orders, [F.col("country.country_code").alias("country_code"), F.trunc("registered_date", "month").alias("month")],
                          fields=["product_id", "quantity", "total"])
    # summed before the catalog joins, which may hold a product under several categories
    sold = (lines.where("product_id is not null and quantity > 0 and total > 0")
            .groupBy("country_code", "month", "product_id").agg(F.sum("quantity").alias("units"), F.sum("total").alias("paid")))
    categories = (vendor_products.select(F.col("remote_product_id").alias("product_id"), F.col("master_category_names.level_one").alias("level_one"))
                  .where("level_one is not null").distinct())
    return sold.join(categories, "product_id", "left").select(
        "country_code", "level_one", "product_id", "month", "units", (F.col("paid").cast("double") / F.col("units")).alias("price"))


def grocery_price_index(order_facts: DataFrame, vendor_products: DataFrame) -> DataFrame:
    """Chained monthly index per country and category, 100 in the first month with sales.

    The step from a group's last month with sales weighs each product sold in
    both months by the units of the earlier one. Without such a product the
    index stays.
    """
    prices, group = monthly_prices(order_facts, vendor_products), ["country_code", "level_one"]
    months = (prices.select(*group, "month").distinct()
              .withColumn("previous", F.lag("month").over(Window.partitionBy(*group).orderBy("month"))))
    of_product = Window.partitionBy(*group, "product_id").orderBy("month")
    before = [F.lag(c).over(of_product).alias(f"{c}_before") for c in ("month", "price", "units")]
    steps = prices.select("*", *before).groupBy(*group, "month", "month_before").agg(
        F.count("*").alias("matched"), F.sum(F.col("price") * F.col("units_before")).alias("now"),
        F.sum(F.col("price_before") * F.col("units_before")).alias("then"))
    same = [months[c].eqNullSafe(steps[c]) for c in group]
    joined = months.join(steps, [*same, months["month"] == steps["month"], months["previous"] == steps["month_before"]], "left").select(
        *[months[c] for c in (*group, "month")], F.coalesce("matched", F.lit(0)).alias("matched_products"),
        (F.col("now") / F.col("then")).alias("price_change"))
    chained = F.product(F.coalesce("price_change", F.lit(1.0))).over(Window.partitionBy(*group).orderBy("month"))
    return joined.withColumn("price_index", 100 * chained)
