"""What own stores could add to their assortment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.orders import current_orders, explode_lines


def country_sku_sales(order_facts: DataFrame, vendor_products: DataFrame) -> DataFrame:
    """(country_code, sku, units, selling_stores) from confirmed orders; a product with several SKUs counts under each."""
    orders = current_orders(order_facts).where(F.col("confirmed_order") == 1)
    lines = explode_lines(orders, [F.lower("country.country_code").alias("country_code"), F.col("restaurant.id").alias("store_id")],
                          fields=["product_id", "quantity"])
    skus = vendor_products.where("sku is not null").select(F.col("remote_product_id").alias("product_id"), "sku").distinct()
    return (lines.where("country_code is not null").join(skus, "product_id")
            .groupBy("country_code", "sku").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
                                                F.count_distinct("store_id").alias("selling_stores")))


def store_assortment_gaps(partners: DataFrame, vendor_products: DataFrame, order_facts: DataFrame, top: int = 20) -> DataFrame:
    """For each own dark store and country, the ``top`` best-selling SKUs of the country that it doesn't list.

    A store that lists n SKUs finds its gaps among the first ``top`` + n of the
    country, so it meets only those.
    """
    own = partners.where("is_darkstore").select("partner_id").distinct()
    rows = vendor_products.select(F.col("remote_vendor_id").alias("partner_id"), F.lower("country_code").alias("country_code"), "sku")
    rows = rows.join(own, "partner_id")
    listed = rows.where("sku is not null").select("partner_id", "sku").distinct()
    stores = (rows.where("country_code is not null").select("partner_id", "country_code").distinct()
              .join(listed.groupBy("partner_id").count(), "partner_id", "left")
              .select("partner_id", "country_code", (top + F.coalesce("count", F.lit(0))).cast("int").alias("needed")))
    most = stores.agg(F.max("needed")).first()[0] or 0
    best = Window.partitionBy("country_code").orderBy(F.desc("units"), "sku")
    leading = country_sku_sales(order_facts, vendor_products).withColumn("place", F.row_number().over(best)).where(F.col("place") <= most)
    wanted = stores.select("partner_id", "country_code", F.explode(F.sequence(F.lit(1), "needed")).alias("place"))
    missing = wanted.join(leading, ["country_code", "place"]).join(listed, ["partner_id", "sku"], "left_anti")
    in_order = Window.partitionBy("partner_id", "country_code").orderBy("place")
    return (missing.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= top)
            .select("partner_id", "country_code", "rank", "sku", "units", "selling_stores"))
