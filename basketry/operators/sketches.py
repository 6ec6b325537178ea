"""Dashboard figures at scale: approximate distinct counts, quantiles, heavy hitters, and samples.

Each figure is one grouped aggregate whose partial state is a fixed-size
sketch (HyperLogLog++ registers, a Greenwald-Khanna summary), merged after
the shuffle, so the shuffle carries a few kilobytes per group and task no
matter how many rows a group holds.  That is what keeps a country or a
business type holding a third of all orders from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.orders import current_orders

# HyperLogLog++ relative standard deviation; 1% keeps every group well inside 5%.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_buyers(order_facts: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buyers of confirmed current orders per country and month."""
    confirmed = (current_orders(order_facts)
                 .where((F.col("confirmed_order") == 1) & F.col("user.id").isNotNull()))
    return (confirmed
            .groupBy(F.col("country.country_code").alias("country_code"),
                     F.trunc("registered_date", "month").alias("month"))
            .agg(F.approx_count_distinct("user.id", rsd).cast("double").alias("approx_buyers")))


def approx_basket_value_quantiles(order_facts: DataFrame, quantiles: tuple[float, ...] = QUANTILES,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact order count and approximate median, p90 and p99 of confirmed order value per business type.

    ``percentile_approx`` returns values that occur in the group, with a rank
    error of at most ``n / accuracy``.
    """
    confirmed = (current_orders(order_facts)
                 .where((F.col("confirmed_order") == 1) & F.col("total_amount").isNotNull()))
    qs = F.percentile_approx(F.col("total_amount").cast("double"), list(quantiles), accuracy)
    summary = (confirmed
               .groupBy(F.col("business_type.business_type_name").alias("business_type_name"))
               .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q")))
    names = [f"p{round(q * 100)}" for q in quantiles]
    return summary.select("business_type_name", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def top_products_by_units(order_facts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Products whose confirmed units reach ``min_share`` of all confirmed units, with their units.

    Units per product are summed with a partial aggregate on every task, so
    the shuffle carries at most one row per product and task; the grand total
    is a scalar subquery over the same aggregate, not a global sort or window
    (Spark evaluates it as its own job, so the order lines are scanned twice,
    reading only the four columns it needs).  The counts are exact, which meets any
    error bound asked of a heavy-hitter sketch.
    """
    lines = (current_orders(order_facts).where(F.col("confirmed_order") == 1)
             .select(F.explode("details").alias("_line"))
             .select(F.col("_line.product.product_id").alias("product_id"),
                     F.col("_line.quantity").alias("quantity"))
             .where(F.col("product_id").isNotNull()))
    per_product = lines.groupBy("product_id").agg(F.sum("quantity").cast("double").alias("est_units"))
    total = per_product.agg(F.sum("est_units")).scalar()
    return per_product.where(F.col("est_units") >= F.lit(min_share) * total)


def stratified_sample(df: DataFrame, stratum: str, key: str, per_stratum: int, seed: int) -> DataFrame:
    """At most ``per_stratum`` rows of each ``stratum`` value, drawn uniformly without replacement.

    Rows are ranked by a seeded hash of ``key``, a pseudo-random order that a
    rerun or a retried task reproduces exactly (unlike ``rand()``).  Spark
    plans ``row_number() <= k`` as a group limit that keeps only the first
    ``k`` rows per stratum on every map task before the shuffle, so a stratum
    holding most of the rows still moves at most ``k`` rows per task.
    """
    by_hash = Window.partitionBy(stratum).orderBy(F.xxhash64(F.col(key), F.lit(seed)), F.col(key))
    return (df.withColumn("_draw", F.row_number().over(by_hash))
            .where(F.col("_draw") <= per_stratum)
            .drop("_draw"))


def order_sample_by_country(order_facts: DataFrame, per_country: int = 1000, seed: int = 7) -> DataFrame:
    """Seeded uniform sample of current orders, at most ``per_country`` per country (NULL is a country)."""
    orders = current_orders(order_facts).select(
        "order_id", F.col("country.country_code").alias("country_code"), "registered_date", "total_amount")
    return stratified_sample(orders, "country_code", "order_id", per_country, seed)
