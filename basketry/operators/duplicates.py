"""Catalog SKUs that are one product under nearly the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sku_names(vendor_products: DataFrame) -> DataFrame:
    """Distinct (sku, name): names in lower case with single spaces inside and none outside; no empty ones."""
    name = F.trim(F.regexp_replace(F.lower("product_name"), r"\s+", " "))
    return vendor_products.select("sku", name.alias("name")).where("sku is not null and name != ''").distinct()


def similar_names(names: DataFrame, min_similarity: float) -> DataFrame:
    """Pairs of different names (name_a < name_b, similarity) that share enough three-letter pieces and all digits.

    Two such names also share one of the rarest pieces of each: of n pieces a
    similar name lacks at most n * (1 - min_similarity), so one more than that
    are enough to meet on. Names meet only if their digits are the same, and
    are then compared piece by piece.
    """
    pieces = F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.length("name") - 2, F.lit(1))),
                                          lambda k: F.substring("name", k, F.lit(3))))
    cut = names.select("name").distinct().select("name", F.regexp_replace("name", r"[^0-9]", "").alias("digits"),
                                                 pieces.alias("pieces"))
    single = cut.select("name", F.explode("pieces").alias("piece"))
    known = single.groupBy("piece").agg(F.count("*").alias("n"))
    rarest = single.join(known, "piece").groupBy("name").agg(F.array_sort(F.collect_list(F.struct("n", "piece"))).alias("rare"))
    size = F.size("pieces")
    meeting = size - F.ceil(size * min_similarity - 1e-9).cast("int") + 1
    keyed = cut.join(rarest, "name").select("name", "digits", "pieces", F.explode(F.slice("rare", F.lit(1), meeting)).alias("r"))
    side = lambda c: keyed.select("digits", F.col("r.piece").alias("piece"), F.col("name").alias(f"name_{c}"),
                                  F.col("pieces").alias(f"pieces_{c}"))
    less, more = F.least(F.size("pieces_a"), F.size("pieces_b")), F.greatest(F.size("pieces_a"), F.size("pieces_b"))
    common = F.size(F.array_intersect("pieces_a", "pieces_b"))
    return (side("a").join(side("b"), ["digits", "piece"])
            .where((F.col("name_a") < F.col("name_b")) & (less >= more * min_similarity - 1e-9))
            .withColumn("similarity", common / (less + more - common)).where(F.col("similarity") >= min_similarity)
            .select("name_a", "name_b", "similarity").distinct())


def duplicate_skus(vendor_products: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Pairs sku_a < sku_b whose most similar names reach ``min_similarity``, with those names.

    Ties go to the smallest name_a, then name_b, in byte order.
    """
    names = sku_names(vendor_products)
    similar = similar_names(names, min_similarity)
    turned = similar.select(F.col("name_b").alias("name_a"), F.col("name_a").alias("name_b"), "similarity")
    same = names.select("name").distinct().select(F.col("name").alias("name_a"), F.col("name").alias("name_b"),
                                                  F.lit(1.0).alias("similarity"))
    side = lambda c: names.select(F.col("sku").alias(f"sku_{c}"), F.col("name").alias(f"name_{c}"))
    best = F.min(F.struct((-F.col("similarity")).alias("apart"), "name_a", "name_b")).alias("best")
    return (similar.union(turned).union(same).join(side("a"), "name_a").join(side("b"), "name_b").where("sku_a < sku_b")
            .groupBy("sku_a", "sku_b").agg(best)
            .select("sku_a", "sku_b", "best.name_a", "best.name_b", (-F.col("best.apart")).alias("similarity")))
