"""Reports over validated star ratings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.quality import valid_ratings


def rating_by_chain_category(survey_answers: DataFrame, vendor_products: DataFrame) -> DataFrame:
    """Volume, mean and one-or-two-star share of valid ratings per catalog chain and category."""
    ratings = valid_ratings(survey_answers)
    listings = vendor_products.select(F.col("remote_product_id").cast("string").alias("_listing"), "chain_name",
                                      F.col("master_category_names.level_one").alias("level_one")).distinct()
    joined = ratings.join(listings, ratings["id"] == listings["_listing"], "inner")
    return joined.groupBy("chain_name", "level_one").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.avg(F.when(F.col("rating") <= 2, F.lit(1.0)).otherwise(F.lit(0.0))).alias("low_share"))


def low_rated_products(survey_answers: DataFrame, as_of: dt.date, days: int = 30, min_ratings: int = 10,
                       max_mean: float = 2.5) -> DataFrame:
    """Products with at least ``min_ratings`` recent valid ratings whose mean is at most ``max_mean``.

    Recent: the answer's latest ``answered_at`` falls, as a UTC date, from
    ``as_of - days`` up to the day before ``as_of``.
    """
    ratings = valid_ratings(survey_answers, with_answered_at=True)
    answered_day = F.to_date(F.to_utc_timestamp(F.col("answered_at"), F.current_timezone()))
    recent = ratings.where(answered_day.between(F.date_sub(F.lit(as_of), days), F.date_sub(F.lit(as_of), 1)))
    return (recent.groupBy("id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.count(F.when(F.col("rating") == 1, F.lit(1))).alias("one_star"))
        .where((F.col("ratings") >= min_ratings) & (F.col("mean_rating") <= max_mean)))


def bayesian_average(survey_answers: DataFrame, prior_weight: float = 10.0) -> DataFrame:
    """Ratings shrunk toward the overall mean: (C * m + sum) / (C + n), with m as a scalar subquery."""
    ratings = valid_ratings(survey_answers)
    overall = ratings.select(F.avg("rating")).scalar()
    c = F.lit(float(prior_weight))
    return (ratings.groupBy("id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.sum("rating").alias("_sum"))
        .select("id", "ratings", "mean_rating",
                ((c * overall + F.col("_sum")) / (c + F.col("ratings"))).alias("bayes_rating")))
