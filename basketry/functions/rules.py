"""Business rules of the marketplace reports, as Column expressions.

Each rule is a chain of built-in ``when`` expressions, so it stays inside
whole-stage code generation.  The first matching branch wins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unanchored pattern for the platform's own store brand and its short form;
# it matches inside longer words too.
OWN_BRAND_PATTERN = "ownmart|omt"

# Business names of retail (non-restaurant) orders in the sales badges.
RETAIL_BUSINESS_NAMES = ["Market", "Drinks", "Shop", "Pharmacy", "Kiosks", "Pets"]

# Business type ids of grocery and other retail orders.
RETAIL_BUSINESS_TYPE_IDS = [2, 3, 4, 5, 6, 8, 12]

# Catalog top-level categories of ultra-fresh products.
ULTRA_FRESH_CATEGORIES = ["Produce", "Meat / Seafood"]

# "N+ sold" badge steps for Argentina, and for every other country (NULL too).
BADGE_STEPS_AR = [250, 400, 650, 1000, 2000, 3000, 5000, 8000, 13000, 21000, 34000]
BADGE_STEPS_DEFAULT = [100, 200, 300, 500, 800, 1000, 2000, 3000, 5000, 8000, 13000, 21000]
BADGE_COUNTRY_AR = "ar"
BADGE_THRESHOLD_AR = 250
BADGE_THRESHOLD_DEFAULT = 100

# Category groups and the per-category flag names of the snapshot report,
# as (flag name, level_one value).
CATEGORY_GROUPS = [
    ("ultra_fresh", ["Produce", "Meat / Seafood"]),
    ("meat", ["Meat / Seafood"]),
    ("fresh", ["Ready To Consume", "Dairy / Chilled / Eggs", "Bread / Bakery"]),
]
CATEGORY_FLAGS = [
    ("Produce", "Produce"),
    ("Meat_Seafood", "Meat / Seafood"),
    ("BWS", "BWS"),
    ("Beverages", "Beverages"),
    ("Bread_Bakery", "Bread / Bakery"),
    ("Dairy_Chilled_Eggs", "Dairy / Chilled / Eggs"),
    ("Frozen", "Frozen"),
    ("General_Merchandise", "General Merchandise"),
    ("Home_Pet", "Home / Pet"),
    ("Packaged_Foods", "Packaged Foods"),
    ("Personal_Care_Baby_health", "Personal Care / Baby / Health"),
    ("Ready_Consume", "Ready To Consume"),
    ("Smoking_Tobacco", "Smoking / Tobacco"),
    ("Snacks", "Snacks"),
]

# Reorder-mix labels.
MIX_NONE = "a. no new orders"
MIX_MARKET = "b. only market new orders"
MIX_FOOD = "c. only food new orders"
MIX_BOTH = "d. market & food new orders"
MIX_OTHER = "e. Other order type"

# Reorder-count bands (six is in the top band, as the label has always read).
BAND_NONE = "a. no new orders"
BAND_FEW = "b.1 to 5 new orders"
BAND_MANY = "c.more than 6 new orders"

# User types of the onboarding and trial reports.
USER_FOOD_PLUS = "a.Food user & plus"
USER_FOOD_NO_PLUS = "b.Food user & No plus"
USER_NEW = "c. New user"


def _is_true(c: Column) -> Column:
    return c.eqNullSafe(True)


def own_brand(name: Column, pattern: str = OWN_BRAND_PATTERN) -> Column:
    """Lower-cased store name contains a match of the own-brand pattern (NULL name: no)."""
    return F.coalesce(F.lower(name).rlike(pattern), F.lit(False))


def vendor_type_by_flag(is_darkstore: Column, is_aaa: Column) -> Column:
    """Store class from the dimension flags: dark store, then AAA, else local."""
    return (F.when(_is_true(is_darkstore), "DMart")
            .when(_is_true(is_aaa), "AAA")
            .otherwise("Local Store"))


def vendor_type_by_name(name: Column, is_aaa: Column, pattern: str = OWN_BRAND_PATTERN) -> Column:
    """Store class from the brand in the name, then the AAA flag, else local."""
    return (F.when(own_brand(name, pattern), "DMart")
            .when(_is_true(is_aaa), "AAA")
            .otherwise("Local Store"))


def vendor_type_by_vertical(description: Column, name: Column, is_aaa: Column,
                            pattern: str = OWN_BRAND_PATTERN) -> Column:
    """Restaurants and couriers by vertical first, other stores as by name."""
    return (F.when(description == "Restaurant", "FOOD")
            .when(description.isin("Courier", "Courier Business"), "Courier")
            .otherwise(vendor_type_by_name(name, is_aaa, pattern)))


def _ladder(units: Column, steps: list[int]) -> Column:
    top_down = sorted(steps, reverse=True)
    chain = F.when(units >= top_down[0], F.lit(top_down[0]).cast("bigint"))
    for step in top_down[1:]:
        chain = chain.when(units >= step, F.lit(step).cast("bigint"))
    return chain.otherwise((F.floor(units / 100) * 100).cast("bigint"))


def sales_bucket(units: Column, country: Column) -> Column:
    """Badge bucket: the highest ladder step not above ``units``, else units floored to hundreds."""
    return (F.when(country == BADGE_COUNTRY_AR, _ladder(units, BADGE_STEPS_AR))
            .otherwise(_ladder(units, BADGE_STEPS_DEFAULT)))


def meets_threshold(units: Column, country: Column) -> Column:
    """Badge eligibility, three-valued: NULL country gives NULL from the default threshold up."""
    return (((country == BADGE_COUNTRY_AR) & (units >= BADGE_THRESHOLD_AR))
            | ((country != BADGE_COUNTRY_AR) & (units >= BADGE_THRESHOLD_DEFAULT)))


def income_band(income: Column) -> Column:
    """Income band: High, Mid, Low, Other; unknown text passes through unchanged."""
    return (F.when(income.isin("HIGH", "MID-HIGH"), "High")
            .when(income == "MID", "Mid")
            .when(income.isin("LOW", "MID-LOW"), "Low")
            .when((income == "UNKNOWN") | income.isNull(), "Other")
            .otherwise(income))


def age_group(age: Column, code: Column) -> Column:
    """Age group from the age and the merged age code; unmatched rows keep the code."""
    return (F.when(age < 20, "Teen")
            .when(((age >= 20) & (age < 25)) | ((code == "U25") & ((age >= 20) | age.isNull())), "Young 20s")
            .when((age >= 25) & (age < 30), "Old 20s")
            .when((code == "U35") & ((age >= 30) | age.isNull()), "Young Adult")
            .when((code == "U45") & ((age > 35) | age.isNull()), "Adult")
            .when((code == "O45") & ((age > 45) | age.isNull()), "Senior")
            .otherwise(code))


def gender(code: Column) -> Column:
    """Gender label; anything but FEMALE or MALE is NULL."""
    return F.when(code == "FEMALE", "Female").when(code == "MALE", "Male")


def subsegment(income: Column, age_grp: Column) -> Column:
    """Income-by-age marketing subsegment; outside the matrix is 'Other'."""
    any_band = income.isin("High", "Mid", "Low")
    high_mid = income.isin("High", "Mid")
    adult = age_grp.isin("Young Adult", "Adult", "Senior")
    return (F.when(any_band & (age_grp == "Teen"), "Future Core (15 a 19)")
            .when(any_band & (age_grp == "Young 20s"), "Future Core (20 a 24)")
            .when(high_mid & (age_grp == "Old 20s"), "Future Core (25 a 29)")
            .when(adult & (income == "High"), "Core")
            .when(adult & (income == "Mid"), "Complementary")
            .when((income == "Low") & (adult | (age_grp == "Old 20s")), "Not Core")
            .otherwise("Other"))


def reorder_mix(total: Column, food: Column, market: Column, other_label: str | None = MIX_OTHER) -> Column:
    """Label a user's reorders: none, market only, food only, both, or other."""
    food0 = F.coalesce(food, F.lit(0))
    market0 = F.coalesce(market, F.lit(0))
    chain = (F.when(F.coalesce(total, F.lit(0)) == 0, MIX_NONE)
             .when((food0 == 0) & (market0 > 0), MIX_MARKET)
             .when((market0 == 0) & (food0 > 0), MIX_FOOD)
             .when((food0 > 0) & (market0 > 0), MIX_BOTH))
    return chain.otherwise(other_label) if other_label is not None else chain


def frequency_band(n: Column) -> Column:
    """Band a reorder count: none, one to five, six or more."""
    return (F.when(n == 0, BAND_NONE)
            .when((n >= 1) & (n <= 5), BAND_FEW)
            .when(n >= 6, BAND_MANY))


def user_type(food_flag: Column, plus_flag: Column, new_label: str = USER_NEW) -> Column:
    """Three-way user type from the food-history and subscription labels."""
    return (F.when((food_flag == "food user") & (plus_flag == "is_plus"), USER_FOOD_PLUS)
            .when((food_flag == "food user") & (plus_flag == "no_plus"), USER_FOOD_NO_PLUS)
            .otherwise(new_label))


def category_flag_columns(level_one: Column) -> list[Column]:
    """The seventeen never-NULL category flags, group flags first."""
    cols = [F.coalesce(level_one.isin(*values), F.lit(False)).alias(name) for name, values in CATEGORY_GROUPS]
    cols += [F.coalesce(level_one == value, F.lit(False)).alias(name) for name, value in CATEGORY_FLAGS]
    return cols


def any_of(conditions: list[Column]) -> Column:
    """OR of several conditions."""
    return reduce(lambda a, b: a | b, conditions)
