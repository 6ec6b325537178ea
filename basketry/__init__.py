"""Spark analytics for grocery and food delivery marketplaces.

The package turns raw order, catalog, survey, customer and query-log tables
into the reports a marketplace data team runs every day: product ratings,
"N+ sold" badges and the combined product feed; acquisition, onboarding and
trial cohorts with their reorder, basket and incentive reports; customer
segments and euro-normalised spend; data-quality audits; streaming upkeep of
the order tables; and a table-usage audit over warehouse query logs.

Every analysis is a function from DataFrames (or from a folder of tables) to
a lazy DataFrame built from Spark's own expressions, so Catalyst can prune,
push down and plan it for the cluster at hand.
"""

__version__ = "0.1.0"
