"""Item-based collaborative filtering on Spark DataFrames.

From (user, recipe, rating) rows the package centres ratings, computes
recipe-to-recipe cosine similarity (exactly, or on pairs pruned by
random-hyperplane locality-sensitive hashing), predicts ratings as
similarity-weighted means, ranks recommendations and measures error.  It also
builds content profiles from review dates and nutrition values, and parses
the raw CSV line exports and recipe metadata the ratings come from.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark SQL expressions; nothing is collected to the driver except scalars and
explicitly bounded target lists.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
