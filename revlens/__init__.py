"""revlens: restaurant-review analytics on Spark.

The package curates raw business, user, review, income and ZIP deliveries into
keyed tables, trains and applies a TF-IDF logistic-regression classifier that
flags deceptive reviews, builds per-restaurant term profiles and summarises
rating patterns. Every job is a function from DataFrames to a DataFrame built
from Spark's own SQL and ``pyspark.ml`` operators, so Catalyst plans the work
and it scales with the cluster. Importing the package creates no session.
"""

__version__ = "0.1.0"
