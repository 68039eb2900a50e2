"""wardlens: hospital admission analytics on Spark.

Cleans raw admission records and computes data-quality profiles, outcome
rates, distributions and dashboard cohorts as Spark DataFrames, keeping every
row on the executors.
"""

__version__ = "0.1.0"
