"""crashlens: road-accident severity analytics on Spark.

Loads the raw accident, location, vehicle and person tables, cleans and
merges them into one analysis table, ranks risk factors and areas by
severity rate, and trains, evaluates and applies severity classifiers.
Every step is a DataFrame operator; see `crashlens.plans` for the jobs.
"""

__version__ = "0.1.0"
