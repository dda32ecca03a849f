"""skylag: flight punctuality analytics on Spark DataFrames.

Operators are pure DataFrame -> DataFrame functions over the flight table
(see `skylag.operators`); `skylag.plans.jobs` wraps each with input loading
so it can be run against a folder of Parquet tables.
"""

__version__ = "0.2.0"
