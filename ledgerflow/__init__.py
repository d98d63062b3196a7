"""ledgerflow: ingestion, cleaning, constrained table maintenance and trade analytics on Spark.

Every job is a function from DataFrames (or table paths) to DataFrames. Heavy work stays in
Spark's JVM operators; Python only declares plans, except for the paged-API fetcher, which
runs on executors through ``mapInPandas``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
