"""tablelens: table cleaning, profiling, correlation, panel time series and
cohort analysis as composable Spark DataFrame jobs.

Layout
------
``sources``    reading tables (Parquet or CSV, declared schemas) and writing
               job outputs, staging tables and views.
``functions``  column expressions: text parsing, safe ratios, rounding,
               grade points, dates.
``operators``  DataFrame -> DataFrame building blocks: cleaning, profiling,
               ranking, correlation, encoding, panel windows, cohorts.
``plans``      the analyses themselves; every public job takes
               ``(spark, data_dir)`` and returns a DataFrame.
``streaming``  incremental versions of two aggregates over arriving rows.
"""

__version__ = "0.1.0"
