"""tabfit: explore, clean and model tabular character data on Spark.

The package is a set of plain functions over DataFrames:

* ``tabfit.sources``    reading tables, CSV files and raw uploaded CSV lines
* ``tabfit.functions``  column expressions (rounding, hashing, text forms)
* ``tabfit.operators``  reusable table operators: profiling, data quality,
                        grouping, features, regression, classification, evaluation
* ``tabfit.plans``      named jobs over the character tables, each taking
                        ``(spark, data_dir)`` and returning a DataFrame
* ``tabfit.streaming``  Structured Streaming jobs for arriving uploads and requests
"""

__version__ = "0.1.0"
