"""Named jobs over the character tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns its result lazily. Where a
job's result can be stated in SQL, the SQL sits beside it as a constant
named ``<JOB>_SQL``, written for DuckDB over views named after the tables;
the tests compare the two.
"""
