"""Reusable table operators. Each takes DataFrames and returns a DataFrame
(or, for fits, a small model object), and is expressed with built-in Spark
SQL so Catalyst can prune columns, push filters and combine partial aggregates."""
