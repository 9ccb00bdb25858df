"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Queries that write tables or files use a scratch directory that lasts for the lifetime of the application; the
functions in ``touchline.jobs`` and ``touchline.streaming`` do the same work at caller-supplied paths.
"""
