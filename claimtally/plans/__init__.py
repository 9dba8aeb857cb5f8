"""Job entry points. Each takes a SparkSession and the input table directory and returns a DataFrame.

A ``NAME_sql`` module contains the DuckDB reference queries for the ``NAME`` module; the tests
compare their results.
"""
