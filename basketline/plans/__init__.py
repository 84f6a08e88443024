"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that write tables use a new directory in shared scratch storage, never the input directory.
Each module has a ``<module>_sql`` counterpart with a brute-force DuckDB reference implementation that
builds every pair and sorts every group. The tests validate the Spark jobs against it.
"""
